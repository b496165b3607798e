"""Feature drift detection between the training cohort and the current cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.model.features import unpivot_features, value_band
from wardlake.operators.projection import alias_columns, union_with_label

# Conventional thresholds for the population stability index (PSI).
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
_MIN_BIN_SHARE = 1e-4


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the population stability index and missing-value rates of each numeric feature.

    Values are binned by the baseline's deciles, with a separate bin for missing values.
    """
    cohorts = {
        "baseline": unpivot_features(baseline),
        "current": unpivot_features(current),
    }
    feature_window = Window.partitionBy("group")
    bin_shares = {
        name: F.try_divide(name, F.sum(name).over(feature_window)) for name in cohorts
    }
    expected, actual = (F.greatest(name, F.lit(_MIN_BIN_SHARE)) for name in cohorts)
    missing_shares = {
        f"{name}_missing_share": F.sum(
            F.when(F.isnull("band"), F.col(name)).otherwise(0.0)
        )
        for name in cohorts
    }
    psi = F.col("stability_index")
    severity = F.when(psi >= MAJOR_SHIFT, "major").when(
        psi >= MODERATE_SHIFT, "moderate"
    )
    return (
        union_with_label(cohorts, "cohort")
        .groupBy("group", value_band(cohorts["baseline"]).alias("band"))
        .agg(*(F.count_if(F.col("cohort") == name).alias(name) for name in cohorts))
        .withColumns(bin_shares)
        .groupBy(F.col("group").alias("feature_name"))
        .agg(
            *alias_columns(
                **missing_shares,
                stability_index=F.sum((actual - expected) * F.log(actual / expected)),
            )
        )
        .withColumn("shift", severity.otherwise("none"))
    )
