"""Readmission rates by clinical risk flag, as a simple view of the features' predictive signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.clinical import risk_flags
from wardlake.model.features import FLAG_FEATURES, LABEL
from wardlake.operators.projection import alias_columns


def summarise_by_risk_flag(cohort_df: DataFrame) -> DataFrame:
    """Count patients and readmissions for each risk flag and value (true, false or null).

    Pre-aggregates by flag combination so that only a few rows need to be unpivoted.
    """
    return (
        cohort_df.withColumns(risk_flags(cohort_df.columns))
        .groupBy(*FLAG_FEATURES)
        .agg(*alias_columns(patients=F.count("*"), readmitted=F.count_if(LABEL)))
        .unpivot(
            ["patients", "readmitted"], list(FLAG_FEATURES), "flag_name", "flag_value"
        )
        .groupBy("flag_name", "flag_value")
        .agg(
            *alias_columns(
                patient_count=F.sum("patients"), readmitted_count=F.sum("readmitted")
            )
        )
        .withColumn(
            "readmission_rate", F.col("readmitted_count") / F.col("patient_count")
        )
    )
