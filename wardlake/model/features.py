"""Preprocess the feature table into the model's 26 numeric inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.clinical import KEY_LABS, RISK_FLAGS, risk_flags
from wardlake.functions.values import nan_as_null
from wardlake.operators.codes import Codes, fit_codes, with_code
from wardlake.operators.projection import alias_columns
from wardlake.operators.quantiles import quantile_neighbours
from wardlake.session import run_in_parallel

# Model inputs. Their order also breaks ties between equal contributions.
NUMERIC_FEATURES = (
    "age",
    "active_condition_count",
    "unique_diagnosis_count",
    "total_encounters",
    "inpatient_count",
    "emergency_count",
    "avg_los_days",
    "total_medication_count",
    "active_medication_count",
    "chronic_medication_count",
    *KEY_LABS,
    "total_procedure_count",
    "surgical_procedure_count",
)
FLAG_FEATURES = ("has_dialysis", *RISK_FLAGS)
FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES, "gender_encoded")
LABEL = "readmitted_30d"

UNKNOWN_GENDER = "unknown"

# The relative rank error of an approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 5_000


def gender_or_unknown() -> Column:
    return F.coalesce("gender", F.lit(UNKNOWN_GENDER))


@dataclass(frozen=True)
class FeatureEncoding:
    """Preprocessing parameters fitted on a cohort: imputation medians and gender codes."""

    medians: dict[str, float]
    genders: Codes

    @classmethod
    def fit(cls, cohort: DataFrame) -> FeatureEncoding:
        medians, genders = run_in_parallel(
            cohort.sparkSession,
            lambda: _compute_exact_medians(cohort),
            lambda: fit_codes(cohort, gender_or_unknown()),
        )
        return cls(medians, genders)

    def apply(self, cohort: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return `patient_id`, the imputed and encoded features, and `passthrough_cols`.

        Flags are computed before imputation, so a missing value never sets one. A gender unseen
        during fitting is encoded as unknown, or as -1 if the fitted cohort had no unknown genders.
        """
        cleaned = cohort.withColumns(
            {name: nan_as_null(name) for name in NUMERIC_FEATURES}
        )
        flags = {"has_dialysis": F.col("has_dialysis"), **risk_flags(NUMERIC_FEATURES)}
        return with_code(
            cleaned, "gender_encoded", gender_or_unknown(), self.genders, UNKNOWN_GENDER
        ).select(
            "patient_id",
            *(
                F.coalesce(name, F.lit(self.medians[name])).alias(name)
                for name in NUMERIC_FEATURES
            ),
            *(
                flags[name].eqNullSafe(True).cast("int").alias(name)
                for name in FLAG_FEATURES
            ),
            "gender_encoded",
            *passthrough_cols,
        )


def unpivot_features(
    cohort: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Unpivot to one row per patient and feature: `group` (feature name) and nullable `value`."""
    unpivoted = cohort.unpivot([], list(features), "group", "value")
    return unpivoted.withColumn("value", nan_as_null("value"))


def value_band(reference: DataFrame) -> Column:
    """Bin each unpivoted value by counting its feature's distinct `reference` deciles below it."""
    deciles = quantile_neighbours(reference.dropna(), [i / 10 for i in range(1, 10)])
    bin_index = F.when(F.isnull("value"), F.lit(None).cast("int"))
    for name, neighbours in deciles.items():
        edges = F.lit(np.unique([lower for lower, _ in neighbours]))
        edges_below = F.filter(edges, lambda edge: edge < F.col("value"))
        bin_index = bin_index.when(F.col("group") == name, F.size(edges_below))
    return bin_index.otherwise(0)


def _compute_exact_medians(cohort: DataFrame) -> dict[str, float]:
    median_bounds = quantile_neighbours(unpivot_features(cohort).dropna(), [0.5])
    medians = {
        name: (lower + upper) / 2 for name, [(lower, upper)] in median_bounds.items()
    }
    return dict.fromkeys(NUMERIC_FEATURES, 0.0) | medians


def missing_feature_count() -> Column:
    """Count the null or NaN numeric features in each row."""
    return sum(nan_as_null(name).isNull().cast("int") for name in NUMERIC_FEATURES)


def estimate_medians(cohort: DataFrame) -> DataFrame:
    """Compute value count, missing count and approximate median per numeric feature in one pass."""

    def build_stats_struct(name: str) -> Column:
        median = F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY)
        return F.struct(
            *alias_columns(
                feature_name=F.lit(name),
                value_count=F.count(name),
                missing_count=F.count("*") - F.count(name),
                approx_median=F.coalesce(median, F.lit(0.0)),
            )
        )

    return (
        cohort.select(*(nan_as_null(name).alias(name) for name in NUMERIC_FEATURES))
        .agg(F.array(*map(build_stats_struct, NUMERIC_FEATURES)).alias("lines"))
        .select(F.inline("lines"))
    )
