"""Population health: prevalence, encounter volume, age distribution and readmission by diagnosis.

Diagnoses are always reduced to one row per patient and code before joining to a patient table, so
that patients with many records do not skew the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.clinical import ACTIVE, MIN_GROUP_SIZE, age_band
from wardlake.functions.times import format_month, utc_month
from wardlake.functions.values import percentage
from wardlake.gold.readmission import build_inpatient_stays, with_readmission_outcome
from wardlake.operators.cooccurrence import find_frequent_pairs
from wardlake.operators.projection import alias_columns, row_count

DIAGNOSIS = ("snomed_code", "snomed_display")
TOP_CONDITIONS = 10

# A theta sketch keeps the 2 ** 14 smallest hashes. It is exact up to that cardinality, with a 0.8%
# standard error above it. Row order and duplicates do not affect the estimate.
_SKETCH_BITS = 14


def _filter_active(conditions: DataFrame) -> DataFrame:
    return conditions.filter(F.col("clinical_status") == ACTIVE)


def _filter_coded(conditions: DataFrame) -> DataFrame:
    return conditions.filter(F.col("snomed_code").isNotNull())


def condition_prevalence(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the count and percentage of patients who have ever had each named diagnosis."""
    prevalence_pct = percentage(F.col("patient_count"), row_count(patients))
    return (
        conditions.filter(F.col("snomed_display").isNotNull())
        .groupBy(*DIAGNOSIS)
        .agg(*alias_columns(patient_count=F.count_distinct("patient_id")))
        .withColumn("prevalence_pct", F.round(prevalence_pct, 2))
    )


def estimate_prevalence(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Estimate prevalence per diagnosis code, shuffling sketches instead of patient IDs."""
    sketch = F.theta_sketch_agg(F.xxhash64("patient_id"), _SKETCH_BITS)
    prevalence_pct = percentage(F.col("approx_patients"), row_count(patients))
    return (
        _filter_coded(conditions)
        .groupBy("snomed_code")
        .agg(
            *alias_columns(
                row_count=F.count("*"), approx_patients=F.theta_sketch_estimate(sketch)
            )
        )
        .withColumn("approx_prevalence_pct", prevalence_pct)
    )


def aggregate_by_month_and_class(
    encounters: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate encounters by start month and class. Null keys form their own groups."""
    return (
        encounters.groupBy(
            utc_month("start_datetime").alias("year_month"), "class_code"
        )
        .agg(*alias_columns(**aggregates))
        .withColumn("year_month", format_month("year_month"))
    )


def encounter_volume(encounters: DataFrame) -> DataFrame:
    return aggregate_by_month_and_class(encounters, encounter_count=F.count("*"))


def _compute_readmission_rates(
    cases_df: DataFrame,
    group_cols: tuple[str, ...],
    readmitted_count: Column,
    min_patients: int,
) -> DataFrame:
    """Compute rates from one row per patient and group, suppressing groups below `min_patients`."""
    rate = percentage(F.col("readmitted_count"), F.col("patient_count"))
    return (
        cases_df.groupBy(*group_cols)
        .agg(
            *alias_columns(
                patient_count=F.count("*"), readmitted_count=readmitted_count
            )
        )
        .filter(F.col("patient_count") >= min_patients)
        .withColumn("readmission_rate_pct", rate)
    )


def readmission_by_condition(
    conditions: DataFrame, outcomes_df: DataFrame, min_patients: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute rates per active diagnosis from each patient's `readmitted_30d` in `outcomes_df`.

    `readmitted_count` counts the diagnosis records of readmitted patients, so duplicates can push
    the rate above 100%. `compute_readmitted_share_by_condition` counts each patient once.
    """
    record_counts_df = (
        _filter_active(conditions).groupBy("patient_id", *DIAGNOSIS).count()
    )
    cases_df = record_counts_df.join(
        outcomes_df.select("patient_id", "readmitted_30d"), "patient_id"
    )
    readmitted_count = F.sum(
        F.when(F.col("readmitted_30d"), F.col("count")).otherwise(0)
    )
    rates_df = _compute_readmission_rates(
        cases_df, DIAGNOSIS, readmitted_count, min_patients
    )
    return rates_df.withColumn(
        "readmission_rate_pct", F.round("readmission_rate_pct", 2)
    )


def compute_readmitted_share_by_condition(
    conditions: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    min_patients: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the percentage of patients with a stay-level readmission per active diagnosis code."""
    outcomes_df = (
        with_readmission_outcome(build_inpatient_stays(encounters))
        .filter("readmitted_30d")
        .select("patient_id", "readmitted_30d")
        .distinct()
    )
    cases_df = (
        _filter_coded(_filter_active(conditions))
        .select("patient_id", "snomed_code")
        .distinct()
        .join(patients.select("patient_id"), "patient_id")
        .join(outcomes_df, "patient_id", "left")
    )
    return _compute_readmission_rates(
        cases_df, ("snomed_code",), F.count("readmitted_30d"), min_patients
    )


def _with_age_band(patients: DataFrame, as_of: date) -> DataFrame:
    return patients.withColumn("age_band", age_band(F.col("birth_date"), as_of))


def compute_age_distribution(patients: DataFrame, as_of: date) -> DataFrame:
    """Count total and deceased patients by 10-year age band and gender."""
    return (
        _with_age_band(patients, as_of)
        .groupBy("age_band", "gender")
        .agg(
            *alias_columns(
                patient_count=F.count("*"), deceased_count=F.count_if("deceased")
            )
        )
        .withColumn("population_share", F.col("patient_count") / row_count(patients))
    )


def get_top_conditions(
    conditions: DataFrame, patients: DataFrame, as_of: date, top_n: int = TOP_CONDITIONS
) -> DataFrame:
    """Return the `top_n` diagnosis codes by patient count in each 10-year age band."""
    age_bands_df = (
        _with_age_band(patients, as_of).select("patient_id", "age_band").dropna()
    )
    # Safe to broadcast: plausible ages span at most 13 bands.
    band_sizes_df = F.broadcast(
        age_bands_df.groupBy("age_band").agg(*alias_columns(band_size=F.count("*")))
    )
    rank_window = Window.partitionBy("age_band").orderBy(
        F.desc("patient_count"), "snomed_code"
    )
    return (
        _filter_coded(conditions)
        .select("patient_id", "snomed_code")
        .distinct()
        .join(age_bands_df, "patient_id")
        .groupBy("age_band", "snomed_code")
        .agg(*alias_columns(patient_count=F.count("*")))
        .withColumn("condition_rank", F.row_number().over(rank_window))
        .filter(F.col("condition_rank") <= top_n)
        .join(band_sizes_df, "age_band")
        .withColumn("band_share", F.col("patient_count") / F.col("band_size"))
        .select(
            "age_band", "condition_rank", "snomed_code", "patient_count", "band_share"
        )
    )


def compute_comorbidities(
    conditions: DataFrame, patients: DataFrame, min_patients: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Find pairs of active diagnoses that co-occur in patients and compute their lift."""
    baskets_df = (
        _filter_coded(_filter_active(conditions))
        .groupBy("patient_id")
        .agg(F.collect_set("snomed_code"))
        .join(patients.select("patient_id"), "patient_id")
        .toDF("basket", "items")
    )
    lift_numerator = F.col("patient_count").cast("double") * row_count(patients)
    return (
        find_frequent_pairs(baskets_df, min_patients)
        .toDF("code_a", "code_b", "patient_count", "patients_a", "patients_b")
        .withColumn(
            "lift",
            lift_numerator / (F.col("patients_a").cast("double") * F.col("patients_b")),
        )
    )
