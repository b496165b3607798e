"""The patient summary and patient features gold tables, each with one row per patient.

Every clinical table is pre-aggregated by patient. The joins are then one-to-one and reuse the
partitioning of the aggregates, and a patient with many records shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import clinical
from wardlake.functions.times import SECONDS_PER_DAY, age_in_years
from wardlake.gold.labs import get_latest_key_labs
from wardlake.gold.readmission import with_readmission_flag
from wardlake.operators.projection import alias_columns

DEMOGRAPHICS = (
    "birth_date",
    "gender",
    "country",
    "deceased",
    "deceased_date",
    "race",
    "ethnicity",
)

# Summary columns that are included in the feature table.
SUMMARY_FEATURES = (
    "age",
    "gender",
    "country",
    "active_condition_count",
    "unique_diagnosis_count",
    "total_encounters",
    "inpatient_count",
    "emergency_count",
    "avg_los_days",
    "readmitted_30d",
)

# An aggregate expression and its default value for patients with no records.
Measure = tuple[Column, int | bool | None]


def _diagnosis_measures() -> dict[str, Measure]:
    # Set sizes are bounded by the number of distinct codes, not by a patient's record count.
    return {
        "total_condition_count": (F.count("*"), 0),
        "active_condition_count": (
            F.count_if(F.col("clinical_status") == clinical.ACTIVE),
            0,
        ),
        "condition_list": (F.sort_array(F.collect_set("snomed_display")), None),
        "unique_diagnosis_count": (
            F.size(F.collect_set("snomed_code")).cast("bigint"),
            0,
        ),
    }


def _visit_measures() -> dict[str, Measure]:
    def count_encounters(class_code: str) -> Measure:
        return F.count_if(F.col("class_code") == class_code), 0

    # Integer seconds sum exactly, so the rounded mean does not depend on row order.
    duration_seconds = F.unix_seconds("end_datetime") - F.unix_seconds("start_datetime")
    avg_los_days = F.try_divide(
        F.sum(duration_seconds), F.count(duration_seconds) * SECONDS_PER_DAY
    )
    return {
        "total_encounters": (F.count("*"), 0),
        "inpatient_count": count_encounters(clinical.INPATIENT),
        "emergency_count": count_encounters(clinical.EMERGENCY),
        "outpatient_count": count_encounters(clinical.OUTPATIENT),
        "last_encounter_date": (F.max("start_datetime"), None),
        "first_encounter_date": (F.min("start_datetime"), None),
        "avg_los_days": (F.round(avg_los_days, 2), None),
    }


def _medication_measures(as_of: date) -> dict[str, Measure]:
    return {
        "total_medication_count": (F.count_distinct("medication_id"), 0),
        "active_medication_count": (F.count_if(clinical.is_active_prescription()), 0),
        "chronic_medication_count": (
            F.count_if(clinical.is_chronic_prescription(as_of)),
            0,
        ),
        "unique_medication_count": (F.count_distinct("rxnorm_code"), 0),
    }


def _procedure_measures() -> dict[str, Measure]:
    def count_matching(keywords: tuple[str, ...]) -> Column:
        return F.count_if(clinical.contains_any(F.col("snomed_display"), keywords))

    return {
        "total_procedure_count": (F.count("*"), 0),
        "surgical_procedure_count": (count_matching(clinical.SURGERY_KEYWORDS), 0),
        "has_dialysis": (count_matching(clinical.DIALYSIS_KEYWORDS) > 0, False),
    }


def _with_measures(
    patients: DataFrame, records: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    aggregates = {name: aggregate for name, (aggregate, _) in measures.items()}
    defaults = {
        name: value for name, (_, value) in measures.items() if value is not None
    }
    aggregated_df = records.groupBy("patient_id").agg(*alias_columns(**aggregates))
    return patients.join(aggregated_df, "patient_id", "left").fillna(defaults)


def patient_summary(
    patients: DataFrame, conditions: DataFrame, encounters: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each patient's demographics, diagnoses, utilization and 30-day readmission.

    Names, record numbers and addresses are not read, so masked input gives the same result.
    """
    age = age_in_years(F.col("birth_date"), as_of).alias("age")
    return (
        patients.select("patient_id", *DEMOGRAPHICS, age)
        .transform(_with_measures, conditions, _diagnosis_measures())
        .transform(_with_measures, encounters, _visit_measures())
        .transform(with_readmission_flag, encounters)
    )


def patient_features(
    summary: DataFrame,
    medications: DataFrame,
    observations: DataFrame,
    procedures: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build model features from the summary, medications, latest labs, procedures and risk flags."""
    features_df = (
        summary.select("patient_id", *SUMMARY_FEATURES)
        .transform(_with_measures, medications, _medication_measures(as_of))
        .join(get_latest_key_labs(observations), "patient_id", "left")
        .transform(_with_measures, procedures, _procedure_measures())
    )
    return features_df.withColumns(clinical.risk_flags(features_df.columns))
