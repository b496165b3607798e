"""Shared clinical definitions used by the gold tables and the model."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.times import age_in_years

# HL7 encounter classes.
INPATIENT = "IMP"
EMERGENCY = "EMER"
OUTPATIENT = "AMB"

ACTIVE = "active"
READMISSION_DAYS = 30
CHRONIC_AFTER_DAYS = 90
MAX_PLAUSIBLE_AGE = 120

# Groups with fewer patients are suppressed in reports to prevent re-identification.
MIN_GROUP_SIZE = 10

# LOINC codes of the lab results and vital signs that the model uses.
KEY_LABS = {
    "hba1c": "4548-4",
    "bmi": "39156-5",
    "systolic_bp": "8480-6",
    "diastolic_bp": "8462-4",
    "cholesterol": "2093-3",
    "egfr": "33914-3",
    "blood_glucose": "2345-7",
}

# Risk flag -> (source column, comparison operator, clinical threshold).
RISK_FLAGS = {
    "is_diabetic": ("hba1c", operator.ge, 6.5),
    "is_obese": ("bmi", operator.ge, 30),
    "is_hypertensive": ("systolic_bp", operator.ge, 140),
    "has_ckd": ("egfr", operator.lt, 60),
    "is_elderly": ("age", operator.ge, 65),
}

# Keywords that classify a procedure name as surgery or dialysis.
SURGERY_KEYWORDS = (
    "surgery",
    "surgical",
    "operation",
    "excision",
    "repair",
    "replacement",
)
DIALYSIS_KEYWORDS = ("dialysis",)


def risk_flags(columns: Collection[str]) -> dict[str, Column]:
    """Return the risk flags derivable from `columns`. A flag is null if its input is null."""
    return {
        name: compare(F.col(column), threshold)
        for name, (column, compare, threshold) in RISK_FLAGS.items()
        if column in columns
    }


def is_active_prescription() -> Column:
    return F.col("status") == ACTIVE


def is_chronic_prescription(as_of: date) -> Column:
    """Check whether a prescription is active and was authored over 90 days before `as_of`."""
    cutoff_date = as_of - timedelta(days=CHRONIC_AFTER_DAYS)
    return is_active_prescription() & (F.col("authored_on") < F.lit(cutoff_date))


def contains_any(text: Column, keywords: Collection[str]) -> Column:
    """Check for a case-insensitive substring match on any of the lowercase `keywords`."""
    return F.lower(text).rlike("|".join(keywords))


def age_band(birth_date: Column, as_of: date) -> Column:
    """Return the lower bound of the 10-year age band, or null for an unknown or implausible age."""
    age = age_in_years(birth_date, as_of)
    return F.when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10)
