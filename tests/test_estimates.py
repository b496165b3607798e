"""Tests that approximate aggregates are within error bounds and accompanying counts are exact."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import index_by_key, read_rows, collect_records
from wardlake.gold import labs, population
from wardlake.gold import queries as gold
from wardlake.model.features import NUMERIC_FEATURES
from wardlake.model.queries import approx_feature_medians


def approx_count(expected_count: int):
    return pytest.approx(expected_count, rel=0.05, abs=3)


def assert_near_quantile(
    estimate: float, samples, quantile: float, rank_error: float
) -> None:
    samples = np.array(samples)
    assert samples.min() <= estimate <= samples.max()
    assert (samples < estimate).sum() <= (quantile + rank_error) * len(samples) + 1
    assert (samples <= estimate).sum() >= (quantile - rank_error) * len(samples) - 1


def test_approx_distinct_patients_per_diagnosis(spark, extract):
    patients_by_code = defaultdict(list)
    for row in read_rows(extract, "silver_condition"):
        patients_by_code[row["snomed_code"]].append(row["patient_id"])
    total_patients = len(read_rows(extract, "silver_patient"))
    estimates = index_by_key(
        gold.approx_condition_prevalence(spark, extract), "snomed_code"
    )
    assert estimates.keys() == patients_by_code.keys() - {None}
    for code, row in estimates.items():
        assert row["row_count"] == len(patients_by_code[code])
        assert row["approx_patients"] == approx_count(len(set(patients_by_code[code])))
        assert (
            row["approx_prevalence_pct"]
            == 100 * row["approx_patients"] / total_patients
        )


def test_approx_distinct_patients_per_lab_test_and_month(spark, extract):
    patients_by_code_month = defaultdict(list)
    for row in read_rows(extract, "silver_observation"):
        if row["loinc_code"] is not None and (timestamp := row["effective_datetime"]):
            patients_by_code_month[
                row["loinc_code"], 12 * timestamp.year + timestamp.month
            ].append(row["patient_id"])
    estimates = collect_records(gold.approx_observed_patients(spark, extract))
    assert len(estimates) == len(patients_by_code_month)
    for row in estimates:
        code, (year, month) = row["loinc_code"], map(int, row["year_month"].split("-"))
        monthly_patients = [
            patients_by_code_month[code, 12 * year + month - lag] for lag in range(12)
        ]
        assert row["row_count"] == len(monthly_patients[0])
        assert row["approx_patients_month"] == approx_count(
            len(set(monthly_patients[0]))
        )
        assert row["approx_patients_12m"] == approx_count(
            len(set().union(*monthly_patients))
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 100_000).cast("string").alias("patient_id"),
        F.lit("code").alias("snomed_code"),
        F.lit("code").alias("loinc_code"),
        F.timestamp_seconds(F.col("id") * 20).alias("effective_datetime"),
    )
    assert population.estimate_prevalence(
        df, df
    ).first().approx_patients == approx_count(100_000)
    monthly = index_by_key(labs.estimate_tested_patients(df), "year_month")
    assert monthly["1970-03"]["approx_patients_month"] == approx_count(
        monthly["1970-03"]["row_count"]
    )
    assert monthly["1970-03"]["approx_patients_12m"] == approx_count(100_000)


def test_approx_lab_quantiles(spark, extract):
    values_by_code_unit = defaultdict(list)
    for row in read_rows(extract, "silver_observation"):
        value = row["value_quantity"]
        if row["loinc_code"] is not None and value is not None and not np.isnan(value):
            values_by_code_unit[row["loinc_code"], row["value_unit"]].append(value)
    estimates = collect_records(gold.approx_lab_quantiles(spark, extract))
    assert len(estimates) == len(values_by_code_unit)
    for row in estimates:
        samples = values_by_code_unit[row["loinc_code"], row["value_unit"]]
        assert row["value_count"] == len(samples)
        for name, quantile in labs.QUANTILES.items():
            assert_near_quantile(row[name], samples, quantile, 0.01)


def test_approx_feature_medians(spark, extract):
    cohort = read_rows(extract, "cohort_features")
    estimates = index_by_key(approx_feature_medians(spark, extract), "feature_name")
    assert tuple(estimates) == NUMERIC_FEATURES
    for name, row in estimates.items():
        feature_values = np.array([patient[name] for patient in cohort], float)
        is_missing = np.isnan(feature_values)
        assert (row["value_count"], row["missing_count"]) == (
            (~is_missing).sum(),
            is_missing.sum(),
        )
        assert_near_quantile(
            row["approx_median"], feature_values[~is_missing], 0.5, 0.001
        )
