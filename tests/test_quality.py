"""Test that data quality gates pass valid tables and report the exact failures for invalid ones."""

from pyspark.sql import functions as F

from tests.support import (
    CLOCK,
    at,
    bronze,
    make_bronze_row,
    collect_records,
    make_resource,
    silver,
    values,
)
from wardlake.functions.fhir import CORE_TYPES
from wardlake.quality import checks


def get_failed_checks(results_df) -> set[tuple]:
    non_passing_df = results_df.filter("status != 'PASS'")
    return set(values(non_passing_df, "status", "check_name", "table_name", "observed"))


def test_bronze_warnings_do_not_fail_quality_gate(spark, store):
    resources = [
        make_resource(resource_type, id=str(i))
        for resource_type in CORE_TYPES
        for i in range(100)
    ]
    store.append_bronze(bronze(spark, *resources, resources[0]), "one")
    assert checks.run_gate(store, store, "bronze", CLOCK) == 0
    results_df = store.table("quality", "bronze").read()
    assert results_df.count() == 36
    assert get_failed_checks(results_df) == {("WARN", "duplicate_ids", "Patient", 1)}


def test_bronze_checks_report_failures(spark):
    # Two of the JSON payloads are intentionally malformed.
    rows = (
        make_bronze_row(payload, resource_type="Patient")
        for payload in ("[]", "{'a': 1}", "")
    )
    failed_checks = get_failed_checks(
        checks.run_bronze_checks(bronze(spark, *rows).drop("source_file"))
    )
    assert {check for check in failed_checks if check[2] == "Patient"} == {
        ("FAIL", "min_rows", "Patient", 3),
        ("FAIL", "missing_ids", "Patient", 3),
        ("FAIL", "missing_columns", "Patient", 1),
        ("FAIL", "invalid_json", "Patient", 2),
        ("WARN", "duplicate_ids", "Patient", 1),
    }
    assert ("FAIL", "table_exists", "Encounter", 0) in failed_checks


def test_silver_checks_use_inclusive_thresholds_and_report_orphan_percentage(spark):
    birth_dates = ["1904-01-02", "1904-01-01", "2025-01-02", "unknown"]
    patients = silver(
        spark,
        "patient",
        ({"patient_id": dob, "birth_date": dob} for dob in birth_dates),
    )
    procedures = (
        {
            "patient_id": "unknown" if i else "nobody",
            "performed_start": at("2024-01-01") if i < 9 else None,
            "snomed_code": "" if i < 7 else None,
        }
        for i in range(10)
    )
    clinical_tables = {
        "procedure": silver(spark, "procedure", procedures),
        "encounter": silver(spark, "encounter", []),
    }
    results_df = checks.run_silver_checks(
        patients.drop("mrn"), clinical_tables, CLOCK.today
    )
    assert get_failed_checks(results_df) == {
        ("FAIL", "age_range", "patient", 2),
        ("FAIL", "pii_column_present", "patient", 0),
        ("FAIL", "orphans", "procedure", 1),
        ("FAIL", "code_filled", "procedure", 70),
        ("FAIL", "date_filled", "encounter", 0),
    }
    assert "10.00% of the table's rows" in [
        row["remark"] for row in collect_records(results_df)
    ]


def test_gold_checks_skip_score_range_until_scores_exist(spark, store):
    valid_df = spark.range(10).select(
        F.col("id").alias("patient_id"),
        (F.col("id") < 4).alias("readmitted_30d"),
        *(F.lit(0).alias(name) for name in checks.NON_NEGATIVE_FEATURES),
    )
    store.table("gold", "patient_summary").overwrite(valid_df)
    store.table("gold", "patient_features").overwrite(valid_df)
    skipped_check = ("SKIP", "score_range", "readmission_scores", None)
    assert get_failed_checks(checks.run_gold_checks(store)) == {skipped_check}

    invalid_df = valid_df.union(valid_df).withColumns(
        {"address": F.lit("x"), "readmitted_30d": F.lit(True)}
    )
    store.table("gold", "patient_summary").overwrite(invalid_df)
    scores_df = spark.range(4).select((F.col("id") / 2).alias("readmission_risk_score"))
    store.table("gold", "readmission_scores").overwrite(scores_df)
    assert get_failed_checks(checks.run_gold_checks(store)) == {
        ("FAIL", "one_row_per_patient", "patient_summary", 10),
        ("FAIL", "no_pii", "patient_summary", 1),
        ("WARN", "readmission_rate", "patient_summary", 1),
        ("FAIL", "score_range", "readmission_scores", 1),
    }
