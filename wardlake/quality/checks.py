"""Data quality checks for bronze, silver and gold. All rows are checked, with no sampling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions.clinical import MAX_PLAUSIBLE_AGE
from wardlake.functions.fhir import CORE_TYPES
from wardlake.functions.strict_json import is_valid_json
from wardlake.functions.times import age_in_years
from wardlake.functions.values import is_blank, ratio_or_zero
from wardlake.governance.masking import PERSONAL_COLUMNS
from wardlake.operators.projection import alias_columns, union_all
from wardlake.quality import gate
from wardlake.quality.gate import (
    WARN,
    WHOLE_TABLE,
    Check,
    at_least,
    build_check_results,
    run_checks,
)
from wardlake.sources.extract import Source
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import CLINICAL_ENTITIES
from wardlake.sources.store import Store

MIN_BRONZE_ROWS = 100
BRONZE_COLUMNS = (
    "raw_json",
    "resource_id",
    "ingestion_timestamp",
    "source_file",
    "batch_id",
)

# Check name -> (minimum percentage of non-null values, column to check in each table).
COMPLETENESS_RULES = {
    "date_filled": (
        90,
        {
            "patient": "birth_date",
            "condition": "onset_date",
            "encounter": "start_datetime",
            "medication": "authored_on",
            "observation": "effective_datetime",
            "procedure": "performed_start",
        },
    ),
    "code_filled": (
        80,
        {
            "condition": "snomed_code",
            "medication": "rxnorm_code",
            "observation": "loinc_code",
            "procedure": "snomed_code",
        },
    ),
}

PLAUSIBLE_READMISSION_RATE = (0.05, 0.40)
FORBIDDEN_GOLD_COLUMNS = (*PERSONAL_COLUMNS["patient"], "address")
CRITICAL_FEATURES = (
    "age",
    "active_condition_count",
    "total_encounters",
    "inpatient_count",
    "total_medication_count",
)
NON_NEGATIVE_FEATURES = (*CRITICAL_FEATURES, "emergency_count", "total_procedure_count")


def run_gate(store: Store, source: Source, layer: str, clock: Clock) -> int:
    """Run one layer's checks, persist the results, and return the number of failed checks.

    Bronze and silver are read from `source`. Gold is always read from `store`.
    """
    if layer == "bronze":
        results_df = run_bronze_checks(source.bronze(*CORE_TYPES, as_stored=True))
    elif layer == "silver":
        clinical_dfs = {entity: source.silver(entity) for entity in CLINICAL_ENTITIES}
        results_df = run_silver_checks(
            source.silver("patient", as_stored=True), clinical_dfs, clock.today
        )
    elif layer == "gold":
        results_df = run_gold_checks(store)
    else:
        raise ValueError(f"there is no quality gate for {layer!r}")
    return gate.record(store, layer, results_df)


def run_bronze_checks(bronze_df: DataFrame) -> DataFrame:
    """Run six checks per core resource type in a single pass, including types with no rows."""
    missing_columns = [name for name in BRONZE_COLUMNS if name not in bronze_df.columns]
    metrics_df = (
        bronze_df.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        )
        .groupBy("resource_type", "batch_id", "resource_id")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                valid=F.sum(is_valid_json(F.col("raw_json")).cast("int")),
            )
        )
        .groupBy("resource_type")
        .agg(
            *alias_columns(
                row_count=F.sum("rows"),
                blank_ids=F.sum(F.when(is_blank("resource_id"), F.col("rows"))),
                invalid=F.sum("rows") - F.sum("valid"),
                repeated_ids=F.count_if(F.col("rows") > 1),
            )
        )
    )
    checks = [
        Check("table_exists", WHOLE_TABLE, F.col("row_count") > 0, at_least(1)),
        Check("min_rows", WHOLE_TABLE, F.col("row_count"), at_least(MIN_BRONZE_ROWS)),
        Check("missing_ids", "resource_id", F.col("blank_ids")),
        Check("missing_columns", WHOLE_TABLE, F.lit(len(missing_columns))),
        Check("invalid_json", "raw_json", F.col("invalid")),
        Check("duplicate_ids", "resource_id", F.col("repeated_ids"), otherwise=WARN),
    ]
    expected_types = ({"resource_type": name} for name in CORE_TYPES)
    return (
        create_literal_df(
            bronze_df.sparkSession, expected_types, "resource_type string"
        )
        .join(metrics_df, "resource_type", "left")
        .fillna(0)
        .select(F.inline(build_check_results(F.col("resource_type"), checks)))
    )


def run_silver_checks(
    patients_df: DataFrame, clinical_dfs: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Check referential integrity, completeness, PII columns and ages in one pass per table."""
    patient_ids_df = patients_df.select("patient_id", F.lit(True).alias("known"))
    clinical_results = (
        _run_clinical_checks(name, df, patient_ids_df)
        for name, df in clinical_dfs.items()
    )
    return union_all([_run_patient_checks(patients_df, as_of), *clinical_results])


def _get_completeness_rules(table: str) -> list[tuple[str, str, int]]:
    return [
        (check_name, column_by_table[table], min_percent)
        for check_name, (min_percent, column_by_table) in COMPLETENESS_RULES.items()
        if table in column_by_table
    ]


def _percent(numerator: Column, denominator: Column) -> Column:
    return ratio_or_zero(numerator * 100, denominator)


def _run_patient_checks(patients_df: DataFrame, as_of: date) -> DataFrame:
    age = age_in_years(F.col("birth_date"), as_of)
    checks = [
        Check("age_range", "birth_date", F.count_if(~age.between(0, MAX_PLAUSIBLE_AGE)))
    ]
    checks += [
        Check(
            check_name,
            column,
            _percent(F.count(column), F.count("*")),
            at_least(min_percent),
        )
        for check_name, column, min_percent in _get_completeness_rules("patient")
    ]
    checks += [
        Check(
            "pii_column_present",
            column,
            F.lit(column in patients_df.columns),
            at_least(1),
        )
        for column in PERSONAL_COLUMNS["patient"]
    ]
    return run_checks("patient", patients_df, checks)


def _run_clinical_checks(
    table: str, df: DataFrame, patient_ids_df: DataFrame
) -> DataFrame:
    """Run orphan and completeness checks, pre-aggregating so each patient id is joined only once."""
    rules = _get_completeness_rules(table)
    counts_df = df.groupBy("patient_id").agg(
        *alias_columns(
            rows=F.count("*"), **{column: F.count(column) for _, column, _ in rules}
        )
    )
    orphan_count = F.coalesce(
        F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)
    )
    orphan_remark = F.format_string(
        "%.2f%% of the table's rows", _percent(orphan_count, F.sum("rows"))
    )
    checks = [Check("orphans", "patient_id", orphan_count, remark=orphan_remark)]
    checks += [
        Check(
            check_name,
            column,
            _percent(F.sum(column), F.sum("rows")),
            at_least(min_percent),
        )
        for check_name, column, min_percent in rules
    ]
    return run_checks(
        table, counts_df.join(patient_ids_df, "patient_id", "left"), checks
    )


def run_gold_checks(store: Store) -> DataFrame:
    """Check the stored gold patient tables and, if a model has been trained, the risk scores."""
    summary_df = store.gold("patient_summary")
    features_df = store.gold("patient_features")
    readmission_rate = ratio_or_zero(F.count_if("readmitted_30d"), F.count("*"))
    summary_checks = [
        *_build_patient_table_checks(summary_df),
        Check(
            "readmission_rate",
            "readmitted_30d",
            readmission_rate,
            PLAUSIBLE_READMISSION_RATE,
            WARN,
        ),
    ]
    feature_checks = [
        *_build_patient_table_checks(features_df),
        *(
            Check("no_nulls", name, F.count_if(F.isnull(name)))
            for name in CRITICAL_FEATURES
        ),
    ]
    feature_checks += [
        Check("no_negatives", name, F.count_if(F.col(name) < 0))
        for name in NON_NEGATIVE_FEATURES
    ]
    return union_all(
        [
            run_checks("patient_summary", summary_df, summary_checks),
            run_checks("patient_features", features_df, feature_checks),
            _run_score_checks(store),
        ]
    )


def _run_score_checks(store: Store) -> DataFrame:
    table = "readmission_scores"
    column = "readmission_risk_score"
    if not store.table("gold", table).exists():
        return gate.build_skipped_result(
            store.spark, table, "score_range", column, "no model has been trained"
        )
    invalid_count = F.count("*") - F.count_if(F.col(column).between(0, 1))
    return run_checks(
        table, store.gold(table), [Check("score_range", column, invalid_count)]
    )


def _build_patient_table_checks(df: DataFrame) -> list[Check]:
    key_violations = F.count("*") - F.count_distinct("patient_id")
    return [
        Check("one_row_per_patient", "patient_id", key_violations),
        Check(
            "no_pii",
            WHOLE_TABLE,
            F.lit(len(set(FORBIDDEN_GOLD_COLUMNS) & set(df.columns))),
        ),
    ]
