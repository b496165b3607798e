"""What the quality gates return, stated plainly in DuckDB SQL. The tests compare the two."""

from wardlake.bronze.sql import LANDING_METRICS, DUPLICATE_IDS
from wardlake.gold.sql import AGE, PATIENT_FEATURES, PATIENT_SUMMARY


def _check_sql(
    name: str,
    table: str,
    column: str,
    observed: str,
    passes: str = "= 0",
    otherwise: str = "FAIL",
) -> str:
    return f"""
    SELECT '{name}' AS check_name, '{table}' AS table_name, '{column}' AS column_name, observed,
           if(observed {passes}, 'PASS', '{otherwise}') AS status
    FROM (SELECT (SELECT {observed})::DOUBLE AS observed)"""


def _count_matching_columns(table: str, *names: str) -> str:
    return f"count(*) FROM (DESCRIBE SELECT * FROM {table}) WHERE column_name IN {list(names)}"


def _completeness_check(name: str, table: str, column: str, minimum: int) -> str:
    share = (
        f"coalesce(100 * count({column}) / nullif(count(*), 0), 0) FROM silver_{table}"
    )
    return _check_sql(name, table, column, share, f">= {minimum}")


_LINEAGE_COLUMNS = (
    "raw_json",
    "resource_id",
    "ingestion_timestamp",
    "source_file",
    "batch_id",
)
_PII_COLUMNS = ("family_name", "given_name", "mrn", "city", "postal_code")

BRONZE_RESULTS = f"""
WITH figures AS (
    SELECT resource_type, least(row_count, 1) AS table_exists, row_count AS min_rows, missing_ids,
           5 - (SELECT {_count_matching_columns("bronze_resources", *_LINEAGE_COLUMNS)}) AS missing_columns,
           invalid_json,
           (SELECT count(*) FROM ({DUPLICATE_IDS}) AS repeated
            WHERE repeated.resource_type = landing.resource_type) AS duplicate_ids
    FROM ({LANDING_METRICS}) AS landing)
SELECT check_name, resource_type, observed, CASE
    WHEN check_name = 'table_exists' THEN if(observed = 1, 'PASS', 'FAIL')
    WHEN check_name = 'min_rows' THEN if(observed >= 100, 'PASS', 'FAIL')
    WHEN observed = 0 THEN 'PASS'
    WHEN check_name = 'duplicate_ids' THEN 'WARN'
    ELSE 'FAIL' END AS status
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (resource_type)) INTO NAME check_name VALUE observed)
"""

SILVER_RESULTS = " UNION ALL ".join(
    [
        *(
            _check_sql(
                "orphans",
                table,
                "patient_id",
                f"count(*) FROM silver_{table} ANTI JOIN silver_patient USING (patient_id)",
            )
            for table in (
                "condition",
                "encounter",
                "medication",
                "observation",
                "procedure",
            )
        ),
        _completeness_check("date_filled", "patient", "birth_date", 90),
        _completeness_check("date_filled", "condition", "onset_date", 90),
        _completeness_check("date_filled", "encounter", "start_datetime", 90),
        _completeness_check("date_filled", "medication", "authored_on", 90),
        _completeness_check("date_filled", "observation", "effective_datetime", 90),
        _completeness_check("date_filled", "procedure", "performed_start", 90),
        _completeness_check("code_filled", "condition", "snomed_code", 80),
        _completeness_check("code_filled", "medication", "rxnorm_code", 80),
        _completeness_check("code_filled", "observation", "loinc_code", 80),
        _completeness_check("code_filled", "procedure", "snomed_code", 80),
        *(
            _check_sql(
                "pii_column_present",
                "patient",
                name,
                _count_matching_columns("silver_patient", name),
                "= 1",
            )
            for name in _PII_COLUMNS
        ),
        _check_sql(
            "age_range",
            "patient",
            "birth_date",
            f"count(*) FROM silver_patient WHERE {AGE} NOT BETWEEN 0 AND 120",
        ),
    ]
)

_GOLD_QUERIES = {
    "patient_summary": PATIENT_SUMMARY,
    "patient_features": PATIENT_FEATURES,
}
_CRITICAL_FEATURES = (
    "age",
    "active_condition_count",
    "total_encounters",
    "inpatient_count",
    "total_medication_count",
)


def _feature_violation_check(name: str, column: str, condition: str) -> str:
    rows = f"count(*) FROM patient_features WHERE {column} {condition}"
    return _check_sql(name, "patient_features", column, rows)


_GOLD_CHECKS = [
    *(
        _check_sql(
            "one_row_per_patient",
            table,
            "patient_id",
            f"count(*) - count(DISTINCT patient_id) FROM {table}",
        )
        for table in _GOLD_QUERIES
    ),
    *(
        _check_sql(
            "no_pii",
            table,
            "*",
            _count_matching_columns(f"({rows})", *_PII_COLUMNS, "address"),
        )
        for table, rows in _GOLD_QUERIES.items()
    ),
    *(
        _feature_violation_check("no_nulls", column, "IS NULL")
        for column in _CRITICAL_FEATURES
    ),
    *(
        _feature_violation_check("no_negatives", column, "< 0")
        for column in (*_CRITICAL_FEATURES, "emergency_count", "total_procedure_count")
    ),
    _check_sql(
        "readmission_rate",
        "patient_summary",
        "readmitted_30d",
        "coalesce(avg(readmitted_30d::INTEGER), 0) FROM patient_summary",
        "BETWEEN 0.05 AND 0.40",
        "WARN",
    ),
]

GOLD_RESULTS = f"""
WITH patient_summary AS MATERIALIZED ({PATIENT_SUMMARY}),
     patient_features AS MATERIALIZED ({PATIENT_FEATURES})
{" UNION ALL ".join(_GOLD_CHECKS)}
"""
