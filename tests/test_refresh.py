"""Check that end-to-end refreshes, including resumed runs, match the individual jobs' output."""

from hashlib import sha256

import pytest

from tests.support import (
    CLOCK,
    assert_matches_sql,
    make_bundle,
    make_bundle_files,
    collect_records,
    make_resource,
    run_sql,
    stopped_before_note,
    values,
    write_extract,
)
from wardlake.bronze.ingest import IncrementalIngest
from wardlake.bronze.queries import ingest_bundles_to_bronze
from wardlake.clock import Clock
from wardlake.gold import sql as gold_sql
from wardlake.gold.publish import BUILD_TIMESTAMP_COLUMN, GOLD_TABLES
from wardlake.governance.audit import AuditLog
from wardlake.plans.queries import run_bundles_to_gold
from wardlake.plans.refresh import TableRefresh, refresh_model
from wardlake.silver import sql as silver_sql
from wardlake.sources.extract import Extract

SILVER_SQL = {
    "silver_patient": silver_sql.PATIENTS,
    "silver_condition": silver_sql.CONDITIONS,
    "silver_encounter": silver_sql.ENCOUNTERS,
    "silver_medication": silver_sql.MEDICATIONS,
    "silver_observation": silver_sql.OBSERVATIONS,
    "silver_procedure": silver_sql.PROCEDURES,
}


@pytest.fixture(scope="module")
def silver_of_the_bundles(spark, extract, tmp_path_factory) -> str:
    """Build an extract of silver tables from the sample bundles using the reference SQL."""
    bronze_rows = collect_records(ingest_bundles_to_bronze(spark, extract))
    bronze_extract = write_extract(
        tmp_path_factory.mktemp("bronze"), bronze_resources=bronze_rows
    )
    tables = {
        name: run_sql(sql, bronze_extract).to_arrow_table().to_pylist()
        for name, sql in SILVER_SQL.items()
    }
    return write_extract(tmp_path_factory.mktemp("silver"), **tables)


def test_bundles_to_gold_features_match_reference_sql(
    spark, extract, silver_of_the_bundles
):
    features_df = run_bundles_to_gold(spark, extract)
    assert_matches_sql(features_df, gold_sql.PATIENT_FEATURES, silver_of_the_bundles)


def test_refresh_resumes_after_failure_in_each_layer(
    spark, store, extract, silver_of_the_bundles
):
    files = Extract(spark, extract).bundle_files()
    for step in ("bronze", "silver_patient", "gold"):
        with stopped_before_note(f"{step}.json"):
            TableRefresh(store, CLOCK).run(files)
    report = TableRefresh(store, CLOCK).run(files)

    features_df = store.gold("patient_features").drop(BUILD_TIMESTAMP_COLUMN)
    assert_matches_sql(features_df, gold_sql.PATIENT_FEATURES, silver_of_the_bundles)
    assert store.bronze().count() == sum(report["bronze"]["rows"].values())
    assert all(store.table("gold", name).exists() for name in GOLD_TABLES)
    for name in ("patient", "medication"):
        assert (
            store.table("silver", f"{name}_masked").read().count()
            == store.silver(name).count()
        )
    for layer, failed_count in report["failed_checks"].items():
        assert (
            store.table("quality", layer).read().filter("status = 'FAIL'").count()
            == failed_count
        )
    audit_entries = values(
        AuditLog(store).read(), "action", "schema_name", "table_name"
    )
    assert len(audit_entries) == len(set(audit_entries))
    assert {
        ("READ", "silver", "patient"),
        ("WRITE", "gold", "patient_features"),
    } <= set(audit_entries)


def test_refresh_without_files_writes_empty_tables(spark, store):
    report = TableRefresh(store, CLOCK).run(make_bundle_files(spark, {}))
    assert report["bronze"]["files_found"] == 0
    assert report["gold"]["patient_features"]["rows_written"] == 0
    assert all(store.gold(name).isEmpty() for name in GOLD_TABLES)


def test_refresh_supports_incremental_ingestion_and_salted_hashes(spark, store):
    initial_bundles = {
        "a.json": make_bundle(make_resource("Patient"), make_resource("Encounter"))
    }
    IncrementalIngest(store).run(
        make_bundle_files(spark, initial_bundles), Clock.at("2024-12-31")
    )
    files = make_bundle_files(
        spark, initial_bundles | {"b.json": make_bundle(make_resource("Encounter"))}
    )
    TableRefresh(store, CLOCK, new_only=True, salt="made up").run(files)
    assert values(store.gold("patient_summary"), "total_encounters") == [(2,)]
    masked_df = store.table("silver", "patient_masked").read()
    assert values(masked_df, "given_name") == [(sha256(b"made up").hexdigest(),)]
