"""Tests for landing folder edge cases and for file- and entry-level reconciliation."""

import json
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLOCK,
    make_bundle,
    write_landing_files,
    make_bundle_files,
    collect_records,
    make_resource,
    run_sql,
    settings,
    values,
)
from wardlake.bronze import bundles
from wardlake.bronze import sql as bronze_sql
from wardlake.bronze.ingest import IncrementalIngest, ingest, quarantine_files
from wardlake.clock import Clock
from wardlake.plans import queries
from wardlake.plans.reconcile import OUTCOME_COLUMNS, load_and_reconcile, reconcile
from wardlake.sources.landing import read_landing
from wardlake.streaming.jobs import follow_landing
from wardlake.streaming.runner import StreamRunner

FILE_SIZE_LIMIT_CONF = {"spark.sql.sources.binaryFile.maxLength": "10000"}


def make_patient_bundle(patient_id: str) -> str:
    return make_bundle(make_resource("Patient", patient_id))


def corrupt_checksum(path) -> None:
    """Write an invalid CRC sidecar so that Hadoop fails when it opens the file."""
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(400))


@pytest.mark.parametrize("streamed", [False, True])
def test_loads_hidden_files_and_never_opens_ignored_files(
    spark, store, tmp_path, caplog, streamed
):
    folder = tmp_path / "in"
    contents = {
        name: make_patient_bundle(name)
        for name in ("a+b.json", "_b.json", "old/c.json", "d.txt")
    }
    source = write_landing_files(
        folder, contents | {"old/archive.zip": "x" * 20_000, "huge.json": " " * 20_000}
    )
    for ignored_path in ("old/c.json", "d.txt"):
        corrupt_checksum(folder / ignored_path)

    with settings(spark, FILE_SIZE_LIMIT_CONF):
        for _ in range(2):
            if streamed:
                follow_landing(StreamRunner(store), source)
            else:
                ingest(store, read_landing(spark, source), CLOCK)
    assert values(store.bronze(), "source_file", "resource_id") == [
        ("_b.json", "_b.json"),
        ("a+b.json", "a+b.json"),
    ]
    assert "skipped 'huge.json'" in caplog.text


def test_oversized_file_is_quarantined_without_content(spark, store, tmp_path):
    source = write_landing_files(
        tmp_path / "in", {"old/archive.zip": "x" * 20_000, "_notes": "hello"}
    )
    with settings(spark, FILE_SIZE_LIMIT_CONF):
        quarantined_df = quarantine_files(store, read_landing(spark, source))
    contents = dict(values(quarantined_df, "file_path", "content"))
    assert contents == {"_notes": "hello", "old/archive.zip": None}


def test_backdated_file_is_ingested_without_rereading_loaded_files(
    spark, store, tmp_path
):
    job = IncrementalIngest(store)
    folder = tmp_path / "in"
    job.run(
        read_landing(
            spark, write_landing_files(folder, {"a.json": make_patient_bundle("a")})
        ),
        CLOCK,
    )
    corrupt_checksum(folder / "a.json")
    write_landing_files(folder, {"b.json": make_patient_bundle("b")})
    os.utime(folder / "b.json", (1e9, 1e9))
    job.run(read_landing(spark, str(folder)), Clock.at("2025-01-02"))
    assert values(store.bronze(), "resource_id") == [("a",), ("b",)]


def test_reused_run_time_is_rejected_if_loaded_files_are_missing_or_modified(
    spark, store
):
    first_delivery = {"a.json": make_patient_bundle("a")}
    second_delivery = {"b.json": make_patient_bundle("b")}
    ingest(store, make_bundle_files(spark, first_delivery), CLOCK)
    modified_df = make_bundle_files(
        spark, {"a.json": make_patient_bundle("c")}
    ).withColumn("modified_at", CLOCK.stamp)
    for conflicting_df in (make_bundle_files(spark, second_delivery), modified_df):
        with pytest.raises(ValueError, match="holds 'a.json'"):
            ingest(store, conflicting_df, CLOCK)
    ingest(store, make_bundle_files(spark, first_delivery | second_delivery), CLOCK)
    assert values(store.bronze(), "resource_id") == [("a",), ("b",)]


def test_preserves_json_types_and_numeric_precision(spark, store):
    numbers_json = (
        "[1e999, -12345678901234567.5, 0.10000000000000000001, 7.0, 12, 1E-400]"
    )
    strings_json = json.dumps(['{"a": 1}', " {", 'x", 1e999]', "\\", "3e1234"])
    fields = (
        f'"id": "{{p}}", "_x": 1, "n": 1e999, "v": {numbers_json}, "t": {strings_json}'
    )
    resource_json = f'{{"resourceType": "Patient", {fields}}}'
    stringified_entry = json.dumps({"resource": make_resource("Patient", "ghost")})
    entries = [
        json.dumps(stringified_entry),
        json.dumps("\n " + stringified_entry),
        f'{{"resource": {resource_json}}}',
    ]
    content = f'{{"resourceType": "Bundle", "entry": [{", ".join(entries)}]}}'
    # The second file contains an intentionally malformed number (leading zero).
    files_df = make_bundle_files(
        spark, {"a.json": content, "b.json": content.replace("-123", "-0123")}
    )

    assert ingest(store, files_df, CLOCK)["files_unparsable"] == 1
    ((resource_id, raw_json),) = values(store.bronze(), "resource_id", "raw_json")
    assert resource_id == "{p}"
    stored_resource = json.loads(raw_json, parse_float=Decimal)
    assert (
        stored_resource | {"_x": 1}
        == json.loads(resource_json, parse_float=Decimal)
        != stored_resource
    )
    assert values(bundles.count_entries_by_type(files_df)) == [
        (None, 2, 1, False),
        ("Patient", 1, 1, True),
    ]


def test_reconciliation_counts_each_entry_under_one_outcome(spark, store, caplog):
    orphan_condition = {"resourceType": "Condition"}
    other_resources = (
        make_resource("Claim"),
        make_resource("CarePlan"),
        make_resource("Encounter"),
        orphan_condition,
    )
    contents = {
        "_a.json": make_bundle(make_resource("Patient"), *other_resources),
        "b.json": make_bundle(make_resource("Patient"), make_resource("Patient")),
        "bare.json": '{"resourceType": "Bundle", "entry": {"resource": {}}}',
        "cut.json": "{",
        "old/c.json": make_patient_bundle("c"),
    }
    files_df = make_bundle_files(spark, contents)
    assert values(load_and_reconcile(store, files_df, CLOCK)) == [
        ("_a.json", "loaded", 5, 1, 1, 1, 1, 1),
        ("b.json", "loaded", 2, 0, 0, 0, 1, 1),
        ("bare.json", "loaded", 0, 0, 0, 0, 0, 0),
        ("cut.json", "invalid_json", 0, 0, 0, 0, 0, 0),
        ("old/c.json", "not_scanned", 0, 0, 0, 0, 0, 0),
    ]
    totals_table = store.table("reports", "delivery_totals")
    assert values(totals_table.read().drop("batch_id")) == [
        ("bronze", 6, 6, 0),
        ("silver", 2, 2, 0),
    ]

    encounter_table = store.table("silver", "encounter")
    encounter_table.rewrite(encounter_table.read().filter(F.lit(False)))
    reconcile(store, files_df, CLOCK.batch_id)
    assert values(totals_table.read(), "layer", "difference") == [
        ("bronze", 0),
        ("silver", -1),
    ]
    assert "'difference': -1" in caplog.text


def test_sample_delivery_reconciliation_matches_reference_sql(spark, extract):
    report_rows = collect_records(queries.reconcile_delivery(spark, extract))
    skip_reasons = dict(
        row[:2] for row in run_sql(bronze_sql.SKIPPED_FILES, extract).fetchall()
    )
    loaded_counts = Counter()
    for path, _, _, row_count in run_sql(
        bronze_sql.ROWS_PER_LOADED_FILE, extract
    ).fetchall():
        loaded_counts[path] += row_count
    assert len(report_rows) == len(run_sql("FROM bundle_files", extract))
    for report_row in report_rows:
        assert report_row["outcome"] == skip_reasons.get(
            report_row["file_path"], "loaded"
        )
        assert (
            sum(report_row[column] for column in OUTCOME_COLUMNS)
            == loaded_counts[report_row["file_path"]]
        )
    entry_counts = run_sql(bronze_sql.ENTRY_COUNTS_BY_TYPE, extract).fetchall()
    assert sum(report_row["entry_count"] for report_row in report_rows) == sum(
        row[1] for row in entry_counts
    )
