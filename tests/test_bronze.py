"""Tests that ingestion loads supported resources from valid files once and reports the rest."""

import json
import logging
from pathlib import Path

import pytest

from tests.support import (
    CLOCK,
    bronze,
    make_bronze_row,
    make_bundle,
    index_by_key,
    write_landing_files,
    make_bundle_files,
    read_rows,
    collect_records,
    make_resource,
    stopped_before_note,
    values,
)
from wardlake.bronze import bundles, profile, queries
from wardlake.bronze.ingest import IncrementalIngest, ingest, quarantine_files
from wardlake.clock import Clock
from wardlake.functions.fhir import INGESTED_TYPES
from wardlake.sources.landing import read_landing

LATER_CLOCK = Clock.at("2025-01-02")
PATIENT_BUNDLE = make_bundle(make_resource("Patient"))

# Synthetic files that are intentionally invalid.
SKIPPED_FILES = {
    "old/a.json": (PATIENT_BUNDLE, "not_scanned"),
    "a.JSON": (PATIENT_BUNDLE, "not_scanned"),
    "empty.json": ("", "invalid_json"),
    "cut.json": (PATIENT_BUNDLE[:-3], "invalid_json"),
    "trailing.json": (PATIENT_BUNDLE + " x", "invalid_json"),
    "twice.json": (PATIENT_BUNDLE + PATIENT_BUNDLE, "invalid_json"),
    "quotes.json": (PATIENT_BUNDLE.replace('"', "'"), "invalid_json"),
    "inner.json": (PATIENT_BUNDLE.replace('"p1"', "p1"), "invalid_json"),
    "list.json": (f"[{PATIENT_BUNDLE}]", "not_bundle"),
    "single.json": (json.dumps(make_resource("Patient")), "not_bundle"),
    "case.json": (PATIENT_BUNDLE.replace("Bundle", "bundle"), "not_bundle"),
}


def parse_expected_resources(files: list[dict]) -> list[tuple]:
    expected = []
    for file in files:
        try:
            document = json.loads(file["content"])
        except ValueError:
            continue
        path = file["file_path"]
        is_bundle = (
            isinstance(document, dict) and document.get("resourceType") == "Bundle"
        )
        if "/" in path or not path.endswith(".json") or not is_bundle:
            continue
        for resource in (
            entry.get("resource") or {} for entry in document.get("entry") or []
        ):
            if resource.get("resourceType") in INGESTED_TYPES:
                keys = sorted(key for key in resource if key[:1] != "_")
                canonical_json = json.dumps(
                    {key: resource[key] for key in keys}, sort_keys=True
                )
                expected.append(
                    (
                        path,
                        resource["resourceType"],
                        resource.get("id") or "",
                        canonical_json,
                        keys,
                    )
                )
    return sorted(expected)


def test_ingestion_matches_python_reference(spark, extract):
    rows = collect_records(queries.ingest_bundles_to_bronze(spark, extract))
    actual = [
        (
            row["source_file"],
            row["resource_type"],
            row["resource_id"],
            json.dumps(json.loads(row["raw_json"]), sort_keys=True),
            row["top_keys"].split(","),
        )
        for row in rows
    ]
    assert sorted(actual) == parse_expected_resources(
        read_rows(extract, "bundle_files")
    )
    lineage = {(row["ingestion_timestamp"], row["batch_id"]) for row in rows}
    assert lineage == {("2025-01-01T00:00:00+00:00", "20250101_000000")}


def test_drops_malformed_and_unsupported_entries_but_keeps_valid_ones(spark, store):
    entries = [
        5,
        None,
        {"request": {"method": "DELETE"}},
        {"resource": [make_resource("Patient")]},
        {"resource": json.dumps(make_resource("Patient"))},
        {"resource": make_resource("Claim", contained=[make_resource("Patient")])},
        {"resource": {"resourceType": "Condition"}},
        *[{"resource": make_resource("Patient")}] * 2,
    ]
    files_df = make_bundle_files(
        spark, {"a.json": json.dumps({"entry": entries, "resourceType": "Bundle"})}
    )
    ingest(store, files_df, CLOCK)
    bronze_rows = values(store.bronze(), "resource_type", "resource_id")
    assert bronze_rows == [("Condition", ""), ("Patient", "p1"), ("Patient", "p1")]
    assert values(bundles.count_entries_by_type(files_df)) == [
        (None, 5, 1, False),
        ("Claim", 1, 1, False),
        ("Condition", 1, 1, True),
        ("Patient", 2, 1, True),
    ]


def test_skipped_files_are_reported_and_quarantined(spark, store, caplog):
    valid_files = {
        "good.json": PATIENT_BUNDLE,
        "bare.json": '{"resourceType": "Bundle"}',
    }
    files_df = make_bundle_files(
        spark, valid_files | {path: text for path, (text, _) in SKIPPED_FILES.items()}
    )
    report = ingest(store, files_df, CLOCK)
    assert (report["files_found"], report["bundles_loaded"]) == (11, 2)
    assert {
        name: row_count for name, row_count in report["rows"].items() if row_count
    } == {"Patient": 1}
    for path, (_, reason) in SKIPPED_FILES.items():
        assert (f"skipped {path!r}" in caplog.text) == (reason == "invalid_json")
    quarantined = values(
        quarantine_files(store, files_df), "file_path", "content", "reason"
    )
    assert {path: (text, reason) for path, text, reason in quarantined} == SKIPPED_FILES


def test_ingests_whole_files_from_landing_folder_on_disk(spark, store, tmp_path):
    multiline_json = json.dumps(json.loads(PATIENT_BUNDLE), indent=2)
    latin1_bytes = PATIENT_BUNDLE.replace("p1", "é").encode("latin-1")
    contents = {
        "Zoë 100%.json": multiline_json,
        "old/b.json": PATIENT_BUNDLE,
        "latin.json": latin1_bytes,
    }
    files_df = read_landing(spark, write_landing_files(tmp_path / "in box", contents))
    ingest(store, files_df, CLOCK)
    assert values(store.bronze(), "source_file") == [("Zoë 100%.json",)]
    reasons = values(bundles.get_skipped_files(files_df), "file_path", "reason")
    assert reasons == [("latin.json", "invalid_json"), ("old/b.json", "not_scanned")]


def test_resource_with_large_attachment_is_not_truncated(spark):
    bundle_json = make_bundle(
        make_resource("DiagnosticReport", presentedForm=[{"data": "A" * 20_000_001}])
    )
    parsed_df = bundles.parse_bundles(
        make_bundle_files(spark, {"scan.json": bundle_json})
    )
    bronze_df = bundles.build_bronze_rows(parsed_df, CLOCK.stamp, CLOCK.stamp)
    report_df = bronze_df.filter("resource_type = 'DiagnosticReport'")
    ((length,),) = report_df.selectExpr("length(raw_json)").collect()
    assert length > 20_000_001


def test_new_batches_append_and_reruns_are_idempotent(spark, store):
    for clock in (CLOCK, LATER_CLOCK, LATER_CLOCK):
        ingest(store, make_bundle_files(spark, {"a.json": PATIENT_BUNDLE}), clock)
    assert values(store.bronze(), "batch_id") == [
        (CLOCK.batch_id,),
        (LATER_CLOCK.batch_id,),
    ]
    recent_df = store.bronze_since("Patient", LATER_CLOCK.batch_id)
    assert (recent_df.count(), len(recent_df.inputFiles())) == (1, 1)


@pytest.mark.parametrize(
    "note, first_batch", [("claim.json", LATER_CLOCK), ("load.json", CLOCK)]
)
def test_incremental_ingest_loads_files_exactly_once_after_crash(
    spark, store, note, first_batch
):
    job = IncrementalIngest(store)
    with stopped_before_note(note):
        job.run(make_bundle_files(spark, {"a.json": PATIENT_BUNDLE}), CLOCK)
    all_files_df = make_bundle_files(
        spark, {"a.json": PATIENT_BUNDLE, "same content.json": PATIENT_BUNDLE}
    )
    job.run(all_files_df, LATER_CLOCK)
    assert job.run(all_files_df, Clock.at("2025-01-03")) == {"20250103_000000": None}
    assert values(store.bronze(), "source_file", "batch_id") == [
        ("a.json", first_batch.batch_id),
        ("same content.json", LATER_CLOCK.batch_id),
    ]


def test_validation_continues_after_unreadable_table(spark, store, caplog):
    caplog.set_level(logging.INFO, "wardlake")
    # This document and the Parquet file written below are both intentionally corrupt.
    truncated_row = make_bronze_row('{"id": ', resource_type="Patient", resource_id="")
    store.append_bronze(
        bronze(
            spark, make_resource("Patient"), truncated_row, make_resource("Condition")
        ),
        "one",
    )
    (Path(store.bronze_folder("Condition").path) / "damaged.parquet").write_text(
        "not parquet"
    )

    metrics = index_by_key(profile.validate_landing(store), "resource_type")
    assert list(metrics["Patient"].values()) == ["Patient", 2, 1, 1, 1]
    assert (metrics["Condition"]["row_count"], metrics["Encounter"]["row_count"]) == (
        None,
        0,
    )
    for expected in (
        "Condition cannot be read",
        "resourceType=Patient id=p1",
        "parse error",
    ):
        assert expected in caplog.text


def test_schema_drift_counts_only_top_level_object_keys(spark):
    # The last two payloads are intentionally invalid: an array and truncated JSON.
    payloads = {
        "1": '{"a": null, "a": 1}',
        "2": '{"a": {"c": 1}, "b": 2}',
        "3": "[]",
        "4": '{"d": 1',
    }
    rows = (
        make_bronze_row(payload, resource_type="T", batch_id=batch_id)
        for batch_id, payload in payloads.items()
    )
    assert values(profile.profile_schema_drift(bronze(spark, *rows))) == [
        ("T", "a", 2, 1.0, "1", "2"),
        ("T", "b", 1, 0.5, "2", "2"),
    ]
