"""Test PII masking, column tags, grants, audit logging, lineage, identity resolution and retention.

All names, medical record numbers, users and the salt are synthetic test data.
"""

from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    CLOCK,
    at,
    read_rows,
    collect_records,
    silver,
    make_stay,
    stopped_before_note,
    values,
)
from wardlake.gold.publish import GoldPublisher
from wardlake.governance import (
    audit,
    grants,
    identity,
    lineage,
    masking,
    queries,
    retention,
    tags,
)
from wardlake.governance.catalog import Catalog
from wardlake.sources import schemas
from wardlake.sources.extract import Extract
from wardlake.sources.literal import create_literal_df
from wardlake.sources.store import Store
from wardlake.sources.table import Table

SAMPLE_PATIENT = {
    "patient_id": "a",
    "family_name": "Müller",
    "given_name": "",
    "city": "Bern",
    "race": "x",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def make_access_events(spark, *rows: dict):
    defaults = {"event_timestamp": CLOCK.now, "user_name": "u", "action": "read"}
    return create_literal_df(
        spark, (defaults | row for row in rows), schemas.ACCESS_EVENTS
    )


def test_masking_hashes_and_drops_registered_columns(spark):
    (row,) = collect_records(
        masking.mask(silver(spark, "patient", [SAMPLE_PATIENT]), "patient")
    )
    assert (row["family_name"], row["given_name"]) == (digest("Müller"), digest(""))
    assert (row["mrn"], row["race"]) == (None, "x")
    assert not {"city", "postal_code"} & row.keys()


def test_masking_applies_salt_and_ignores_missing_columns_and_unknown_tables(spark):
    names_df = silver(spark, "patient", [SAMPLE_PATIENT]).select("family_name")
    assert values(masking.mask(names_df, "unlisted")) == [("Müller",)]
    assert values(masking.mask(names_df, "patient", salt="pepper")) == [
        (digest("pepperMüller"),)
    ]


def test_leak_scan_matches_whole_names_in_file_names(spark):
    files = ["anna_MÜLLER_1.json", "Müllers_Berne.json", "other.json", None]
    patients = silver(
        spark, "patient", (SAMPLE_PATIENT | {"source_file": file} for file in files)
    )
    assert values(masking.find_leaks(patients, "patient")) == [
        ("family_name", "source_file", 1, 0, 0.25)
    ]


def test_leak_scan_detects_short_names_and_prescriber_ids(spark, store):
    tables = {
        "patient": {
            "family_name": "Wu",
            "given_name": "Li",
            "source_file": "Li_Wu_1.json",
        },
        "medication": {"prescriber_id": "dr-17", "dosage_text": "as agreed with Dr 17"},
    }
    for entity, row in tables.items():
        store.table("silver", entity).overwrite(silver(spark, entity, [row]))
    assert values(masking.find_all_leaks(store)) == [
        ("medication", "prescriber_id", "dosage_text", 1, 0, 1.0),
        ("patient", "family_name", "source_file", 1, 1, 1.0),
        ("patient", "given_name", "source_file", 1, 1, 1.0),
    ]


def test_tags_and_comments_round_trip_through_catalog(spark, tiny_extract):
    rows = collect_records(queries.tag_and_comment_columns(spark, tiny_extract))
    pii_columns = {"family_name", "given_name", "mrn", "city", "postal_code"}

    def get_flagged_columns(flag: str, table: str) -> set:
        return {
            row["column_name"]
            for row in rows
            if row[flag] and row["table_name"] == table
        }

    assert (
        get_flagged_columns("pii", "patient")
        == get_flagged_columns("fadp_sensitive", "patient")
        == pii_columns
    )
    assert get_flagged_columns("pii", "medication") == {"prescriber_id"}
    assert get_flagged_columns("has_comment", "patient") == pii_columns | {
        "patient_id",
        "birth_date",
        "gender",
    }
    assert get_flagged_columns("has_comment", "medication") == set()
    for row in rows:
        source_table = pq.read_table(
            f"{tiny_extract}/silver_{row['table_name']}.parquet"
        )
        assert row["filled_rows"] == len(source_table[row["column_name"]].drop_null())


def test_tagging_logs_missing_column_and_tags_remaining_columns(spark, caplog):
    tagged_df = tags.annotate(silver(spark, "patient", []).drop("mrn"), "patient")
    assert "cannot tag patient.mrn" in caplog.text
    assert tagged_df.schema["city"].metadata["pii"] == "true"


def test_registration_is_idempotent_and_reflects_table_changes(spark, store):
    table = store.table("silver", "patient")
    catalog = Catalog(store, "again_")
    table.overwrite(
        tags.annotate(silver(spark, "patient", [SAMPLE_PATIENT]), "patient")
    )
    first_run = values(catalog.register_all())
    assert ("silver", "patient", "data_engineers", False, 1) in first_run
    assert ("bronze", "patient", "data_engineers", False, 0) in first_run
    full_name = catalog.name("silver", "patient")
    spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES ('steward' = 'kept')")
    assert values(catalog.register_all()) == first_run
    properties = dict(values(spark.sql(f"SHOW TBLPROPERTIES {full_name}")))
    assert properties["steward"] == "kept"
    assert properties["pii_columns"] == "family_name,given_name,city,postal_code,mrn"

    table.upsert(silver(spark, "patient", [{"patient_id": "b"}]))
    assert catalog.register("silver", "patient").count() == 2
    table.overwrite(spark.range(3))
    assert values(catalog.register("silver", "patient")) == [(0,), (1,), (2,)]


def test_registration_rejects_table_name_used_by_another_store(spark, store, tmp_path):
    first_catalog = Catalog(Store(spark, str(tmp_path / "first store")), "shared_")
    first_catalog.register("bronze", "patient")
    with pytest.raises(ValueError, match="is taken"):
        Catalog(store, "shared_").register("bronze", "patient")
    assert first_catalog.register("bronze", "patient").isEmpty()


def test_access_control_enforces_grants_and_logs_every_attempt(spark, store):
    memberships = [("eve", "data_engineers"), ("eve", "analysts"), ("ana", "analysts")]
    rows = ({"user_name": user, "group_name": group} for user, group in memberships)
    members = create_literal_df(spark, rows, schemas.GROUP_MEMBERS)
    engineer, analyst, non_member = (
        grants.GuardedStore(store, members, user) for user in ("eve", "ana", "sam")
    )
    summary = silver(spark, "patient", [SAMPLE_PATIENT]).select("patient_id", "race")
    engineer.overwrite("gold", "patient_summary", summary)
    assert engineer.read("gold", "patient_summary").columns == ["patient_id", "race"]
    assert analyst.read("gold", "patient_summary").columns == ["patient_id"]

    for denied_operation in (
        lambda: analyst.read("bronze", "Patient"),
        lambda: analyst.overwrite("gold", "patient_summary", summary),
        lambda: non_member.read("gold", "patient_summary"),
    ):
        with pytest.raises(PermissionError):
            denied_operation()
    log_df = audit.AuditLog(store).read()
    assert log_df.count() == 6
    violations = values(grants.find_violations(log_df, members), "user_name", "action")
    assert violations == values(
        log_df.filter("notes = 'refused'"), "user_name", "action"
    )


def test_user_access_matches_group_grants(spark, tiny_extract):
    members = read_rows(tiny_extract, "group_members")
    engineers, analysts = (
        {row["user_name"] for row in members if row["group_name"] == group}
        for group in (grants.OWNERS, grants.ANALYSTS)
    )
    outcomes = collect_records(queries.enforce_group_grants(spark, tiny_extract))
    assert len(outcomes) == 17 * len({row["user_name"] for row in members})
    for row in outcomes:
        user = row["user_name"]
        table_id = (row["schema_name"], row["table_name"])
        is_analyst_table = (
            table_id[0] == "gold" and table_id[1] in grants.ANALYST_TABLES
        )
        assert row["allowed"] == (
            user in engineers or (user in analysts and is_analyst_table)
        )
        assert "birth_date" not in row["columns"] or user in engineers
        if (
            table_id in (("bronze", "patient"), ("gold", "patient_summary"))
            or not row["allowed"]
        ):
            assert (row["row_count"] > 0) == row["allowed"]


def test_feature_build_logs_each_table_once_with_row_count(spark, tiny_extract):
    row_counts = {
        entity: str(len(read_rows(tiny_extract, f"silver_{entity}")))
        for entity in schemas.ENTITIES
    }
    log_df = queries.audit_feature_build(spark, tiny_extract)
    assert values(log_df, "action", "schema_name", "table_name", "row_count") == [
        *(("READ", "silver", *item) for item in sorted(row_counts.items())),
        ("WRITE", "gold", "patient_features", row_counts["patient"]),
        ("WRITE", "gold", "patient_summary", row_counts["patient"]),
    ]
    metadata_df = log_df.select(
        "user_name", "catalog_name", "session_id", "query_hash"
    ).distinct()
    assert values(metadata_df) == [
        ("pipeline_service_account", "clinical", "local", None)
    ]


def test_failed_build_logs_reads_but_no_writes(spark, store, tiny_extract):
    publisher = GoldPublisher(store, Extract(spark, tiny_extract), CLOCK)
    with patch.object(Table, "overwrite", side_effect=OSError), pytest.raises(OSError):
        publisher.patient_features()
    assert values(audit.AuditLog(store).read(), "action") == [("READ",)] * 6


def test_audit_log_is_append_only_and_omits_query_text(spark, store):
    log = audit.AuditLog(store)
    assert log.read().isEmpty() and "query_hash" in log.read().columns
    log.append(
        make_access_events(spark, {"query_text": "SELECT 'Müller'", "row_count": 2**40})
    )
    initial_files = set(log.read().inputFiles())
    audit.AuditLog(store).record_one("u", "write", "gold", "t", query_text="")
    with pytest.raises(ValueError, match="needs"):
        log.append(make_access_events(spark, {}, {"user_name": None}))

    assert initial_files < set(log.read().inputFiles())
    assert "query_text" not in log.read().columns
    assert values(log.read(), "action", "row_count", "query_hash", "catalog_name") == [
        ("READ", "1099511627776", digest("SELECT 'Müller'")[:16], "clinical"),
        ("WRITE", None, None, "clinical"),
    ]


def test_access_report_window_starts_at_midnight_and_sorts_newest_first(spark):
    times = [at("2024-12-01T23:59:59"), at("2024-12-02"), at("2025-02-01")]
    events = make_access_events(
        spark, *({"event_timestamp": time, "schema_name": "silver"} for time in times)
    )
    report = collect_records(
        audit.get_sensitive_accesses(audit.to_log_entries(events), CLOCK.today)
    )
    assert [row["event_timestamp"] for row in report] == [times[2], times[1]]


def test_lineage_links_reads_to_subsequent_writes(spark):
    sessions = {
        "copy": ["READ silver.patient", "WRITE work.a"],
        "tie": ["WRITE work.early", "READ silver.medication", "WRITE work.a"],
        "cycle": ["READ work.a", "WRITE work.b", "WRITE silver.patient"],
        "apart": ["READ work.early", "WRITE work.clean"],
        "local": ["READ silver.patient", "WRITE work.unknown"],
    }
    rows = (
        {"session_id": session_id, "event_timestamp": at(f"2024-01-0{day}")}
        | dict(
            zip(("action", "schema_name", "table_name"), step.replace(".", " ").split())
        )
        for session_id, steps in sessions.items()
        for day, step in enumerate(steps, 1)
    )
    assert values(
        lineage.find_downstream_tables(
            audit.to_log_entries(make_access_events(spark, *rows))
        )
    ) == [
        ("silver.medication", 0, "silver.medication"),
        ("silver.patient", 0, "silver.patient"),
        ("work.a", 1, "silver.medication"),
        ("work.b", 2, "silver.medication"),
    ]


def test_lineage_handles_long_chains_and_sessions_with_many_writes(spark, monkeypatch):
    def make_event(session_id: int, action: str, table: str) -> dict:
        table_fields = dict(zip(("schema_name", "table_name"), table.split(".")))
        return {"session_id": str(session_id), "action": action, **table_fields}

    monkeypatch.setattr(lineage, "WRITES_PER_PIECE", 5)
    chain = ["silver.patient", *(f"work.t{i:02d}" for i in range(12))]
    rows = [make_event(0, "WRITE", f"wide.t{i}") for i in range(40)]
    for session_id, (source, target) in enumerate(zip(chain, chain[1:])):
        rows.append(make_event(session_id, "READ", source))
        rows += [make_event(session_id, "WRITE", table) for table in (source, target)]
    downstream_df = lineage.find_downstream_tables(
        audit.to_log_entries(make_access_events(spark, *rows))
    )
    hops = dict(values(downstream_df, "full_name", "hops"))
    assert [hops.pop(name) for name in ("silver.medication", *chain)] == [0, *range(13)]
    assert list(hops.values()) == [1] * 40


def test_identity_resolution_is_transitive_and_ignores_blank_keys(spark):
    records = [
        ("a", " X1", "Meier", "Jo", "1980"),
        ("b", "x1 ", "Maier", "Jo", "1980"),
        ("c", None, " MAIER", "jo", "1980"),
        ("d", " ", "Maier", "", "1980"),
        ("e", " ", "Maier", "", "1980"),
        ("f", "y", "Mai", "erjo", "1980"),
    ]
    columns = ("patient_id", "mrn", "family_name", "given_name", "birth_date")
    patients = silver(
        spark, "patient", (dict(zip(columns, record)) for record in records)
    )
    expected = [(patient_id, "a", 3) for patient_id in "abc"] + [
        (patient_id, patient_id, 1) for patient_id in "def"
    ]
    assert values(identity.cluster_identities(patients)) == expected


def test_interrupted_purge_resumes_and_hard_deletes_same_patients(spark, store):
    visits = {"gone": "2019-12-31T23:59", "edge": "2020-01-01", "undated": None}
    patients = [{"patient_id": patient_id} for patient_id in visits]
    tables = {
        "patient": patients,
        "encounter": [
            make_stay(*visit, None)
            for visit in (*visits.items(), ("orphan", "2000-01-01"))
        ],
        "observation": patients * 2,
    }
    for entity, rows in tables.items():
        store.table("silver", entity).overwrite(silver(spark, entity, rows))
    masking.publish_masked(store, store, "patient")

    with stopped_before_note("purge_encounter.json"):
        retention.purge(store, at("2020-01-01"), CLOCK)
    assert values(retention.purge(store, at("2020-01-01"), CLOCK)) == [
        ("encounter", 4, 1, 3),
        ("observation", 6, 2, 4),
        ("patient", 3, 1, 2),
        ("patient_masked", 3, 1, 2),
    ]
    assert values(audit.AuditLog(store).read(), "action") == [("DELETE",)] * 4
    for file in Path(store.root.path, "silver").rglob("*.parquet"):
        assert "gone" not in pq.read_table(file)["patient_id"].to_pylist()
    rerun_report = retention.purge(store, at("2020-01-01"), CLOCK)
    assert values(rerun_report, "rows_deleted") == [(0,)] * 4
