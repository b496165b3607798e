"""Test patient change history (SCD Type 2) and patient record export."""

import json

from tests.support import (
    CLOCK,
    assert_matches_sql,
    bronze,
    make_bronze_row,
    make_resource,
    values,
)
from wardlake.governance.audit import AuditLog
from wardlake.governance.export import export_bundles
from wardlake.silver import queries, sql
from wardlake.silver.history import build_patient_history


def test_history_adds_version_only_when_attributes_change(spark):
    versions = [
        ("1", "a.json", {"gender": "male"}),
        ("2", "a.json", {"gender": "male"}),
        ("3", "a.json", {"gender": "lost to the later file"}),
        ("3", "b.json", {"gender": "other", "birthDate": ""}),
        ("4", "a.json", {"gender": "male"}),
    ]
    rows = (
        make_bronze_row(
            make_resource("Patient", **fields),
            ingestion_timestamp=time,
            source_file=file,
        )
        for time, file, fields in versions * 2
    )
    history_df = build_patient_history(bronze(spark, *rows))
    assert values(
        history_df, "version", "valid_from", "valid_to", "changed_columns", "gender"
    ) == [
        (1, "1", "3", "", "male"),
        (2, "3", "4", "birth_date,gender", "other"),
        (3, "4", None, "birth_date,gender", "male"),
    ]


def test_open_history_records_match_current_patients(spark, extract):
    current_df = queries.patient_change_history(spark, extract).filter(
        "valid_to IS NULL"
    )
    patients = current_df.drop("version", "valid_from", "valid_to", "changed_columns")
    assert_matches_sql(
        patients, f"SELECT {', '.join(patients.columns)} FROM ({sql.PATIENTS})", extract
    )


def test_export_deduplicates_and_paginates_current_records(spark, store, tmp_path):
    patient = make_resource("Patient")
    amended_encounter = make_resource("Encounter", status="amended") | {
        "subject": {"reference": "Patient/p1"}
    }
    allergy = {"resourceType": "AllergyIntolerance", "patient": {"reference": "p1"}}
    rows = [
        patient,
        allergy,
        allergy,
        make_resource("Encounter"),
        make_resource("Encounter", "stranger"),
    ]
    rows.append(make_bronze_row(amended_encounter, ingestion_timestamp="2025"))
    store.append_bronze(bronze(spark, *rows), "one")

    pages = values(
        export_bundles(store, store, str(tmp_path / "out"), CLOCK, page_size=2)
    )
    assert [page[:3] for page in pages] == [("p1", 1, 2), ("p1", 2, 1)]
    resources = [
        entry["resource"]
        for *_, bundle_json in pages
        for entry in json.loads(bundle_json)["entry"]
    ]
    assert resources == [patient, allergy, amended_encounter]
    logged_counts = dict(values(AuditLog(store).read(), "table_name", "row_count"))
    assert (
        len(logged_counts),
        logged_counts["encounter"],
        logged_counts["careplan"],
    ) == (10, "3", "0")
