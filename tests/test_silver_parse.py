"""Check parsing of FHIR resources into silver rows, including deliberately malformed test data."""

from datetime import date

import pytest

from tests.support import (
    CLOCK,
    at,
    bronze,
    make_bronze_row,
    index_by_key,
    make_resource,
    values,
)
from wardlake.silver import parse
from wardlake.silver.load import LOAD_TIMESTAMP_COLUMN, SilverLoader
from wardlake.silver.resources import get_rejected_resources

SNOMED = "http://snomed.info/sct"
LOINC = "http://loinc.org"


def make_concept(*codings: tuple[str | None, str]) -> dict:
    entries = [
        {"system": system, "code": code, "display": code.upper()}
        for system, code in codings
    ]
    return {"coding": entries}


def assert_parsed(
    spark, parser, resource_type: str, cases: list[tuple[dict, dict]]
) -> None:
    """Check the parser's output for each (resource fields, expected column values) case."""
    resources = (
        make_resource(resource_type, str(index), **case[0])
        for index, case in enumerate(cases)
    )
    rows = index_by_key(parser(bronze(spark, *resources)), "patient_id")
    for index, (fields, expected) in enumerate(cases):
        assert {
            column: rows[str(index)][column] for column in expected
        } == expected, fields


def test_parses_patients(spark):
    official_name = {"use": "official", "family": "Müller", "given": ["Anna", "Lea"]}
    race = {"url": "http://example.org/us-core-race", "valueString": "Asian"}
    mrn_identifier = {"type": {"coding": [{"code": "MR"}]}, "value": "123"}
    cases = [
        (
            {},
            {
                "family_name": "",
                "given_name": "",
                "deceased": False,
                "multiple_birth": None,
            },
        ),
        ({"name": [{"use": "maiden", "family": "X"}]}, {"family_name": ""}),
        (
            {"name": ["x", official_name]},
            {"family_name": "Müller", "given_name": "Anna Lea"},
        ),
        (
            {"name": official_name, "gender": "female"},
            {"family_name": "", "gender": "female"},
        ),
        (
            {"extension": [{"url": "birthplace"}, race]},
            {"race": "Asian", "ethnicity": None},
        ),
        ({"extension": [{"url": "trace", "extension": [race]}, race]}, {"race": None}),
        (
            {"identifier": [{"type": {"text": "mr"}, "value": "no"}, mrn_identifier]},
            {"mrn": "123"},
        ),
        (
            {"address": [{"postalCode": 8001}, {"city": "x"}]},
            {"postal_code": "8001", "city": None},
        ),
        ({"address": [], "communication": [{}]}, {"country": None, "language": None}),
        ({"deceasedDateTime": "2020"}, {"deceased": True, "deceased_date": "2020"}),
        ({"deceasedDateTime": "2020", "deceasedBoolean": False}, {"deceased": False}),
        ({"deceasedDateTime": "2020", "deceasedBoolean": None}, {"deceased": True}),
        ({"multipleBirthBoolean": "true"}, {"multiple_birth": None}),
        (
            {"gender": ["male"], "birthDate": "[sic]"},
            {"gender": None, "birth_date": "[sic]"},
        ),
    ]
    assert_parsed(spark, parse.current_patients, "Patient", cases)


def test_current_patients_keeps_latest_ingested_version(spark):
    versions = [("2024-01", "z", "z"), ("2024-02", "a", "y"), ("2024-02", "b", None)]
    rows = (
        make_bronze_row(
            make_resource("Patient", gender=gender),
            ingestion_timestamp=timestamp,
            source_file=file,
        )
        for timestamp, file, gender in [*versions, ("2024-02", "b", "a")]
    )
    current_df = parse.current_patients(bronze(spark, *rows))
    assert values(current_df, "source_file", "gender", "version_count") == [
        ("b", "a", 4)
    ]


def test_parses_conditions(spark):
    multi_system_concept = make_concept(
        ("http://hl7.org/fhir/sid/ICD-10", "e11"), (SNOMED.upper(), "44"), (SNOMED, "5")
    )
    cases = [
        (
            {"code": multi_system_concept},
            {"snomed_code": "44", "icd10_code": "e11", "icd10_display": "E11"},
        ),
        (
            {"code": make_concept(("local", "1"), (None, "2"))},
            {"snomed_code": None, "icd10_code": None},
        ),
        (
            {"clinicalStatus": {"coding": []}},
            {"clinical_status": None, "encounter_id": ""},
        ),
        ({"clinicalStatus": "active", "onsetDateTime": "2020"}, {"onset_date": "2020"}),
        ({"encounter": {"reference": "urn:uuid:urn:uuid:e"}}, {"encounter_id": "e"}),
        ({"encounter": {"reference": "Encounter/e"}}, {"encounter_id": "Encounter/e"}),
    ]
    assert_parsed(spark, parse.conditions, "Condition", cases)


def test_parses_encounters(spark):
    period = {"start": "2024-03-05T23:30:00-05:00", "end": "2024-02-30"}
    cases = [
        ({"class": {"code": "imp "}}, {"class_code": "imp "}),
        (
            {"class": "IMP", "status": "finished"},
            {"class_code": None, "status": "finished"},
        ),
        ({"type": [{"coding": []}], "reasonCode": []}, {"type_display": None}),
        (
            {"period": period},
            {"start_datetime": at("2024-03-06T04:30"), "end_datetime": None},
        ),
    ]
    assert_parsed(spark, parse.encounters, "Encounter", cases)


def test_medications_are_chronic_after_ninety_active_days(spark):
    late_evening = "2024-10-02T23:30:00-05:00"
    cases = [
        (
            {"status": "active", "authoredOn": late_evening},
            {"authored_on": date(2024, 10, 2)},
        ),
        ({"status": "active", "authoredOn": late_evening}, {"is_chronic": True}),
        ({"status": "active", "authoredOn": "2024-10-03"}, {"is_chronic": False}),
        ({"status": "active"}, {"is_chronic": None, "prescriber_id": ""}),
        ({"authoredOn": "2020"}, {"is_chronic": None}),
        ({"status": "Active"}, {"is_chronic": False}),
    ]
    assert_parsed(
        spark,
        lambda df: parse.parse_medications(df, CLOCK.today),
        "MedicationRequest",
        cases,
    )


def test_parses_observations(spark):
    def make_range_case(low, high, *expected):
        columns = ("reference_range_low", "reference_range_high")
        return {"referenceRange": [{"low": low, "high": high}]}, dict(
            zip(columns, expected)
        )

    quantity_cases = [
        (7, 7.0),
        (0.1, 0.1),
        (1e300, 1e300),
        (" 7.2 ", 7.2),
        ("-1e3", -1000.0),
    ]
    quantity_cases += [
        (value, None) for value in ("7,2", "<0.5", "7d", "", True, [7], None)
    ]
    cases = [
        *(
            ({"valueQuantity": {"value": raw}}, {"value_quantity": parsed})
            for raw, parsed in quantity_cases
        ),
        make_range_case({"value": 1}, {"value": "2"}, 1.0, 2.0),
        make_range_case({}, {"value": 0}, None, 0.0),
        make_range_case({"value": 1}, None, 1.0, None),
        make_range_case({"value": 1}, {"value": "high"}, None, None),
        make_range_case({"unit": "%"}, {"value": 2}, None, None),
        ({"code": make_concept(("local", "a"), (LOINC, "b"))}, {"loinc_code": "b"}),
        ({"code": make_concept(("local", "a"), (None, "b"))}, {"loinc_code": "a"}),
        (
            {"code": {"coding": [{"code": "a"}, {"system": LOINC}]}},
            {"loinc_code": None},
        ),
        ({"valueString": '{"a": 1}' * 5000}, {"value_string": '{"a": 1}' * 5000}),
    ]
    assert_parsed(spark, parse.observations, "Observation", cases)


def test_observations_explode_to_one_row_per_component(spark):
    systolic = {
        "code": make_concept((LOINC, "8480-6")),
        "valueQuantity": {"value": "120", "unit": "u"},
    }
    resources = (
        make_resource("Observation", component=components)
        for components in ([systolic, 5], [], systolic)
    )
    components_df = parse.parse_observation_components(bronze(spark, *resources))
    actual = values(components_df, "component_no", "loinc_code", "value_quantity")
    assert actual == [(1, "8480-6", 120.0), (2, None, None)]


def test_procedures_fall_back_to_performed_datetime_only_when_start_is_missing(spark):
    expected_by_start = {
        "2021": "2021-01-01",
        "": "2020-01-01",
        None: "2020-01-01",
        "soon": None,
    }
    cases = [
        (
            {"performedPeriod": {"start": start}, "performedDateTime": "2020"},
            {"performed_start": at(expected)},
        )
        for start, expected in expected_by_start.items()
    ]
    assert_parsed(spark, parse.procedures, "Procedure", cases)


def test_other_records_use_resource_specific_field_paths(spark):
    patient = {"reference": "urn:uuid:own"}
    code = make_concept((SNOMED, "c"))
    bronze_df = bronze(
        spark,
        make_resource("CarePlan", category=[code], created="2020", recordedDate="1999"),
        make_resource("AllergyIntolerance", category=["food"], code=code)
        | {"patient": patient},
        make_resource("Immunization", vaccineCode=code),
    )
    assert values(
        parse.other_records(bronze_df), "patient_id", "concept_code", "event_datetime"
    ) == [
        ("own", "c", None),
        ("p1", "c", at("2020-01-01")),
    ]


def test_every_row_is_either_parsed_or_rejected(spark):
    reason_by_json = {
        '{"subject": {"reference": "Patient/7"}, "code": 5}': None,
        '{"subject": {"reference": "urn:uuid:"}}': "no_patient_id",
        '{"subject": "urn:uuid:7"}': "no_patient_id",
        '{"subject": {"reference": "7"}': "not_json_object",
        '[{"subject": {"reference": "7"}}]': "not_json_object",
        "": "not_json_object",
    }
    bronze_df = bronze(
        spark,
        *(make_bronze_row(text, resource_type="Condition") for text in reason_by_json),
    )
    assert values(parse.conditions(bronze_df), "patient_id") == [("Patient/7",)]
    rejected = dict(values(get_rejected_resources(bronze_df), "raw_json", "reason"))
    assert rejected == {
        text: reason for text, reason in reason_by_json.items() if reason
    }


def test_load_adds_timestamp_and_reports_row_counts(spark, store):
    resources = [
        make_resource("Procedure", status=status) for status in ("done", "done", None)
    ]
    for authored_on in ("2020", "2024-12"):
        resources.append(
            make_resource("MedicationRequest", status="active", authoredOn=authored_on)
        )
    store.append_bronze(bronze(spark, *resources, {"resourceType": "Procedure"}), "one")
    loader = SilverLoader(store, store, CLOCK)
    status_table = "reports.procedure_by_status"
    assert loader.load("procedure") == {
        "rows_read": 4,
        "rows_written": 3,
        "by_status": status_table,
    }
    assert loader.load("medication").items() >= {"active": 2, "chronic": 1}.items()
    assert set(values(store.silver("procedure"), LOAD_TIMESTAMP_COLUMN)) == {
        (CLOCK.now,)
    }


def test_missing_patient_ids_fail_strict_load_and_are_counted_otherwise(spark, store):
    resources = [
        make_resource("Patient"),
        make_resource("Patient"),
        {"resourceType": "Patient"},
    ]
    store.append_bronze(bronze(spark, *resources), "one")
    with pytest.raises(ValueError, match="1 bronze Patient rows"):
        SilverLoader(store, store, CLOCK, strict=True).load("patient")
    assert not store.table("silver", "patient").exists()
    report = SilverLoader(store, store, CLOCK).load("patient")
    assert report == {"rows_read": 3, "rows_written": 1, "rows_without_id": 1}


def test_load_without_valid_patients_reports_row_counts(spark, store):
    store.append_bronze(bronze(spark, {"resourceType": "Patient"}), "one")
    report = SilverLoader(store, store, CLOCK).load("patient")
    assert report == {"rows_read": 1, "rows_written": 0, "rows_without_id": 1}


def test_load_reports_all_statuses_by_descending_count(spark, store):
    counts = [(f"status {number}", number) for number in range(60, 0, -1)]
    resources = (
        make_resource("Procedure", status=status)
        for status, count in counts
        for _ in range(count)
    )
    store.append_bronze(bronze(spark, *resources), "one")
    SilverLoader(store, store, CLOCK).load("procedure")
    assert store.table("reports", "procedure_by_status").read().collect() == counts


def test_references_must_be_strings_while_other_scalars_are_cast_to_string(spark):
    code = {"coding": [{"system": "snomed", "code": 38341003}]}
    unlinked = [
        make_resource("Condition", subject={"reference": value}) for value in (True, 5)
    ]
    linked = make_resource("Condition", encounter={"reference": False}, code=code)
    parsed_df = parse.conditions(bronze(spark, *unlinked, linked))
    assert values(parsed_df, "patient_id", "encounter_id", "snomed_code") == [
        ("p1", "", "38341003")
    ]
