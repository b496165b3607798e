"""Test gold transformations on handwritten cases and on skewed data with many ties and nulls."""

import math
import random
from datetime import timedelta

import pytest

from tests.support import (
    CLOCK,
    assert_matches_sql,
    at,
    index_by_key,
    settings,
    silver,
    make_stay,
    stopped_before_note,
    values,
    write_extract,
)
from wardlake.functions.clinical import KEY_LABS
from wardlake.gold import labs, population, queries, readmission, sql
from wardlake.gold.incremental import refresh_summary
from wardlake.gold.patients import patient_features, patient_summary
from wardlake.gold.publish import BUILD_TIMESTAMP_COLUMN


def make_patients(spark, *patient_ids: str):
    return silver(
        spark, "patient", ({"patient_id": patient_id} for patient_id in patient_ids)
    )


def test_record_level_and_stay_level_readmission_definitions(spark):
    index_stay = ("2024-01-01", "2024-01-10T23:00")
    next_admissions = {
        "day 30": "2024-02-09T23:59",
        "day 31": "2024-02-10T00:01",
        "same day": "2024-01-10T01:00",
        "overlap": "2024-01-05",
    }
    rows = [
        make_stay(patient_id, *index_stay)
        for patient_id in (*next_admissions, "single", "copied", "copied")
    ]
    rows += [
        make_stay(patient_id, start, None)
        for patient_id, start in next_admissions.items()
    ]
    rows.append(make_stay("single", "2024-01-11", None, class_code="imp"))
    encounters = silver(spark, "encounter", rows)

    by_record = dict(values(readmission.find_readmitted_patients(encounters)))
    assert by_record == {"day 30": 30, "same day": 0, "overlap": -5, "copied": -9}
    by_stay = readmission.with_readmission_outcome(
        readmission.build_inpatient_stays(encounters)
    )
    assert values(by_stay.filter("readmitted_30d"), "patient_id") == [
        ("day 30",),
        ("same day",),
    ]


def test_patient_without_records_has_zero_counts_and_null_measures(spark):
    def make_empty_dfs(*entities):
        return [silver(spark, entity, []) for entity in entities]

    summary = patient_summary(
        make_patients(spark, "p"),
        *make_empty_dfs("condition", "encounter"),
        CLOCK.today,
    )
    assert values(summary, "condition_list", "min_readmit_days") == [(None, None)]
    inputs = make_empty_dfs("medication", "observation", "procedure")
    row = index_by_key(patient_features(summary, *inputs, CLOCK.today), "patient_id")[
        "p"
    ]
    assert all(value == 0 for name, value in row.items() if name.endswith("_count"))
    assert (row["readmitted_30d"], row["has_dialysis"]) == (False, False)
    assert {
        row[name] for name in ("avg_los_days", "hba1c", "is_diabetic", "is_elderly")
    } == {None}


def test_duplicate_diagnoses_inflate_only_record_level_rate(spark):
    ids = [f"p{i}" for i in range(10)]
    diagnoses = [(patient_id, "common") for patient_id in ids * 2] + [
        (patient_id, "rare") for patient_id in ids[:9]
    ]
    conditions = silver(
        spark,
        "condition",
        (
            {"patient_id": patient_id, "snomed_code": code, "clinical_status": "active"}
            for patient_id, code in diagnoses
        ),
    )
    days = ("2024-01-01", "2024-01-05")
    encounters = silver(
        spark,
        "encounter",
        (make_stay(patient_id, day, day) for patient_id in ids for day in days),
    )
    patients = make_patients(spark, *ids)

    outcomes = readmission.with_readmission_flag(patients, encounters)
    by_record = population.readmission_by_condition(conditions, outcomes)
    by_patient = population.compute_readmitted_share_by_condition(
        conditions, patients, encounters
    )
    assert values(by_record, "snomed_code", "readmission_rate_pct") == [
        ("common", 200.0)
    ]
    assert values(by_patient, "snomed_code", "readmission_rate_pct") == [
        ("common", 100.0)
    ]


def test_labs_at_discharge_exclude_post_discharge_results(spark):
    bmi_by_time = {
        "2019-01-01": 1.0,
        "2024-01-10": 2.0,
        "2024-01-10T00:00:01": 3.0,
        None: 4.0,
    }
    bmi_fields = {"patient_id": "p", "loinc_code": KEY_LABS["bmi"]}
    observations = (
        {**bmi_fields, "effective_datetime": at(time), "value_quantity": value}
        for time, value in bmi_by_time.items()
    )
    discharge_dates = ("2018-01-01", "2024-01-09", "2024-01-10")
    stays = silver(
        spark, "encounter", (make_stay("p", end, end) for end in discharge_dates)
    )
    result_df = labs.get_labs_at_discharge(
        stays, silver(spark, "observation", observations)
    )
    assert values(result_df, "prior_stays", "bmi") == [(0, None), (1, 1.0), (2, 2.0)]


def test_incremental_refresh_recovers_from_interruption_and_matches_rebuild(
    spark, store
):
    initial_stays = [
        make_stay(patient_id, day, day)
        for patient_id in "ab"
        for day in ("2024-01-01", "2024-06-01")
    ]
    late_arriving_stay = make_stay(
        "a", "2024-01-20", "2024-01-21", ingestion_timestamp="2024-12"
    )

    def make_tables(encounters):
        return {
            "patient": make_patients(spark, "a", "b"),
            "condition": silver(spark, "condition", []),
            "encounter": silver(spark, "encounter", encounters),
        }

    current_tables = make_tables([*initial_stays, late_arriving_stay])
    assert values(refresh_summary(store, make_tables(initial_stays), CLOCK)) == [
        ("a",),
        ("b",),
    ]
    with stopped_before_note("applied.json"):
        refresh_summary(store, current_tables, CLOCK)
    assert values(refresh_summary(store, current_tables, CLOCK)) == [("a",)]
    assert values(refresh_summary(store, current_tables, CLOCK)) == []
    stored_df = store.gold("patient_summary").drop(BUILD_TIMESTAMP_COLUMN)
    assert values(stored_df) == values(
        patient_summary(*current_tables.values(), CLOCK.today)
    )
    assert values(stored_df, "patient_id", "min_readmit_days") == [
        ("a", 19),
        ("b", None),
    ]


def test_incremental_refresh_applies_backfills_and_rows_added_to_existing_batch(
    spark, store
):
    def refresh_and_verify(*ingestions: tuple[str, str]) -> list[tuple]:
        stays = (
            make_stay(
                patient_id, "2024-01-01", None, ingestion_timestamp=time, batch_id=time
            )
            for patient_id, time in ingestions
        )
        tables = {
            "patient": make_patients(spark, "a", "b", "c"),
            "condition": silver(spark, "condition", []),
            "encounter": silver(spark, "encounter", stays),
        }
        refreshed_patients = values(refresh_summary(store, tables, CLOCK))
        stored_df = store.gold("patient_summary").drop(BUILD_TIMESTAMP_COLUMN)
        assert values(stored_df) == values(
            patient_summary(*tables.values(), CLOCK.today)
        )
        return refreshed_patients

    latest = ("a", "2024-12-20")
    backfill = ("b", "2024-12-10")
    refresh_and_verify(latest)
    assert refresh_and_verify(latest, backfill) == [("b",)]
    assert refresh_and_verify(latest, backfill, ("c", "2024-12-10")) == [("b",), ("c",)]


@pytest.fixture(scope="module")
def crowded_extract(tmp_path_factory) -> str:
    """Write a skewed extract in which one patient has a third of the rows.

    Patient IDs, dates and codes have low cardinality to produce many ties.
    """
    rng = random.Random(3)
    choice = rng.choice
    ids = [f"p{i}" for i in range(60)]

    def make_record(**fields) -> dict:
        patient_id = "p0" if rng.random() < 1 / 3 else choice([*ids, "orphan"])
        ingested_at = choice(["2024-01", "2024-12"])
        return {"patient_id": patient_id, "ingestion_timestamp": ingested_at, **fields}

    def random_timestamp():
        return at("2023-11-20") + timedelta(
            rng.randrange(0, 150, 3), hours=choice([0, 9, 23])
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def make_encounter() -> dict:
        start = random_timestamp()
        return make_record(
            encounter_id=choice([None, "", "a", "B"]),
            class_code=choice(["IMP"] * 5 + ["AMB", "EMER", None]),
            start_datetime=maybe_null(start),
            end_datetime=maybe_null(
                start + timedelta(hours=choice([-900, -2, 0, 0.5, 2, 30, 400]))
            ),
            service_provider=choice([None, "Nord", "süd"]),
        )

    def make_condition() -> dict:
        code = choice("abcdefghijklmn")
        return make_record(
            snomed_code=maybe_null(code),
            snomed_display=maybe_null(choice([code, code.upper()])),
            clinical_status=choice(["active", "active", "Active", None]),
        )

    def make_observation() -> dict:
        return make_record(
            loinc_code=choice([*KEY_LABS.values(), "local", None]),
            effective_datetime=maybe_null(random_timestamp()),
            value_quantity=choice([None, math.nan, -1.0, 6.5, 30.0, 60.0, 140.0]),
            reference_range_low=choice([None, math.nan, 6.5, 100.0]),
            reference_range_high=choice([None, math.nan, 60.0]),
        )

    birth_dates = [
        None,
        "1960",
        "1960-01-01",
        "1960-01-02",
        "1903-12-31",
        "2025-01-02",
        "2001-02-29",
    ]
    return write_extract(
        tmp_path_factory.mktemp("crowded"),
        silver_patient=[
            {"patient_id": patient_id, "birth_date": choice(birth_dates)}
            for patient_id in ids
        ],
        silver_encounter=[make_encounter() for _ in range(700)],
        silver_condition=[make_condition() for _ in range(1500)],
        silver_observation=[make_observation() for _ in range(2000)],
    )


SKEW_TEST_QUERIES = {
    queries.gold_patient_features: sql.PATIENT_FEATURES,
    queries.gold_readmission_by_condition: sql.READMISSION_BY_CONDITION,
    queries.refresh_patient_summary_incremental: sql.REFRESHED_SUMMARY,
    queries.inpatient_readmission_gaps: sql.RECORD_GAPS,
    queries.readmission_by_provider_year: sql.READMISSION_BY_PROVIDER_AND_YEAR,
    queries.readmission_chains: sql.READMISSION_CHAINS,
    queries.top_conditions_by_age_band: sql.TOP_CONDITIONS,
    queries.comorbidity_pairs: sql.COMORBIDITIES,
    queries.latest_observation_per_code: sql.LATEST_PER_CODE,
    queries.labs_at_discharge: sql.LABS_AT_DISCHARGE,
    queries.abnormal_lab_rates: sql.ABNORMAL_RATES,
}


@pytest.mark.parametrize("query", SKEW_TEST_QUERIES, ids=lambda query: query.__name__)
def test_queries_match_sql_on_skewed_data_with_cluster_config(
    spark, crowded_extract, query
):
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with settings(spark, cluster_conf):
        assert_matches_sql(
            query(spark, crowded_extract), SKEW_TEST_QUERIES[query], crowded_extract
        )
