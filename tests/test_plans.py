"""Test the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from tests.support import CLOCK, get_executed_plan, settings
from wardlake.bronze import bundles
from wardlake.gold import labs, population, readmission
from wardlake.gold.patients import patient_features, patient_summary
from wardlake.governance import audit
from wardlake.silver import merge, parse
from wardlake.sources.extract import Extract


@pytest.fixture(params=["sf0.001", "sf0.1"])
def source(spark, extract, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Extract(spark, str(Path(extract).with_name(request.param)))


def get_shuffles(df) -> list[str]:
    return re.findall(r"\bExchange (\w+)", get_executed_plan(df))


@pytest.mark.parametrize(
    "parser", [parse.conditions, parse.encounters, parse.observations, parse.procedures]
)
def test_json_is_parsed_once_without_python_udfs_or_shuffles(source, parser):
    df = parser(source.bronze())
    plan = get_executed_plan(df)
    assert plan.count("from_json(") == 1
    assert "EqualTo(resource_type" in plan
    assert "Python" not in plan and not get_shuffles(df)


def test_ingestion_avoids_shuffles_and_redundant_parsing(source):
    parsed_df = bundles.parse_bundles(source.bundle_files())
    bronze_df = bundles.build_bronze_rows(parsed_df, CLOCK.stamp, CLOCK.stamp)
    # Expected from_json calls: one for the file, one to diagnose files that are not bundles, one
    # for the entry header, one for its resource, and two for resources with private keys.
    assert get_executed_plan(bronze_df).count("from_json(") == 6
    assert not get_shuffles(bronze_df)


def test_deduplication_uses_one_shuffle_after_partial_aggregation(source):
    df = merge.get_latest_versions(source.silver("observation"), "observation_id")
    assert get_shuffles(df) == ["hashpartitioning"]
    assert "partial_max(" in get_executed_plan(df) and "Join" not in get_executed_plan(
        df
    )


def test_patient_tables_join_aggregates_without_reshuffling(source):
    read_silver = source.silver
    summary = patient_summary(
        *map(read_silver, ("patient", "condition", "encounter")), CLOCK.today
    )
    inputs = map(read_silver, ("medication", "observation", "procedure"))
    assert get_shuffles(summary) == ["hashpartitioning"] * 5
    assert (
        get_shuffles(patient_features(summary, *inputs, CLOCK.today))
        == ["hashpartitioning"] * 9
    )


def test_history_queries_avoid_self_joins_and_single_partition_shuffles(source):
    encounters = source.silver("encounter")
    observations = source.silver("observation")
    for df in (
        readmission.compute_record_gaps(encounters),
        readmission.find_chains(encounters),
        readmission.compute_rates_by_provider_and_year(encounters),
        labs.get_labs_at_discharge(encounters, observations),
    ):
        assert "SinglePartition" not in get_shuffles(df)
        assert "Join" not in get_executed_plan(df)
        assert "EqualTo(class_code,IMP)" in get_executed_plan(df)


def test_scans_prune_unused_columns(source):
    volume_df = population.encounter_volume(source.silver("encounter"))
    assert (
        "ReadSchema: struct<class_code:string,start_datetime:timestamp>"
        in get_executed_plan(volume_df)
    )
    users_df = audit.get_patient_data_users(
        audit.to_log_entries(source.read("access_events"))
    )
    assert "query_text" not in get_executed_plan(users_df)
