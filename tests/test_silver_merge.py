"""Check that merges and deduplication select the correct record version and are idempotent."""

import math
from unittest.mock import patch

from tests.support import (
    CLOCK,
    assert_same_rows,
    bronze,
    make_bronze_row,
    make_resource,
    silver,
    stopped_before_note,
    values,
)
from wardlake.silver import merge, profile

OLDER = "2024-01"
STORED = "2024-02"
NEWER = "2024-03"


def test_only_newer_patient_versions_replace_existing_rows(spark, store):
    existing_rows = (
        {
            "patient_id": patient_id,
            "gender": "stored",
            "city": "Bern",
            "ingestion_timestamp": STORED,
        }
        for patient_id in "abcd"
    )
    store.table("silver", "patient").overwrite(silver(spark, "patient", existing_rows))
    incoming_df = bronze(
        spark,
        *(
            make_bronze_row(
                make_resource("Patient", patient_id, gender="sent"),
                ingestion_timestamp=timestamp,
            )
            for patient_id, timestamp in {
                "a": OLDER,
                "b": STORED,
                "c": NEWER,
                "e": OLDER,
            }.items()
        ),
    )
    actions_df = merge.merge_patients(store, incoming_df, CLOCK)
    assert values(actions_df) == [("c", "updated"), ("e", "inserted")]
    assert merge.merge_patients(store, incoming_df, CLOCK).isEmpty()
    assert values(store.silver("patient"), "patient_id", "gender", "city") == [
        ("a", "stored", "Bern"),
        ("b", "stored", "Bern"),
        ("c", "sent", None),
        ("d", "stored", "Bern"),
        ("e", "sent", None),
    ]


def test_first_merge_creates_table(spark, store):
    incoming_df = bronze(spark, make_resource("Patient"), make_resource("Encounter"))
    merge.merge_patients(store, incoming_df, CLOCK)
    merge.merge_encounters(store, incoming_df, CLOCK)
    assert values(store.silver("patient"), "patient_id") == [("p1",)]
    assert values(store.silver("encounter"), "encounter_id") == [("r1",)]


def test_encounter_merge_deduplicates_and_is_idempotent_after_failure(spark, store):
    existing_rows = [
        ("tie", "a"),
        ("amended", "z"),
        ("twice", "a"),
        ("twice", "b"),
        ("alone", "a"),
    ]
    existing_rows += [(None, "a"), ("", "a"), ("", "b")]
    rows = (
        {
            "encounter_id": encounter_id,
            "patient_id": "p",
            "status": status,
            "ingestion_timestamp": STORED,
        }
        for encounter_id, status in existing_rows
    )
    store.table("silver", "encounter").overwrite(silver(spark, "encounter", rows))
    incoming_df = bronze(
        spark,
        *(
            make_bronze_row(
                make_resource("Encounter", id=encounter_id, status="sent"),
                ingestion_timestamp=timestamp,
            )
            for encounter_id, timestamp in {
                "tie": STORED,
                "amended": NEWER,
                "new": OLDER,
                None: NEWER,
            }.items()
        ),
    )

    with stopped_before_note("_COMPLETE"):
        merge.merge_encounters(store, incoming_df, CLOCK)
    assert_same_rows(
        values(store.silver("encounter"), "encounter_id", "status"), existing_rows
    )

    actions_df = merge.merge_encounters(store, incoming_df, CLOCK)
    assert values(actions_df) == [
        ("amended", "updated"),
        ("new", "inserted"),
        ("twice", "kept"),
    ]
    assert merge.merge_encounters(store, incoming_df, CLOCK).isEmpty()
    assert values(store.silver("encounter"), "encounter_id", "status") == [
        ("alone", "a"),
        ("amended", "sent"),
        ("new", "sent"),
        ("tie", "a"),
        ("twice", "b"),
    ]
    quarantined_df = store.table("silver", "encounter_without_id").read()
    assert values(quarantined_df, "status") == [("a",), ("a",), ("b",), ("sent",)]


def test_merge_compares_only_incoming_keys_once_encounters_are_deduplicated(
    spark, store
):
    def merge_and_count_compared_rows() -> int:
        with patch.object(merge, "latest_per_key", wraps=merge.latest_per_key) as spy:
            merge.merge_encounters(
                store, bronze(spark, make_resource("Encounter", id="7")), CLOCK
            )
        return spy.call_args.args[0].count()

    table = store.table("silver", "encounter")
    encounters_df = silver(
        spark, "encounter", ({"encounter_id": str(index)} for index in range(100))
    )
    table.overwrite(encounters_df)
    assert (merge_and_count_compared_rows(), merge_and_count_compared_rows()) == (
        101,
        2,
    )
    table.overwrite(encounters_df.union(encounters_df))
    assert (merge_and_count_compared_rows(), table.read().count()) == (201, 100)


def test_deduplication_counts_all_versions_and_is_idempotent(spark, store):
    versions = [
        ("a", OLDER, 9.0),
        ("a", NEWER, 1.0),
        ("a", NEWER, math.nan),
        ("b", OLDER, None),
    ]
    versions += [
        (None, OLDER, 1.0),
        (None, OLDER, 1.0),
        ("", OLDER, 2.0),
        ("", NEWER, 3.0),
    ]
    columns = ("observation_id", "ingestion_timestamp", "value_quantity")
    observations_df = silver(
        spark, "observation", (dict(zip(columns, version)) for version in versions)
    )
    store.table("silver", "observation").overwrite(observations_df)
    expected = [("a", math.nan, 3), ("b", None, 1), ("", 2.0, 1), ("", 3.0, 1)]
    for _ in range(2):
        deduplicated_df = merge.deduplicate(store, "observation")
        actual = values(
            deduplicated_df, "observation_id", "value_quantity", "version_count"
        )
        assert_same_rows(actual, expected + [(None, 1.0, 1)] * 2)


def test_encounter_links_are_counted_by_link_state(spark):
    def make_linked_df(entity: str, *links: tuple):
        rows = (
            {"encounter_id": encounter_id, "patient_id": patient_id}
            for encounter_id, patient_id in links
        )
        return silver(spark, entity, rows)

    encounters_df = make_linked_df(
        "encounter", ("e", "a"), ("e", "a"), ("e", "b"), ("", "a"), (None, "a")
    )
    conditions_df = make_linked_df(
        "condition", ("e", "a"), ("e", "a"), ("e", "c"), ("x", "a"), ("", "a")
    )
    counts_df = profile.count_encounter_links(
        encounters_df, {"condition": conditions_df}
    )
    assert dict(values(counts_df, "link_state", "row_count")) == {
        "linked": 2,
        "other_patient": 1,
        "unknown_encounter": 1,
        "no_link": 1,
    }
