"""Incremental jobs that update silver tables without a full rebuild from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions.values import is_blank
from wardlake.operators.hot_keys import filter_by_keys
from wardlake.operators.latest import latest_per_key
from wardlake.silver import parse
from wardlake.silver.load import add_silver_metadata
from wardlake.sources.scratch import materialize
from wardlake.sources.store import Store

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Marker file indicating that a table's ids are unique. Removed whenever the table is overwritten.
_UNIQUE_IDS = "_UNIQUE_IDS"


def merge_patients(store: Store, bronze: DataFrame, clock: Clock) -> DataFrame:
    """Upsert new and updated patients and return the `merge_action` for each.

    Change detection reads only two columns of the target, and only changed patients are written.
    """
    table = store.table("silver", "patient")
    table.compact_if_due()
    incoming_df = add_silver_metadata(
        parse.current_patients(bronze).drop("version_count"), "patient", clock
    )
    existing_df = table.read_or_empty(incoming_df.schema).select(
        "patient_id", F.col("ingestion_timestamp").alias("stored_at")
    )
    action = F.when(F.col("stored_at").isNull(), INSERTED).when(
        F.col("ingestion_timestamp") > F.col("stored_at"), UPDATED
    )
    changes_df = (
        incoming_df.join(existing_df, "patient_id", "left")
        .select(*incoming_df.columns, action.alias("_action"))
        .filter(F.col("_action").isNotNull())
    )
    return table.upsert(changes_df).select(
        "patient_id", F.col("_action").alias("merge_action")
    )


def merge_encounters(store: Store, bronze: DataFrame, clock: Clock) -> DataFrame:
    """Upsert the latest ingested row per encounter and return each written row's `merge_action`.

    Ties keep the existing row. Rows without an id cannot be matched and are moved to
    `silver.encounter_without_id`. A rebuilt table may contain duplicate ids, so its first merge
    deduplicates the whole table. Later merges compare only the incoming encounter ids.
    """
    table = store.table("silver", "encounter")
    table.compact_if_due()
    incoming_df = materialize(
        add_silver_metadata(parse.encounters(bronze), "encounter", clock)
    )
    existing_df = table.read_or_empty(incoming_df.schema)
    is_missing_id = is_blank("encounter_id")

    quarantine_table = store.table("silver", "encounter_without_id")
    quarantine_table.append(
        incoming_df.filter(is_missing_id), f"{clock.batch_id}-incoming"
    )
    # On a rerun of a completed merge these rows are already quarantined; don't overwrite that load.
    if not existing_df.filter(is_missing_id).isEmpty():
        quarantine_table.append(
            existing_df.filter(is_missing_id), f"{clock.batch_id}-stored"
        )

    has_unique_ids = table.folder.has_note(_UNIQUE_IDS)
    if has_unique_ids:
        ids_df = incoming_df.select("encounter_id")
        existing_df = filter_by_keys(
            existing_df, ids_df.distinct(), ids_df.count(), keep=True
        )
    is_stored = F.col("_is_stored")
    stored_count = F.col("_stored_rows")
    versions_df = existing_df.withColumn("_is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("_is_stored", F.lit(False)), allowMissingColumns=True
    )
    latest_df = latest_per_key(
        versions_df,
        ["encounter_id"],
        ["ingestion_timestamp", "_is_stored"],
        _stored_rows=F.count_if("_is_stored"),
    )
    is_changed = F.when(is_missing_id, stored_count > 0).otherwise(
        ~is_stored | (stored_count > 1)
    )
    action = F.when(is_stored, KEPT).when(stored_count > 0, UPDATED).otherwise(INSERTED)
    written_df = table.upsert(
        latest_df.filter(is_changed).withColumn("_action", action), is_missing_id
    )
    if not has_unique_ids:
        table.folder.write_note(_UNIQUE_IDS)
    return written_df.filter(~is_missing_id).select(
        "encounter_id", F.col("_action").alias("merge_action")
    )


def get_latest_versions(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the latest ingested row per id, with the id's total row count as `version_count`.

    Rows without an id cannot be matched, so all of them are kept. Counts from a previous run
    are carried forward, which makes the operation idempotent.
    """
    previous_count = (
        F.col("version_count") if "version_count" in rows.columns else F.lit(None)
    )
    versions_df = rows.withColumn(
        "version_count", F.coalesce(previous_count, F.lit(1)).cast("bigint")
    )
    latest_df = latest_per_key(
        versions_df.filter(~is_blank(id_column)),
        [id_column],
        ["ingestion_timestamp"],
        _total=F.sum("version_count"),
    )
    latest_df = latest_df.withColumn("version_count", F.col("_total")).drop("_total")
    return latest_df.unionByName(versions_df.filter(is_blank(id_column)))


def deduplicate(store: Store, entity: str) -> DataFrame:
    """Remove duplicates and superseded versions from a clinical table and return the result."""
    table = store.table("silver", entity)
    return table.rewrite(get_latest_versions(table.read(), f"{entity}_id"))
