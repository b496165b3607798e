"""Entry points that run the bronze jobs against an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.bronze import bundles, profile
from wardlake.bronze.ingest import IncrementalIngest, ingest, quarantine_files
from wardlake.clock import Clock
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.store import Store

MID_MONTH_CLOCK = Clock.at("2024-12-16T00:00:00+00:00")


def ingest_bundles_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bundle files and return the bronze resources with their top-level keys."""
    store = Store.scratch(spark)
    ingest(store, Extract(spark, data_dir).bundle_files(), EXTRACT_CLOCK)
    top_keys = F.array_join(
        F.sort_array(F.array_distinct(F.json_object_keys("raw_json"))), ","
    )
    return store.bronze().select(
        "resource_type",
        "resource_id",
        "raw_json",
        top_keys.alias("top_keys"),
        "ingestion_timestamp",
        "source_file",
        "batch_id",
    )


def ingest_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental loads at mid-month and month end, and return row counts per file.

    The second run writes its data without being marked complete, simulating an interruption.
    It is then resumed and followed by another run, neither of which should add rows.
    """
    files_df = Extract(spark, data_dir).bundle_files()
    job = IncrementalIngest(Store.scratch(spark))
    job.run(
        files_df.filter(F.col("modified_at") < MID_MONTH_CLOCK.stamp), MID_MONTH_CLOCK
    )
    job.load(files_df, job.claim(files_df, EXTRACT_CLOCK))
    job.run(files_df, EXTRACT_CLOCK)
    job.run(files_df, Clock.at("2025-01-02T00:00:00+00:00"))
    grouped = job.store.bronze().groupBy("source_file", "resource_type", "batch_id")
    return grouped.agg(F.count("*").alias("row_count"))


def quarantine_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the files that ingestion skips and return their paths, reasons and sizes."""
    files_df = Extract(spark, data_dir).bundle_files()
    return quarantine_files(Store.scratch(spark), files_df).drop("content")


def bundle_entry_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bundle entries per resource type, and flag whether each type is ingested."""
    return bundles.count_entries_by_type(Extract(spark, data_dir).bundle_files())


def validate_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing ids, batches and invalid JSON for each core bronze table."""
    return profile.validate_landing(Extract(spark, data_dir))


def duplicate_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource ids that are duplicated within a batch."""
    return profile.find_duplicate_ids(Extract(spark, data_dir).bronze())


def bronze_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource type's top-level fields, with the first and last batch they appear in."""
    return profile.profile_schema_drift(Extract(spark, data_dir).bronze())
