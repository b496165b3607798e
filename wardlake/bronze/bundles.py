"""Parse landing files into FHIR resources. Parsing is per file, so documents are never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import strict_json
from wardlake.functions.fhir import INGESTED_TYPES
from wardlake.operators.projection import alias_columns, with_column_once
from wardlake.sources.landing import BUNDLE_SUFFIX
from wardlake.sources.store import RECEIPTS, Store

LOADED = "loaded"
NOT_SCANNED = "not_scanned"
INVALID_JSON = "invalid_json"
NOT_BUNDLE = "not_bundle"

_RECEIPT_SCHEMA = "outcome string, entry_count bigint, modified_micros bigint"


def is_scanned() -> Column:
    """Match the files that ingestion scans: top-level `.json` files in the landing folder."""
    return ~F.col("file_path").contains("/") & F.col("file_path").endswith(
        BUNDLE_SUFFIX
    )


def parse_bundles(files_df: DataFrame) -> DataFrame:
    """Add each bundle's `entries` as escaped JSON strings, or the `reason` the file is skipped."""
    content = F.try_validate_utf8("content")
    bundle = strict_json.parse_fields(
        strict_json.escape_values(content), "resourceType string, entry array<string>"
    )
    is_bundle = F.col("bundle.resourceType").eqNullSafe("Bundle")
    skip_reason = (
        F.when(~is_scanned(), NOT_SCANNED)
        .when(is_bundle & F.col("bundle.entry").isNotNull(), None)
        .when(~strict_json.is_valid_json(content), INVALID_JSON)
        .when(~is_bundle, NOT_BUNDLE)
    )
    return (
        with_column_once(files_df, "bundle", F.when(is_scanned(), bundle))
        .withColumns(
            {"reason": skip_reason, "entries": F.when(is_bundle, F.col("bundle.entry"))}
        )
        .drop("bundle")
    )


def _with_resource_type_and_id(entries_df: DataFrame) -> DataFrame:
    """Add the `resource_type` and `resource_id` of each `entry`'s resource, if it has one."""
    header = strict_json.from_json(
        "entry", "resource struct<resourceType string, id string>"
    )
    field_paths = {"resource_type": "head.resourceType", "resource_id": "head.id"}
    return with_column_once(entries_df, "head", header["resource"]).withColumns(
        {
            name: strict_json.unescape_string(F.col(path))
            for name, path in field_paths.items()
        }
    )


def build_bronze_rows(
    bundles_df: DataFrame, ingestion_timestamp: Column, batch_id: Column
) -> DataFrame:
    """Return one row with lineage columns per resource of an ingested type, plus a receipt per file.

    Receipts are audit rows of type `RECEIPTS`, so a single pass loads a file and records its outcome.
    """
    entries = F.coalesce("entries", F.array())
    receipt = F.struct(
        F.coalesce("reason", F.lit(LOADED)),
        F.size(entries),
        F.unix_micros("modified_at"),
    )
    exploded_df = bundles_df.withColumn(
        "receipt", F.to_json(receipt.cast(f"struct<{_RECEIPT_SCHEMA}>"))
    ).select(
        "file_path",
        "receipt",
        F.posexplode(F.concat(F.array(F.lit(None)), entries)).alias(
            "position", "entry"
        ),
    )
    is_receipt = F.col("position") == 0
    resources_df = (
        _with_resource_type_and_id(exploded_df)
        .filter(is_receipt | F.col("resource_type").isin(*INGESTED_TYPES))
        .withColumn(
            "resource", strict_json.from_json("entry", "resource string")["resource"]
        )
    )
    resource_json = strict_json.unescape_values(
        strict_json.without_private_keys(F.col("resource"))
    )
    return resources_df.select(
        *alias_columns(
            resource_id=F.coalesce("resource_id", F.lit("")),
            resource_type=F.when(is_receipt, RECEIPTS).otherwise(
                F.col("resource_type")
            ),
            raw_json=F.when(is_receipt, F.col("receipt")).otherwise(resource_json),
            ingestion_timestamp=ingestion_timestamp,
            source_file=F.col("file_path"),
            batch_id=batch_id,
        )
    )


def read_receipts(store: Store, load_id: str) -> DataFrame:
    """Return file_path, outcome, entry_count and modified_micros for each file a load scanned."""
    receipts_df = store.bronze_load(load_id, RECEIPTS).withColumn(
        "of", F.from_json("raw_json", _RECEIPT_SCHEMA)
    )
    return receipts_df.select(F.col("source_file").alias("file_path"), "of.*")


def get_skipped_files(files_df: DataFrame) -> DataFrame:
    """Return the files that ingestion skips, with their skip reason, size and content."""
    return (
        parse_bundles(files_df)
        .filter(F.col("reason").isNotNull())
        .withColumn("content_bytes", F.octet_length("content").cast("bigint"))
        .select("file_path", "reason", "content_bytes", "content")
    )


def count_entries_by_type(files_df: DataFrame) -> DataFrame:
    """Count entries and files per resource type, and flag whether each type is ingested."""
    bundles_df = parse_bundles(files_df.filter(is_scanned()))
    return (
        _with_resource_type_and_id(
            bundles_df.select("file_path", F.explode("entries").alias("entry"))
        )
        .groupBy("resource_type")
        .agg(
            *alias_columns(
                entry_count=F.count("*"), file_count=F.count_distinct("file_path")
            )
        )
        .withColumn(
            "ingested", F.col("resource_type").isin(*INGESTED_TYPES).eqNullSafe(True)
        )
    )
