"""Bronze data profiling: load completeness, duplicate ids and schema drift."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.fhir import CORE_TYPES
from wardlake.functions.strict_json import is_valid_json
from wardlake.functions.values import is_blank
from wardlake.operators.projection import alias_columns
from wardlake.sources.extract import Source
from wardlake.sources.literal import create_literal_df

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
_METRIC_COLUMNS = ("row_count", "missing_ids", "batch_count", "invalid_json")


def compute_landing_metrics(bronze_df: DataFrame) -> DataFrame:
    """Count rows, blank ids, batches and invalid JSON per resource type, without sampling."""
    return (
        bronze_df.groupBy("resource_type")
        .agg(
            F.count("*"),
            F.count_if(is_blank("resource_id")),
            F.count_distinct("batch_id"),
            F.sum((~is_valid_json(F.col("raw_json"))).cast("int")),
        )
        .toDF("resource_type", *_METRIC_COLUMNS)
    )


def validate_landing(source: Source) -> DataFrame:
    """Return landing metrics for the six core tables: zeros if missing, nulls if unreadable."""
    metrics = _collect_metrics(source, CORE_TYPES)
    for row in metrics:
        log.info("bronze: %s", row)
        if row["resource_type"] == "Patient" and row.get("row_count"):
            for preview in preview_documents(source.bronze("Patient")):
                log.info("bronze Patient row: %s", preview)
    schema = ", ".join(
        ["resource_type string", *(f"{name} bigint" for name in _METRIC_COLUMNS)]
    )
    return create_literal_df(source.spark, metrics, schema)


def _collect_metrics(source: Source, resource_types: Sequence[str]) -> list[dict]:
    """Collect metrics for all tables in one job; on failure, retry per table to isolate the error."""
    try:
        rows = compute_landing_metrics(source.bronze(*resource_types)).collect()
    except (PySparkException, Py4JJavaError) as error:
        if len(resource_types) > 1:
            return [
                row
                for name in resource_types
                for row in _collect_metrics(source, [name])
            ]
        log.error("bronze table %s cannot be read: %s", resource_types[0], error)
        return [{"resource_type": resource_types[0]}]
    metrics_by_type = {row["resource_type"]: row.asDict() for row in rows}
    zero_metrics = dict.fromkeys(_METRIC_COLUMNS, 0)
    return [
        metrics_by_type.get(name, {"resource_type": name, **zero_metrics})
        for name in resource_types
    ]


def preview_documents(bronze_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> list[str]:
    """Return the resourceType and id, or the parse error, of a few rows for manual inspection."""
    previews = []
    for (raw_json,) in bronze_df.select("raw_json").take(num_rows):
        try:
            document = json.loads(raw_json)
            previews.append(
                f"resourceType={document.get('resourceType')} id={document.get('id')}"
            )
        except (TypeError, ValueError) as error:
            previews.append(f"parse error: {error}")
        except AttributeError:
            previews.append("parse error: not a JSON object")
    return previews


def find_duplicate_ids(bronze_df: DataFrame) -> DataFrame:
    """Return ids duplicated within a batch, with their row, version and file counts.

    Versions are compared by SHA-256 hash to avoid shuffling full documents.
    """
    key_cols = ["resource_type", "batch_id", "resource_id"]
    content_hash = F.unhex(F.sha2("raw_json", 256)).alias("version")
    return (
        bronze_df.select(*key_cols, "source_file", content_hash)
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                version_count=F.count_distinct("version"),
                file_count=F.count_distinct("source_file"),
            )
        )
        .filter(F.col("row_count") > 1)
    )


def profile_schema_drift(bronze_df: DataFrame) -> DataFrame:
    """Return each top-level field's frequency and first and last batch, per resource type."""
    raw_json = F.col("raw_json")
    # Append a null sentinel field to every object to get per-type totals in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.json_object_keys(raw_json)), F.lit(None)
    )
    is_total = F.col("field_name").isNull()
    type_total = F.max(F.when(is_total, F.col("row_count"))).over(
        Window.partitionBy("resource_type")
    )
    return (
        bronze_df.withColumn(
            "field_name", F.explode(F.when(is_valid_json(raw_json), field_names))
        )
        .groupBy("resource_type", "field_name", "batch_id")
        .count()
        .groupBy("resource_type", "field_name")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                first_batch=F.min("batch_id"),
                last_batch=F.max("batch_id"),
            )
        )
        .withColumn("row_share", F.col("row_count") / type_total)
        .filter(~is_total)
        .select(
            "resource_type",
            "field_name",
            "row_count",
            "row_share",
            "first_batch",
            "last_batch",
        )
    )
