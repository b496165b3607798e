"""Reconcile file and entry counts for a batch from the landing directory through to silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.bronze import bundles
from wardlake.bronze.ingest import ingest
from wardlake.clock import Clock
from wardlake.functions.fhir import CORE_TYPES, INGESTED_TYPES, OTHER_TYPES
from wardlake.operators.projection import alias_columns, union_all
from wardlake.session import map_in_parallel
from wardlake.silver.load import SilverLoader
from wardlake.silver.resources import parse_resources
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

# Possible outcomes for an entry ingested into bronze.
OUTCOME_COLUMNS = (
    "bronze_only_rows",
    "rejected_rows",
    "superseded_rows",
    "silver_rows",
)

_TOTALS_SCHEMA = (
    "batch_id string, layer string, accounted bigint, stored bigint, difference bigint"
)


def load_and_reconcile(store: Store, files_df: DataFrame, clock: Clock) -> DataFrame:
    """Ingest the files, rebuild silver, and return the batch's reconciliation report."""
    ingest(store, files_df, clock)
    map_in_parallel(store.spark, SilverLoader(store, store, clock).load, ENTITIES)
    return reconcile(store, files_df, clock.batch_id)


def reconcile(store: Store, files_df: DataFrame, batch_id: str) -> DataFrame:
    """Return one row per landed file, with each entry counted under exactly one outcome.

    Files are listed but not read; counts come from ingestion receipts and bronze rows. The report
    is appended to `reports.delivery_files`. Its totals and each layer's actual row count for the
    batch are appended to `reports.delivery_totals`. Any mismatch is also logged as an error.
    """
    unscanned_df = files_df.filter(~bundles.is_scanned()).withColumn(
        "outcome", F.lit(bundles.NOT_SCANNED)
    )
    all_files_df = bundles.read_receipts(store, batch_id).unionByName(
        unscanned_df.select("file_path", "outcome"), allowMissingColumns=True
    )
    skipped_count = F.col("entry_count") - sum(map(F.col, OUTCOME_COLUMNS))
    report_df = (
        all_files_df.join(_count_outcomes(store, batch_id), "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            "outcome",
            "entry_count",
            skipped_count.alias("skipped_entries"),
            *OUTCOME_COLUMNS,
        )
    )
    stored_df = store.table("reports", "delivery_files").append(report_df, batch_id)
    _compare_totals(store, stored_df, batch_id)
    return stored_df


def _count_outcomes(store: Store, batch_id: str) -> DataFrame:
    """Count outcomes per file. Valid Patient rows start as superseded; those in silver are reclassified."""
    parsed_df = parse_resources(store.bronze_load(batch_id, *CORE_TYPES), CORE_TYPES)
    outcome = F.when(F.isnull("patient_id"), "rejected_rows")
    outcome = outcome.when(F.col("resource_type") == "Patient", "superseded_rows")
    bronze_only_df = store.bronze_load(batch_id, *OTHER_TYPES)
    silver_patients_df = store.silver("patient").filter(F.col("batch_id") == batch_id)
    deltas_df = union_all(
        df.select(
            *alias_columns(
                file_path=F.col("source_file"), fate=F.lit(name), change=F.lit(delta)
            )
        )
        for df, name, delta in (
            (parsed_df, outcome.otherwise("silver_rows"), 1),
            (bronze_only_df, "bronze_only_rows", 1),
            (silver_patients_df, "superseded_rows", -1),
            (silver_patients_df, "silver_rows", 1),
        )
    )
    agg_exprs = {
        name: F.sum(F.when(F.col("fate") == name, F.col("change")))
        for name in OUTCOME_COLUMNS
    }
    return deltas_df.groupBy("file_path").agg(*alias_columns(**agg_exprs))


def _compare_totals(store: Store, report_df: DataFrame, batch_id: str) -> None:
    sums = report_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in OUTCOME_COLUMNS)
    ).first()
    silver_df = union_all(
        store.silver(entity).select("batch_id") for entity in ENTITIES
    )
    counts_by_layer = {
        "bronze": (sum(sums), store.bronze_load(batch_id, *INGESTED_TYPES).count()),
        "silver": (
            sums.silver_rows,
            silver_df.filter(F.col("batch_id") == batch_id).count(),
        ),
    }
    totals = []
    for layer, (expected, actual) in counts_by_layer.items():
        metrics = {
            "accounted": expected,
            "stored": actual,
            "difference": actual - expected,
        }
        totals.append({"batch_id": batch_id, "layer": layer, **metrics})
        level = logging.INFO if actual == expected else logging.ERROR
        log.log(level, "batch %s in %s: %s", batch_id, layer, metrics)
    table = store.table("reports", "delivery_totals")
    table.append(create_literal_df(store.spark, totals, _TOTALS_SCHEMA), batch_id)
