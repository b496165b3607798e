"""Incremental refresh of the patient summary, recomputing only patients with new rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.gold.patients import patient_summary
from wardlake.gold.publish import BUILD_TIMESTAMP_COLUMN, SUMMARY_INPUTS
from wardlake.governance.audit import READ, WRITE, AuditTrail
from wardlake.operators.hot_keys import filter_by_keys
from wardlake.operators.projection import union_with_label
from wardlake.sources.progress import ProgressTracker
from wardlake.sources.scratch import materialize
from wardlake.sources.store import Store
from wardlake.sources.table import Table

log = logging.getLogger(__name__)

JOB = "refresh_summary"

_BATCH_KEY = ["ingestion_timestamp", "batch_id"]


def refresh_summary(
    store: Store, silver_dfs: Mapping[str, DataFrame], clock: Clock
) -> DataFrame:
    """Apply unprocessed silver batches to the summary and return the affected patient IDs.

    `silver_dfs` holds the full patient, condition and encounter tables. The first call is a full
    refresh. Affected patients are recomputed from their full history, so late-arriving stays are
    ordered correctly. Other patients' rows, including their ages, remain as of their last build.

    Each refresh records every batch with its row count. A batch is therefore processed even if it
    arrives out of order, and is reprocessed if it has grown.
    """
    table = store.table("gold", "patient_summary")
    completed_runs = [
        run for run in ProgressTracker.history(store, JOB) if run.is_done("applied")
    ]
    run = ProgressTracker(store, JOB, f"{len(completed_runs):09d}")
    batch_counts = {
        name: df.groupBy(_BATCH_KEY).count() for name, df in silver_dfs.items()
    }
    batches_df = _get_batches_table(run).overwrite(
        union_with_label(batch_counts, "entity")
    )
    audit_trail = AuditTrail(store, clock, JOB)
    read_counts = dict(batches_df.groupBy("entity").sum("count").collect())
    audit_trail.log(
        *((READ, "silver", name, read_counts.get(name, 0)) for name in silver_dfs)
    )

    def build_summary(input_dfs: Mapping[str, DataFrame]) -> DataFrame:
        summary_df = patient_summary(
            *(input_dfs[name] for name in SUMMARY_INPUTS), clock.today
        )
        return summary_df.withColumn(BUILD_TIMESTAMP_COLUMN, clock.stamp)

    if completed_runs and _get_batches_table(completed_runs[-1]).exists():
        pending_df = materialize(
            batches_df.subtract(
                _get_batches_table(completed_runs[-1]).read(batches_df.schema)
            )
        )
        affected_ids_df = materialize(_get_affected_patients(pending_df, silver_dfs))
        affected_count = affected_ids_df.count()
        log.info("new silver rows touch %d patients", affected_count)
        if affected_count:
            table.compact_if_due()
            affected_dfs = {
                name: filter_by_keys(df, affected_ids_df, affected_count, keep=True)
                for name, df in silver_dfs.items()
            }
            table.upsert(build_summary(affected_dfs))
    else:
        affected_ids_df = table.overwrite(build_summary(silver_dfs)).select(
            "patient_id"
        )
    audit_trail.log((WRITE, "gold", "patient_summary", affected_ids_df.count()))
    run.once(
        "applied", lambda: {"last_batch": batches_df.agg(F.max("batch_id")).first()[0]}
    )
    return affected_ids_df


def _get_batches_table(run: ProgressTracker) -> Table:
    return Table(run.folder / "batches")


def _get_affected_patients(
    pending_df: DataFrame, silver_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the IDs of patients with a row in a pending batch, skipping files of older batches."""
    min_timestamp, batch_count = pending_df.agg(
        F.min("ingestion_timestamp"), F.count("*")
    ).first()
    lineage_dfs = {
        name: df.select("patient_id", *_BATCH_KEY) for name, df in silver_dfs.items()
    }
    combined_df = union_with_label(lineage_dfs, "entity")
    batch_key = F.struct("entity", *_BATCH_KEY).alias("batch")
    recent_df = combined_df.filter(
        F.col("ingestion_timestamp") >= min_timestamp
    ).select("patient_id", batch_key)
    return (
        filter_by_keys(recent_df, pending_df.select(batch_key), batch_count, keep=True)
        .drop("batch")
        .distinct()
    )
