"""Create, update and retract readmission alerts as encounters arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.clinical import READMISSION_DAYS
from wardlake.gold.readmission import build_inpatient_stays, with_readmission_outcome
from wardlake.operators.hot_keys import MAX_BROADCAST_KEYS
from wardlake.operators.projection import alias_columns
from wardlake.operators.tally import MetricsCollector
from wardlake.sources.folder import Folder
from wardlake.sources.scratch import get_checkpoint_folder
from wardlake.sources.store import Store
from wardlake.sources.table import Table
from wardlake.streaming.runner import StreamRunner, upsert

ALERTS_TABLE = "readmission_alerts"

# Gaps are measured in calendar days, so add a day to bound the time from discharge to readmission.
_READMISSION_WINDOW = timedelta(days=READMISSION_DAYS + 1)


def readmission_alerts(runner: StreamRunner, encounters: DataFrame) -> StreamingQuery:
    """Maintain one row per readmission in `live.readmission_alerts`.

    Streaming state is keyed by stay, not patient, so per-key state does not grow with history.
    """
    return runner.start(
        ALERTS_TABLE,
        build_inpatient_stays(encounters),
        lambda stays_df, _: _update_alerts(runner.store, stays_df),
        "update",
    )


def _update_alerts(store: Store, changed_stays_df: DataFrame) -> None:
    """Recompute the alerts affected by the changed stays and upsert the differences.

    This needs the stays whose readmission windows overlap a change, plus the stays within those
    windows. Only that time range is read for each patient, and both tables are sorted by time,
    so most files are skipped.
    """
    stays_table = store.table("live", "stays")
    alerts_table = store.table("live", ALERTS_TABLE)
    changes_df = upsert(stays_table, changed_stays_df)
    stays_df = stays_table.read(changed_stays_df.schema)
    start, end, admitted_at = map(
        F.col, ("start_datetime", "end_datetime", "admitted_at")
    )
    alerts_table.compact_if_due()

    def window_overlaps(since: Column, until: Column) -> Column:
        return (start <= until) & (
            (start >= since) | (end >= since - _READMISSION_WINDOW)
        )

    with get_checkpoint_folder(store.spark).workspace() as temp_dir:
        changed_ranges = _PatientTimeRanges(
            temp_dir / "changes", changes_df, since=start, until=start
        )
        affected_df = changed_ranges.pick(stays_df, window_overlaps)
        context_ranges = _PatientTimeRanges(
            temp_dir / "context",
            affected_df,
            start,
            F.greatest(start, end + _READMISSION_WINDOW),
        )
        recomputed_df = _compute_alerts(context_ranges.pick(stays_df, start.between))
        existing_df = context_ranges.pick(
            alerts_table.read_or_empty(recomputed_df.schema), admitted_at.between
        )
        # Skip earlier admissions: they are unaffected and may follow a stay outside the context.
        recomputed_df, existing_df = (
            changed_ranges.pick(df, lambda since, _: admitted_at >= since)
            for df in (recomputed_df, existing_df)
        )
        alerts_table.upsert(
            _diff_alerts(recomputed_df, existing_df, alerts_table.key),
            F.isnull("previous_discharge"),
        )


def _compute_alerts(stays_df: DataFrame) -> DataFrame:
    timestamp_cols = alias_columns(
        admitted_at=F.col("next_admit"), previous_discharge=F.col("end_datetime")
    )
    readmitted_df = with_readmission_outcome(stays_df).filter("readmitted_30d")
    return readmitted_df.select("patient_id", *timestamp_cols, "days_to_readmit")


def _diff_alerts(
    recomputed_df: DataFrame, existing_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return new, changed and retracted alerts. Retractions have null non-key alert columns."""
    previous_df = existing_df.select(
        *key_cols, F.col("previous_discharge").alias("_standing")
    )
    is_unchanged = F.col("previous_discharge").eqNullSafe(F.col("_standing"))
    return recomputed_df.join(previous_df, key_cols, "full").filter(~is_unchanged)


class _PatientTimeRanges:
    """Per-patient time ranges, from the earliest `since` to the latest `until` in `rows`."""

    def __init__(self, folder: Folder, rows: DataFrame, since: Column, until: Column):
        collector = MetricsCollector()
        ranges_df = collector.watch(
            rows.groupBy("patient_id").agg(
                *alias_columns(since=F.min(since), until=F.max(until))
            ),
            patients=F.count("*"),
            since=F.unix_micros(F.min("since")),
            until=F.unix_micros(F.max("until")),
        )
        written_df = Table(folder).overwrite(ranges_df)
        metrics = collector.result()
        self._each = (
            F.broadcast(written_df)
            if metrics["patients"] <= MAX_BROADCAST_KEYS
            else written_df
        )
        self._overall = [
            F.timestamp_micros(F.lit(metrics[bound])) for bound in ("since", "until")
        ]

    def pick(
        self, rows: DataFrame, predicate: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Filter rows by applying `predicate` to their patient's time range.

        The overall range across all patients is applied first to prune the scan.
        """
        joined_df = rows.filter(predicate(*self._overall)).join(
            self._each, "patient_id"
        )
        return joined_df.filter(predicate(F.col("since"), F.col("until"))).select(
            rows.columns
        )
