"""Purge all silver records of patients whose retention period has expired."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.governance.audit import DELETE, SERVICE_USER, AuditLog, access_event
from wardlake.governance.masking import PERSONAL_COLUMNS
from wardlake.operators.hot_keys import filter_by_keys
from wardlake.session import map_in_parallel
from wardlake.sources.literal import create_literal_df
from wardlake.sources.progress import ProgressTracker
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.store import Store
from wardlake.sources.table import Table

JOB = "purge"

# All silver tables with patient data. Tables missing from the store are skipped.
_TABLES = (
    *ENTITIES,
    *(f"{entity}_masked" for entity in PERSONAL_COLUMNS),
    "encounter_without_id",
    "other_records",
)
_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
)


def find_expired_patients(
    patients: DataFrame, encounters: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return the ids of patients whose latest encounter started before the cut-off.

    Patients with no encounters are retained.
    """
    return (
        encounters.groupBy("patient_id")
        .agg(F.max("start_datetime").alias("last_visit"))
        .filter(F.col("last_visit") < F.lit(cut_off))
        .join(patients.select("patient_id"), "patient_id")
        .select("patient_id")
    )


def purge(
    store: Store, cut_off: datetime, clock: Clock, user: str = SERVICE_USER
) -> DataFrame:
    """Delete expired patients from the silver files and return before/after row counts per table.

    Expiry is derived from encounters, which are also deleted, so the expired ids are saved first.
    An interrupted purge is resumed from its saved ids before a new one starts.
    """
    history = ProgressTracker.history(store, JOB)
    if history and not history[-1].finished:
        interrupted_run = history[-1]
        report = _complete_purge(store, interrupted_run, cut_off, clock, user)
        if interrupted_run.result("list")["cut_off"] == cut_off.isoformat():
            return report
    return _complete_purge(
        store, ProgressTracker(store, JOB, f"{len(history):06d}"), cut_off, clock, user
    )


def _complete_purge(
    store: Store, run: ProgressTracker, cut_off: datetime, clock: Clock, user: str
) -> DataFrame:
    expired_ids_table = Table(run.folder / "patients")

    def save_expired_ids() -> dict:
        ids = find_expired_patients(
            store.silver("patient"), store.silver("encounter"), cut_off
        )
        return {
            "cut_off": cut_off.isoformat(),
            "patients": expired_ids_table.overwrite(ids).count(),
        }

    plan = run.once("list", save_expired_ids)
    expired_ids = expired_ids_table.read()

    def purge_table(name: str) -> dict:
        table = store.table("silver", name)
        df = table.read()
        rows_before = run.once(f"count_{name}", df.count)

        def delete_expired_rows() -> int:
            if not plan["patients"]:
                return rows_before
            retained = filter_by_keys(df, expired_ids, plan["patients"], keep=False)
            return table.rewrite(retained).count()

        rows_after = run.once(f"purge_{name}", delete_expired_rows)
        return {
            "table_name": name,
            "rows_before": rows_before,
            "rows_deleted": rows_before - rows_after,
            "rows_after": rows_after,
        }

    existing_tables = [name for name in _TABLES if store.table("silver", name).exists()]
    report_rows = map_in_parallel(store.spark, purge_table, existing_tables)
    notes = f"retention: last visit before {plan['cut_off']}"
    deleted_counts = {row["table_name"]: row["rows_deleted"] for row in report_rows}
    delete_events = (
        access_event(
            clock, user, DELETE, "silver", name, row_count=rows_deleted, notes=notes
        )
        for name, rows_deleted in deleted_counts.items()
    )
    AuditLog(store).record(delete_events, f"{JOB}-{run.run_id}")
    run.finish()
    return create_literal_df(store.spark, report_rows, _REPORT_SCHEMA)
