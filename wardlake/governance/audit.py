"""Append-only audit log and the compliance reports derived from it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.operators.projection import alias_columns
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import ACCESS_EVENTS
from wardlake.sources.store import Store
from wardlake.sources.table import Table

READ, WRITE, DELETE = "READ", "WRITE", "DELETE"
DEFAULT_CATALOG = "clinical"
UNKNOWN_SESSION = "local"
SERVICE_USER = "wardlake"

SENSITIVE_LAYERS = ("bronze", "silver")
PATIENT_LEVEL_TABLES = ("patient", "patient_features", "patient_summary")
REPORT_DAYS = 30

_REQUIRED = ("event_timestamp", "user_name", "action")
_QUERY_HASH_LENGTH = 16

# (action, layer, table, row_count)
Access = tuple[str, str, str, int]


def to_log_entries(events: DataFrame) -> DataFrame:
    """Convert access events to log entries. Query text is hashed because it may contain PII."""
    query_text = F.nullif("query_text", F.lit(""))
    return events.select(
        "event_timestamp",
        "user_name",
        F.upper("action").alias("action"),
        F.coalesce("catalog_name", F.lit(DEFAULT_CATALOG)).alias("catalog_name"),
        "schema_name",
        "table_name",
        F.col("row_count").cast("string"),
        F.substring(F.sha2(query_text, 256), 1, _QUERY_HASH_LENGTH).alias("query_hash"),
        F.coalesce("session_id", F.lit(UNKNOWN_SESSION)).alias("session_id"),
        "notes",
    )


def access_event(
    clock: Clock, user: str, action: str, layer: str, table: str, **details: Any
) -> dict[str, Any]:
    """Build an access event.

    `details` may include row_count, query_text, notes, catalog_name and session_id.
    """
    return {
        "event_timestamp": clock.now,
        "user_name": user,
        "action": action,
        "schema_name": layer,
        "table_name": table,
        **details,
    }


class AuditLog:
    """Reads and appends to `governance.audit_log`, creating an empty table if none exists."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self._table = _get_log_table(store)
        if not self._table.exists():
            self._table.append(
                to_log_entries(create_literal_df(self.spark, [], ACCESS_EVENTS))
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, events: DataFrame, load_id: str | None = None) -> None:
        """Append access events, rejecting the batch if any timestamp, user or action is null.

        Pass `load_id` to make the append idempotent if it may be retried after a failure.
        """
        if not events.filter(
            " OR ".join(f"{name} IS NULL" for name in _REQUIRED)
        ).isEmpty():
            raise ValueError(f"every audit event needs {', '.join(_REQUIRED)}")
        self._table.append(to_log_entries(events), load_id)

    def record(
        self, events: Iterable[Mapping[str, Any]], load_id: str | None = None
    ) -> None:
        """Append a small batch of events built by `access_event` as a single file."""
        self.append(create_literal_df(self.spark, events, ACCESS_EVENTS), load_id)

    def record_one(
        self, user: str, action: str, layer: str, table: str, **details: Any
    ) -> None:
        """Log a single access event with the current timestamp."""
        self.record(
            [access_event(Clock.current(), user, action, layer, table, **details)]
        )


@dataclass(frozen=True)
class AuditTrail:
    """Logs access events for a single job run.

    A `resumable` run has its own session ID and logs idempotently, so retries after a failure do
    not create duplicate entries.
    """

    store: Store
    clock: Clock
    job: str
    user: str = SERVICE_USER
    resumable: bool = False

    def log(self, *accesses: Access) -> None:
        session_id = f"{self.job}-{self.clock.batch_id}" if self.resumable else None
        details = {"session_id": session_id, "notes": f"job {self.job}"}
        events = (
            access_event(
                self.clock, self.user, *event_args, row_count=row_count, **details
            )
            for *event_args, row_count in accesses
        )
        entries = to_log_entries(
            create_literal_df(self.store.spark, events, ACCESS_EVENTS)
        )
        _get_log_table(self.store).append(
            entries, session_id and "-".join([session_id, *accesses[0][:3]])
        )


def _get_log_table(store: Store) -> Table:
    return store.table("governance", "audit_log")


def get_sensitive_accesses(
    entries: DataFrame, as_of: date, days: int = REPORT_DAYS
) -> DataFrame:
    """Return bronze and silver accesses since midnight UTC `days` before `as_of`, newest first."""
    cutoff = datetime.combine(as_of - timedelta(days), time.min, timezone.utc)
    return (
        entries.filter(F.col("schema_name").isin(*SENSITIVE_LAYERS))
        .filter(F.col("event_timestamp") >= F.lit(cutoff))
        .drop("catalog_name", "query_hash", "session_id")
        .orderBy(F.desc("event_timestamp"), "user_name", "table_name")
    )


def get_patient_data_users(entries: DataFrame) -> DataFrame:
    """Return the access count and last access time for patient-level tables, by user and action."""
    group_keys = ["user_name", "action"]
    accesses = entries.filter(F.col("table_name").isin(*PATIENT_LEVEL_TABLES))
    aggregations = alias_columns(
        access_count=F.count("*"), last_access=F.max("event_timestamp")
    )
    return accesses.groupBy(group_keys).agg(*aggregations).orderBy(group_keys)
