"""Access control policy: data engineers own every layer, and analysts may read four gold tables.

Open-source Spark has no GRANT statement. The policy is enforced on reads and writes that go through
`GuardedStore`, and checked retroactively against the audit log. Direct access to the
underlying files must be restricted with file system permissions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions.fhir import INGESTED_TYPES
from wardlake.governance.audit import READ, WRITE, AuditLog, access_event
from wardlake.operators.projection import alias_columns, union_with_label
from wardlake.session import map_in_parallel
from wardlake.sources.extract import Source
from wardlake.sources.literal import create_literal_df
from wardlake.sources.store import Store

OWNERS, ANALYSTS = "data_engineers", "analysts"
LAYERS = ("bronze", "silver", "gold")
ANALYST_TABLES = (
    "patient_summary",
    "patient_features",
    "patient_risk_factors",
    "condition_prevalence",
)

# Gold columns that could help re-identify a patient and that analysts do not need.
HIDDEN_FROM_ANALYSTS = ("birth_date", "race", "ethnicity")

_REQUEST_COLUMNS = ("user_name", "action", "schema_name", "table_name")
_RESOURCE_TYPES = {
    resource_type.lower(): resource_type for resource_type in INGESTED_TYPES
}
_OUTCOMES_SCHEMA = """
    groups string, schema_name string, table_name string, allowed boolean, row_count bigint,
    columns string"""

# A (layer, table) pair.
TableName = tuple[str, str]


def get_reader_groups(layer: str, table: str) -> list[str]:
    """Return the non-owner groups with read access to the table."""
    return [ANALYSTS] if layer == "gold" and table in ANALYST_TABLES else []


def list_grants(spark: SparkSession) -> DataFrame:
    """Return one row per grant, for auditing. A null table name means all tables in the layer."""
    grants = [(OWNERS, "OWN", layer, None) for layer in LAYERS]
    grants += [(ANALYSTS, READ, "gold", table) for table in ANALYST_TABLES]
    return _make_string_df(
        spark, ("group_name", "privilege", "schema_name", "table_name"), grants
    )


def _make_string_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in columns)
    return create_literal_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def authorize_requests(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Add `granted_to`: the group that authorizes each request, or null if it is denied.

    Memberships are aggregated per user first so that the join cannot duplicate requests.
    """
    user_groups = (
        members.filter(F.col("group_name").isin(OWNERS, ANALYSTS))
        .groupBy("user_name")
        .agg(F.collect_set("group_name").alias("groups"))
    )
    is_allowed_for_analysts = (
        (F.col("action") == READ)
        & (F.col("schema_name") == "gold")
        & F.col("table_name").isin(*ANALYST_TABLES)
    )
    granted_to = F.when(F.array_contains("groups", OWNERS), OWNERS).when(
        F.array_contains("groups", ANALYSTS) & is_allowed_for_analysts, ANALYSTS
    )
    return requests.join(user_groups, "user_name", "left").select(
        *requests.columns, granted_to.alias("granted_to")
    )


def get_access_decisions(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Return each distinct logged request to the three layers and whether the policy allows it."""
    requests = (
        entries.filter(F.col("schema_name").isin(*LAYERS))
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            *alias_columns(
                request_count=F.count("*"),
                first_access=F.min("event_timestamp"),
                last_access=F.max("event_timestamp"),
            )
        )
    )
    return authorize_requests(requests, members).withColumn(
        "allowed", F.col("granted_to").isNotNull()
    )


def find_violations(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Return the logged accesses that are not covered by any grant."""
    return (
        get_access_decisions(entries, members)
        .filter(~F.col("allowed"))
        .drop("allowed", "granted_to")
        .withColumnRenamed("request_count", "violation_count")
    )


class GuardedStore:
    """Store wrapper that enforces one user's grants and logs every attempt, allowed or denied.

    Tables are identified by catalog name. Bronze and silver are read from `source`, if provided.
    """

    def __init__(
        self, store: Store, members: DataFrame, user: str, source: Source | None = None
    ):
        self._store = store
        self._source = source or store
        self._members = members.filter(F.col("user_name") == user)
        self._user = user
        self._audit = AuditLog(store)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table, omitting columns hidden from the user. Raise `PermissionError` if denied."""
        return self._open(layer, table, self._require(READ, layer, table))

    def read_permitted(
        self, table_names: Sequence[TableName]
    ) -> dict[TableName, DataFrame]:
        """Request several tables in one batch and return those the user may read."""
        granted = self._authorise(READ, table_names)
        return {
            name: self._open(*name, granted[name])
            for name in table_names
            if granted[name]
        }

    def overwrite(self, layer: str, table: str, df: DataFrame) -> None:
        """Overwrite a silver or gold table. Only ingestion writes to bronze."""
        self._require(WRITE, layer, table)
        if layer == "bronze":
            raise ValueError("bronze tables are only ever appended to")
        self._store.table(layer, table).overwrite(df)

    def unguarded(self) -> Store:
        """Return the underlying store for running jobs. Requires write access to every layer."""
        if not all(self._authorise(WRITE, [(layer, "*") for layer in LAYERS]).values()):
            raise PermissionError(f"{self._user} may not run jobs; only {OWNERS} may")
        return self._store

    def _open(self, layer: str, table: str, group: str) -> DataFrame:
        if layer == "bronze":
            if table.lower() not in _RESOURCE_TYPES:
                raise ValueError(f"there is no table bronze.{table}")
            return self._source.bronze(_RESOURCE_TYPES[table.lower()])
        if layer == "silver":
            return self._source.silver(table, as_stored=True)
        df = self._store.table(layer, table).read()
        return df if group == OWNERS else df.drop(*HIDDEN_FROM_ANALYSTS)

    def _require(self, action: str, layer: str, table: str) -> str:
        if not (group := self._authorise(action, [(layer, table)])[layer, table]):
            raise PermissionError(
                f"{self._user} may not {action.lower()} {layer}.{table}"
            )
        return group

    def _authorise(
        self, action: str, table_names: Sequence[TableName]
    ) -> dict[TableName, str | None]:
        requests = [(self._user, action, *name) for name in table_names]
        decisions = authorize_requests(
            _make_string_df(self._store.spark, _REQUEST_COLUMNS, requests),
            self._members,
        ).collect()
        granted = {
            (row.schema_name, row.table_name): row.granted_to for row in decisions
        }
        make_event = partial(access_event, Clock.current(), self._user, action)
        self._audit.record(
            make_event(
                layer,
                table.lower(),
                notes=f"granted to {group}" if group else "refused",
            )
            for (layer, table), group in granted.items()
        )
        return granted


def compute_effective_access(
    store: Store,
    members: DataFrame,
    table_names: Sequence[TableName],
    source: Source | None = None,
) -> DataFrame:
    """Return each user's effective access to each table: `allowed`, `row_count` and `columns`.

    Users in the same policy groups have identical access, so one representative per group set
    requests all tables through an `GuardedStore`, and the result applies to the rest.
    These attempts are recorded in the audit log.
    """
    policy_group = F.when(
        F.col("group_name").isin(OWNERS, ANALYSTS), F.col("group_name")
    )
    groups = F.array_join(F.sort_array(F.collect_set(policy_group)), ",")
    users = members.groupBy("user_name").agg(groups.alias("groups"))
    stores_by_group_set = {
        group_set: GuardedStore(store, members, user, source)
        for group_set, user in users.groupBy("groups").agg(F.min("user_name")).collect()
    }

    def check_access(group_set: str) -> list[dict]:
        permitted = stores_by_group_set[group_set].read_permitted(table_names)
        count_dfs = {
            ".".join(name): df.agg(F.count("*")) for name, df in permitted.items()
        }
        row_counts = (
            dict(union_with_label(count_dfs, "name").collect()) if permitted else {}
        )
        return [
            {
                "groups": group_set,
                "schema_name": name[0],
                "table_name": name[1],
                "allowed": name in permitted,
                "row_count": row_counts.get(".".join(name), 0),
                "columns": (
                    ",".join(permitted[name].columns) if name in permitted else ""
                ),
            }
            for name in table_names
        ]

    outcomes = chain.from_iterable(
        map_in_parallel(store.spark, check_access, stores_by_group_set)
    )
    group_set_access = create_literal_df(store.spark, outcomes, _OUTCOMES_SCHEMA)
    return users.join(F.broadcast(group_set_access), "groups").select(
        "user_name", *group_set_access.columns
    )
