"""Infer lineage from each session's reads and writes to find tables that may contain copied PII."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.governance.audit import READ, UNKNOWN_SESSION, WRITE
from wardlake.governance.masking import PERSONAL_COLUMNS
from wardlake.operators.hot_keys import MAX_BROADCAST_KEYS, with_group_value
from wardlake.operators.projection import alias_columns
from wardlake.operators.tally import MetricsCollector
from wardlake.sources.literal import create_literal_df
from wardlake.sources.scratch import get_checkpoint_folder, materialize
from wardlake.sources.table import Table

PERSONAL_TABLES = tuple(f"silver.{entity}" for entity in PERSONAL_COLUMNS)

# Sessions with more writes than this are salted into buckets of roughly this size.
WRITES_PER_PIECE = 100_000

_DOWNSTREAM_SCHEMA = "full_name string, hops int, nearest_source string"


def find_downstream_tables(
    entries: DataFrame, sources: Sequence[str] = PERSONAL_TABLES
) -> DataFrame:
    """Return every table reachable from `sources`, with its minimum `hops` and `nearest_source`.

    Table B is downstream of table A if a session read A no later than it wrote B. The breadth-first
    search steps from tables to sessions to tables, which avoids a cross join of each session's
    reads and writes. Ties for the nearest source go to the first by name.
    Each iteration writes only the newly visited tables.
    """
    spark = entries.sparkSession
    seed_rows = (
        {"full_name": name, "hops": 0, "nearest_source": name} for name in sources
    )
    with get_checkpoint_folder(spark).workspace() as workspace:
        accesses = Table(workspace / "uses").overwrite(
            _split_sessions(_get_table_accesses(entries))
        )
        visited = Table(workspace / "reached")
        frontier = visited.append(
            create_literal_df(spark, seed_rows, _DOWNSTREAM_SCHEMA)
        )
        frontier_count = visited_count = len(sources)
        for hop in count(1):
            downstream = _expand_frontier(
                _with_partition_size(frontier, frontier_count),
                accesses,
                _with_partition_size(visited.read(_DOWNSTREAM_SCHEMA), visited_count),
            )
            metrics = MetricsCollector()
            next_frontier = downstream.select(
                "full_name", F.lit(hop).alias("hops"), "nearest_source"
            )
            frontier = visited.append(metrics.watch(next_frontier, found=F.count("*")))
            if not (frontier_count := metrics.result()["found"]):
                return materialize(visited.read(_DOWNSTREAM_SCHEMA))
            visited_count += frontier_count


def _with_partition_size(tables: DataFrame, size: int) -> DataFrame:
    """Broadcast `tables` if small enough, since many sessions using one table skews the join.

    Above `MAX_BROADCAST_KEYS`, adaptive query execution splits the skewed partitions instead.
    """
    return F.broadcast(tables) if size <= MAX_BROADCAST_KEYS else tables


def _expand_frontier(
    frontier: DataFrame, accesses: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return the unvisited tables directly downstream of the frontier."""
    exposed_sessions = (
        accesses.dropna(subset="first_read")
        .join(frontier, "full_name")
        .groupBy("session_id", "pieces", "nearest_source")
        .agg(F.min("first_read").alias("exposed_since"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    )
    return (
        accesses.dropna(subset="last_write")
        .join(visited, "full_name", "left_anti")
        .join(exposed_sessions, ["session_id", "piece"])
        .filter(F.col("last_write") >= F.col("exposed_since"))
        .groupBy("full_name")
        .agg(F.min("nearest_source").alias("nearest_source"))
    )


def _split_sessions(accesses: DataFrame) -> DataFrame:
    """Drop read-only sessions, then add a salt (`piece`) and a per-session bucket count (`pieces`)."""
    is_write = F.isnotnull("last_write").cast("int")
    return (
        with_group_value(accesses, "session_id", "full_name", "writes", F.sum, is_write)
        .filter(F.col("writes") > 0)
        .withColumn("pieces", F.ceil(F.col("writes") / WRITES_PER_PIECE))
        .withColumn("piece", F.pmod(F.xxhash64("full_name"), F.col("pieces")))
    )


def _get_table_accesses(entries: DataFrame) -> DataFrame:
    """Return the first read and last write timestamps for each known session and table."""

    def get_action_timestamp(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("event_timestamp"))

    return (
        entries.withColumn(
            "full_name", F.concat("schema_name", F.lit("."), "table_name")
        )
        .filter(
            F.col("full_name").isNotNull() & (F.col("session_id") != UNKNOWN_SESSION)
        )
        .filter(F.col("action").isin(READ, WRITE))
        .groupBy("session_id", "full_name")
        .agg(
            *alias_columns(
                first_read=F.min(get_action_timestamp(READ)),
                last_write=F.max(get_action_timestamp(WRITE)),
            )
        )
    )
