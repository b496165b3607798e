"""Run streaming queries that write to the store with exactly-once semantics.

Spark checkpoints each query's offsets and state in the store, and replays at most the last
micro-batch on restart. All sinks are idempotent, so a replay produces the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import is_local
from wardlake.sources.store import Store
from wardlake.sources.table import Table

# Clinical records can arrive months late, so state has no TTL and must not be limited by heap size.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The state partition count is fixed on first start, so leave headroom for the cluster to scale out.
_MIN_CLUSTER_PARTITIONS = 200

# Takes a micro-batch and a load ID that is unique to the batch and stable across replays.
Sink = Callable[[DataFrame, str], object]


class StreamRunner:
    """Runs streaming queries every `interval` (e.g. "1 minute"), or with `availableNow` if unset."""

    def __init__(self, store: Store, interval: str | None = None):
        self.store = store
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def start(
        self, name: str, df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query `name`, resuming from its checkpoint if one exists."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            sink(batch_df, f"stream-{query_id}-{batch_id:09d}")

        writer = (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (self.store.root / "streams" / name).path)
            .trigger(**self._trigger)
            .foreachBatch(write_batch)
        )
        with _apply_default_settings(df.sparkSession, _state_settings(df.sparkSession)):
            return writer.start()

    def keep_current(self, name: str, aggregated_df: DataFrame) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation into `live.<name>`."""
        table = self.store.table("live", name)
        return self.start(
            name, aggregated_df, lambda batch_df, _: upsert(table, batch_df), "update"
        )


def upsert(table: Table, batch_df: DataFrame) -> DataFrame:
    """Upsert a micro-batch, compacting the table first if needed to keep reads fast."""
    table.compact_if_due()
    return table.upsert(batch_df)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    return {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
