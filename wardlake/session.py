"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column costs more than query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect performance only, not results."""
    builder = SparkSession.builder.appName("wardlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def map_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Run `job` concurrently for each item, so straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and scheduler pool. An exception is raised only after
    all other jobs have finished, so no writes are still in progress when the caller retries.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(_inherit_thread_properties(spark, job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda job: job(), jobs)


def _inherit_thread_properties(spark: SparkSession, job: Callable) -> Callable:
    decorator = inheritable_thread_target(spark)
    # With pinned thread mode off there is nothing to inherit, and PySpark returns the session itself.
    return decorator(job) if callable(decorator) else job
