"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Limit input to one scan task per core, so a backlog is processed in bounded micro-batches.
BYTES_PER_CORE_AND_TRIGGER = 128 * 1024 * 1024

# By default Spark skips files a week older than the newest, but clinical records never expire.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream all existing and new files under `path`, processing each exactly once."""
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=BYTES_PER_CORE_AND_TRIGGER
        * spark.sparkContext.defaultParallelism,
        **options,
    )
