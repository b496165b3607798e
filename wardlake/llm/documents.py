"""Shared conventions and helpers for document tables.

Operators only read `doc_id` and `text`, so other columns may have any name. Null text is treated
as empty. Ids may be null or duplicated, so results are joined back on both id and text hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.hot_keys import MAX_BROADCAST_KEYS, filter_by_keys
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_DOCUMENTS_PER_FILE = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def doc_key() -> Column:
    """Build the non-null join key `doc`, which sorts by id and disambiguates ids by text hash."""
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(DOC_KEY_TYPE).alias("doc")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC32 modulo `num_folds` equals `fold`; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def broadcast_if_small(df: DataFrame, num_entries: int) -> DataFrame:
    """Broadcast `df` to avoid a shuffle if its `num_entries` fixed-width values fit the limit."""
    return F.broadcast(df) if num_entries <= MAX_BROADCAST_KEYS else df


def store_compactly(rows: DataFrame, documents: int) -> DataFrame:
    """Materialize narrow rows, coalescing by document count but not below default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(
        rows.coalesce(max(parallelism, documents // _DOCUMENTS_PER_FILE))
    )


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Drop the rows of `docs` rejected by `keep_flags` (doc, kept), preserving all columns.

    Rows without a flag are kept. Rows with the same id and text that are flagged as both kept and
    rejected are duplicates, and exactly one of them is kept.
    """
    flags_by_doc = keep_flags.groupBy("doc").agg(
        *alias_columns(some=F.max("kept"), every=F.min("kept"))
    )
    rejected_keys = materialize(flags_by_doc.filter(~F.col("every")))
    num_rejected, num_duplicated = rejected_keys.agg(
        F.count("*"), F.count_if("some")
    ).first()

    keyed_docs = docs.select(doc_key(), F.struct("*").alias("row"))
    retained_docs = filter_by_keys(
        keyed_docs, rejected_keys.select("doc"), num_rejected, keep=False
    )
    if num_duplicated:
        duplicates = filter_by_keys(
            keyed_docs,
            rejected_keys.filter("some").select("doc"),
            num_duplicated,
            keep=True,
        )
        retained_docs = retained_docs.union(
            duplicates.groupBy("doc").agg(F.min_by("row", F.to_json("row")))
        )
    return retained_docs.select("row.*")
