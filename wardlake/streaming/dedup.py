"""Deduplication for streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the first row per key, regardless of how late duplicates arrive.

    Unlike the batch version, streaming `dropDuplicates` shuffles every row, so a hot key can
    overload one task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))
