"""Count item co-occurrences without exploding each basket into pairs.

Each task multiplies its sparse basket-by-item matrix by its transpose and emits only the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.hot_keys import filter_by_keys
from wardlake.sources.scratch import materialize

_PAIR_COUNTS_SCHEMA = "item_a string, item_b string, together bigint"
_ROWS_PER_BATCH = 100_000
_LEADING_ITEMS = 64


def find_frequent_pairs(baskets_df: DataFrame, min_support: int) -> DataFrame:
    """Return exactly the pairs `item_a` < `item_b` that co-occur in at least `min_support` baskets.

    `baskets_df` has a unique `basket` ID and an array of distinct, non-null `items`. `together` is
    the pair's basket count; `support_a` and `support_b` are the basket counts of each item.

    Infrequent items are pruned before pairing. The `min_support - 1` largest baskets cannot make a
    pair frequent on their own, so they are only checked for candidate pairs from other baskets.
    This keeps the cost of a catch-all basket linear in its size. Other large baskets are split
    across tasks by the first item of the pair.
    """
    items_df = materialize(
        baskets_df.select("basket", F.explode("items").alias("item"))
    )
    support_df = items_df.groupBy("item").agg(F.count("*").alias("support"))
    frequent_df = materialize(support_df.filter(F.col("support") >= min_support))
    pruned_df = materialize(
        filter_by_keys(
            items_df, frequent_df.select("item"), frequent_df.count(), keep=True
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )

    largest_baskets_df = pruned_df.orderBy(F.size("items").desc(), "basket").limit(
        min_support - 1
    )
    largest_basket_items_df = largest_baskets_df.select(
        "basket", F.explode("items").alias("item")
    )
    inverted_index_df = largest_basket_items_df.groupBy("item").agg(
        F.collect_list("basket").alias("wide")
    )
    item_lookup_df = materialize(frequent_df.join(inverted_index_df, "item", "left"))
    item_lookup_df = item_lookup_df.withColumn("wide", F.coalesce("wide", F.array()))

    chunk_starts = F.sequence(F.lit(1), F.size("items") - 1, F.lit(_LEADING_ITEMS))
    candidate_pairs_df = (
        pruned_df.join(
            F.broadcast(largest_baskets_df.select("basket")), "basket", "left_anti"
        )
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("items", F.slice("items", F.col("start"), F.size("items")))
        .repartition("basket", "start")
        .select("items")
        .mapInArrow(_count_cooccurrences, _PAIR_COUNTS_SCHEMA)
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
    return (
        candidate_pairs_df.join(
            item_lookup_df.toDF("item_a", "support_a", "wide_a"), "item_a"
        )
        .join(item_lookup_df.toDF("item_b", "support_b", "wide_b"), "item_b")
        .withColumn(
            "together",
            F.col("together") + F.size(F.array_intersect("wide_a", "wide_b")),
        )
        .filter(F.col("together") >= min_support)
        .select("item_a", "item_b", "together", "support_a", "support_b")
    )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pairs per batch of sorted lists, pairing the first `_LEADING_ITEMS` with later items."""
    for batch in batches:
        flat_items = batch.column(0).flatten()
        vocabulary = pc.unique(flat_items).sort()
        item_ids = pc.index_in(flat_items, vocabulary).to_numpy()
        sizes = batch.column(0).value_lengths().to_numpy()
        basket_end = np.repeat(np.cumsum(sizes), sizes)
        position = np.arange(len(item_ids)) - basket_end + np.repeat(sizes, sizes)
        leading_offsets = np.flatnonzero(position < _LEADING_ITEMS)
        sorted_offsets = leading_offsets[
            np.argsort(item_ids[leading_offsets], kind="stable")
        ]
        offsets_by_item = np.split(
            sorted_offsets, np.cumsum(np.bincount(item_ids[leading_offsets]))[:-1]
        )

        buffer, buffered_rows = [], 0
        for item_id, offsets in enumerate(offsets_by_item):
            tail_sizes = basket_end[offsets] - offsets - 1
            tail_offsets = np.repeat(
                basket_end[offsets] - tail_sizes.cumsum(), tail_sizes
            ) + np.arange(tail_sizes.sum())
            paired_ids, pair_counts = np.unique(
                item_ids[tail_offsets], return_counts=True
            )
            buffer.append((np.full(len(paired_ids), item_id), paired_ids, pair_counts))
            buffered_rows += len(paired_ids)
            if buffered_rows >= _ROWS_PER_BATCH or item_id == len(offsets_by_item) - 1:
                ids_a, ids_b, counts = map(np.concatenate, zip(*buffer))
                yield pa.record_batch(
                    {
                        "item_a": vocabulary.take(ids_a),
                        "item_b": vocabulary.take(ids_b),
                        "together": counts,
                    }
                )
                buffer, buffered_rows = [], 0
