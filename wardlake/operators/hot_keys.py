"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
BUSIEST_KEYS = 10_000

# About 100 MB as a broadcast hash table of UUID strings.
MAX_BROADCAST_KEYS = 1_000_000


def with_group_value(
    rows: DataFrame,
    key: str,
    salt_column: str,
    name: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the group aggregate `agg_fn(value)` to each row, like an unordered window function.

    Groups are salted by `salt_column`, which should vary within a group. Aggregation runs in two
    stages, so `agg_fn` must be safe to reapply, like `min`, `max` or `sum`. Keys must not be null.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_column), F.lit(SALT_BUCKETS))
    )
    partial_agg_df = salted_df.groupBy(key, "_salt").agg(agg_fn(value).alias(name))
    group_agg_df = partial_agg_df.withColumn(
        name, agg_fn(F.col(name)).over(Window.partitionBy(key))
    )
    return salted_df.join(group_agg_df, [key, "_salt"]).drop("_salt")


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key_count: int,
    *,
    keep: bool,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join (if `keep`) or anti-join `rows` to `keys_df`, a single column of `key_count` rows.

    Small key sets are broadcast to avoid a shuffle. For larger sets, hot keys are still handled
    with broadcast joins and only the remaining rows are shuffled, so no shuffled key accounts
    for more than 1 / `BUSIEST_KEYS` of the table.
    """
    (key,) = keys_df.columns
    join_type = "left_semi" if keep else "left_anti"
    if key_count <= max_broadcast_keys:
        return rows.join(F.broadcast(keys_df), key, join_type).select(rows.columns)

    key_counts_df = rows.groupBy(key).count()
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("count"), key).limit(BUSIEST_KEYS).select(key)
    )
    matched_hot_keys_df = F.broadcast(
        keys_df.join(hot_keys_df, key, "left_semi").distinct()
    )
    hot_df = rows.join(hot_keys_df, key, "left_semi").join(
        matched_hot_keys_df, key, join_type
    )
    cold_df = rows.join(hot_keys_df, key, "left_anti").join(keys_df, key, join_type)
    return hot_df.unionByName(cold_df).select(rows.columns)
