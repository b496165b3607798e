"""Exact quantiles without sorting or collecting a group's values.

Spark's exact `percentile` merges all distinct values of a group in one task. Here each pass
builds a histogram of bounded size and narrows the search to the bucket containing the target
rank, until that bucket has a single value left. Measurements with a few significant digits take
one pass; each additional pass resolves another 16 bits.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardlake.operators.projection import alias_columns
from wardlake.sources.literal import create_literal_df

_BUCKETS_PER_DOUBLING = 1024
_BUCKETS_PER_RANGE = 65_536

# Exceeds the magnitude of any double's exponent, so positive and negative buckets never overlap.
_EXPONENT_OFFSET = 1100


def quantile_neighbours(
    values_df: DataFrame, probabilities: Sequence[float]
) -> dict[Hashable, list[tuple[float, float]]]:
    """Return the values at the floor and ceiling of rank q * (n - 1), per group and probability q.

    `values_df` has a low-cardinality `group` column and a double `value` column without nulls
    or NaNs. The two values are equal when the rank is an integer.
    """
    ranks = [
        round_fn(
            (F.col("total") - 1) * F.lit(str(probability)).cast("decimal(10,9)")
        ).cast("bigint")
        for probability in probabilities
        for round_fn in (F.floor, F.ceil)
    ]
    buckets_df = _histogram(
        values_df, ["group"], _signed_log_scale(F.col("value"))
    ).select("*", F.posexplode(F.array(*ranks)).alias("slot", "rank"))
    resolved: dict[Hashable, dict[int, float]] = {}
    while True:
        target_buckets_df = buckets_df.withColumn(
            "rank", F.col("rank") - F.col("below")
        ).filter(F.col("rank").between(0, F.col("size") - 1))
        unresolved = []
        for bucket in target_buckets_df.collect():
            value = _value_if_known(bucket)
            if value is None:
                unresolved.append(bucket.asDict())
            else:
                resolved.setdefault(bucket["group"], {})[bucket["slot"]] = value
        if not unresolved:
            break
        ranges_df = create_literal_df(
            values_df.sparkSession, unresolved, target_buckets_df.schema
        )
        buckets_df = _refine_histograms(
            values_df, ranges_df.select("group", "slot", "rank", "low", "high")
        )
    return {
        group: [
            (slots[2 * index], slots[2 * index + 1])
            for index in range(len(probabilities))
        ]
        for group, slots in resolved.items()
    }


def _signed_log_scale(value: Column) -> Column:
    position = F.rint((F.log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * position)


def _refine_histograms(values_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Build finer histograms over the search ranges (at most two per group and probability)."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    in_range_df = values_df.join(F.broadcast(ranges_df), "group").filter(
        value.between(low, high)
    )
    bucket = F.floor((value - low) / (high - low) * _BUCKETS_PER_RANGE)
    return _histogram(in_range_df, ["group", "slot", "rank"], bucket)


def _histogram(values_df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values_df.groupBy(*keys, bucket.alias("bucket"))
        .agg(*alias_columns(size=F.count("*"), low=F.min("value"), high=F.max("value")))
        .withColumns(
            {
                "below": F.sum("size").over(running_window) - F.col("size"),
                "total": F.sum("size").over(full_window),
            }
        )
    )


def _value_if_known(bucket: Row) -> float | None:
    if bucket["rank"] == 0 or bucket["low"] == bucket["high"]:
        return bucket["low"]
    return bucket["high"] if bucket["rank"] == bucket["size"] - 1 else None
