"""Ordinal encoding for string columns of any cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.timeline import add_timeline_columns, add_balanced_slices
from wardlake.sources.scratch import materialize

MAX_LISTED_VALUES = 1_000

# A value's code is its zero-based index in code point order. Low-cardinality columns use a sorted
# list; high-cardinality columns use a lookup DataFrame of `_value` and `_code`.
Codes = list[str] | DataFrame


def fit_codes(df: DataFrame, value: Column) -> Codes:
    """Fit ordinal codes to the distinct values of an expression, which must not be null."""
    distinct_df = df.select(value.alias("_value")).distinct()
    categories = [
        category
        for (category,) in distinct_df.orderBy("_value").take(MAX_LISTED_VALUES + 1)
    ]
    if len(categories) <= MAX_LISTED_VALUES:
        return categories
    sliced_df = add_balanced_slices(
        distinct_df.withColumn("_all", F.lit(True)), "_all", ["_value"]
    )
    indexed_df = add_timeline_columns(
        sliced_df, "_all", ["_value"], totals={"_place": F.lit(1)}
    )
    return materialize(
        indexed_df.select("_value", (F.col("_place") - 1).alias("_code"))
    )


def with_code(
    df: DataFrame, name: str, value: Column, codes: Codes, fallback: str
) -> DataFrame:
    """Add the encoded column. Unseen values get the code of `fallback`, or -1 if it has none."""
    if isinstance(codes, DataFrame):
        fallback_row = codes.filter(F.col("_value") == fallback).first()
        default_code = fallback_row["_code"] if fallback_row else -1
        source_df = df.join(codes, value == F.col("_value"), "left")
        code = F.col("_code")
    else:
        default_code = codes.index(fallback) if fallback in codes else -1
        position = F.array_position(F.lit(codes).cast("array<string>"), value)
        source_df, code = df, F.nullifzero(position) - 1
    return source_df.select(
        *df.columns, F.coalesce(code, F.lit(default_code)).cast("int").alias(name)
    )
