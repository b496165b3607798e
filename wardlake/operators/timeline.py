"""Skew-resistant window functions that avoid processing a key's full history in one task.

A window partitioned by patient sorts all of that patient's rows in one task, and the placeholder
record for unidentified patients can be a hot key. Each history is therefore split into consecutive
slices. Windows are evaluated within each slice, then a second window over only the last row of
each slice propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE = "_slice"


def add_balanced_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced slices, even when many share the same timestamp.

    The input partition ID acts as a tiebreaker, so exact duplicates are distributed too.
    """
    return (
        df.withColumn(SLICE, F.spark_partition_id())
        .repartitionByRange(key, *order, SLICE)
        .withColumn(SLICE, F.spark_partition_id())
    )


def slice_boundary_window(key: str, is_boundary: Column) -> WindowSpec:
    """Return a window that partitions boundary rows by key and all other rows by key and slice."""
    return Window.partitionBy(key, F.when(~is_boundary, F.col(SLICE)))


def add_timeline_columns(
    sliced_df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    following: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add window columns over each key's rows, sorted ascending by `order` with nulls first.

    `sliced_df` must have a non-null `SLICE` column that is non-decreasing in that order.

    following: expressions to read from the next row (lead).
    totals:    expressions to sum up to and including the current row; must not be null.
    latest:    expressions to forward-fill with the last non-null value, including the current row.
    keep:      filter on the output; other rows are dropped once they have fed the windows.
    """
    following = following or {}
    totals = totals or {}
    latest = latest or {}
    slice_window = Window.partitionBy(key, SLICE)
    ordered_window = slice_window.orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_slice_end = F.col("_closes")
    boundary_window = slice_boundary_window(key, is_slice_end).orderBy(SLICE)
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)

    local_columns = {"_closes": F.lead(SLICE).over(ordered_window).isNull()}
    boundary_columns, final_columns = {}, {}
    for name, value in following.items():
        local_columns[name] = F.lead(value).over(ordered_window)
        local_columns[f"_first_{name}"] = F.first(value).over(running_window)
        next_slice_first = F.lead(f"_first_{name}").over(boundary_window)
        boundary_columns[name] = F.when(is_slice_end, next_slice_first).otherwise(
            F.col(name)
        )
    for name, value in totals.items():
        local_columns[name] = F.sum(value).over(running_window)
        boundary_columns[f"_before_{name}"] = F.when(
            is_slice_end, F.sum(name).over(preceding_window)
        )
        preceding_total = F.max(f"_before_{name}").over(slice_window)
        final_columns[name] = F.col(name) + F.coalesce(preceding_total, F.lit(0))
    for name, value in latest.items():
        local_columns[name] = F.last(value, ignorenulls=True).over(running_window)
        boundary_columns[f"_before_{name}"] = F.when(
            is_slice_end, F.last(name, ignorenulls=True).over(preceding_window)
        )
        final_columns[name] = F.coalesce(
            name, F.max(f"_before_{name}").over(slice_window)
        )

    if keep is None:
        result_df = (
            sliced_df.withColumns(local_columns)
            .withColumns(boundary_columns)
            .withColumns(final_columns)
        )
    else:
        result_df = (
            sliced_df.withColumns(
                {**local_columns, "_keeps_any": F.max(keep).over(running_window)}
            )
            .filter(keep | is_slice_end)
            .withColumns(boundary_columns)
            .filter("_keeps_any")
            .withColumns(final_columns)
            .filter(keep)
        )
    return result_df.select(
        *sliced_df.drop(SLICE).columns, *following, *totals, *latest
    )
