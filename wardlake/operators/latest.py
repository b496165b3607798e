"""Deduplicate to the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by `order`, plus any named aggregates of its group.

    Ties go to the greatest row, compared column by column with nulls lowest, so the result does not
    depend on input order. Partial aggregation means each task shuffles only one row per key,
    however many versions the key has. Also supports streaming DataFrames.
    """
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_columns)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in key else f"_winner.{name}" for name in rows.columns]
    return latest_df.select(*columns, *aggregates)
