"""Projection helpers for wide tables and expensive expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters depend on it.

    Catalyst pushes predicates through projections by inlining their expressions, which would
    reparse each document for every condition. Using a generator blocks this pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for computing fractions of the total."""
    return df.agg(F.count("*")).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union like `union_all`, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
