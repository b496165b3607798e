"""Column expressions for missing values and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null or empty. Whitespace does not count as empty."""
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def nan_as_null(col_name: str) -> Column:
    return F.nanvl(F.col(col_name).cast("double"), F.lit(None))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage, or null for a zero denominator. Divides last to keep rounding ties exact."""
    return F.try_divide(numerator * 100, denominator)
