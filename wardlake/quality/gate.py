"""Define data quality checks, evaluate them in one pass per table, and persist the results."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.projection import alias_columns
from wardlake.sources.literal import create_literal_df
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

PASS = "PASS"
SKIP = "SKIP"
WARN = "WARN"
FAIL = "FAIL"
WHOLE_TABLE = "*"

_LOG_LEVELS = {
    PASS: logging.INFO,
    SKIP: logging.INFO,
    WARN: logging.WARNING,
    FAIL: logging.ERROR,
}


@dataclass(frozen=True)
class Check:
    """A data quality check: an aggregate expression and its inclusive range of passing values."""

    name: str
    column: str
    observed: Column
    passes: tuple[float, float] = (0, 0)
    otherwise: str = FAIL
    remark: Column | None = None


def at_least(minimum: float) -> tuple[float, float]:
    return minimum, math.inf


def build_check_results(table: Column, checks: Iterable[Check]) -> Column:
    """Build an array with one result struct per check, to be expanded with `inline`."""

    def build_result_struct(check: Check) -> Column:
        observed = check.observed.cast("double")
        remark = F.lit(None) if check.remark is None else check.remark
        return F.struct(
            *alias_columns(
                check_name=F.lit(check.name),
                table_name=table,
                column_name=F.lit(check.column),
                observed=observed,
                status=F.when(observed.between(*check.passes), PASS).otherwise(
                    check.otherwise
                ),
                remark=remark.cast("string"),
            )
        )

    return F.array(*map(build_result_struct, checks))


def run_checks(table: str, df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Evaluate all checks in a single aggregation and return one result row per check."""
    results = build_check_results(F.lit(table), checks)
    return df.agg(results.alias("results")).select(F.inline("results"))


def build_skipped_result(
    spark: SparkSession, table: str, name: str, column: str, reason: str
) -> DataFrame:
    """Build a SKIP result row for a check that could not be run."""
    check = Check(name, column, F.lit(None), otherwise=SKIP, remark=F.lit(reason))
    return spark.range(1, numPartitions=1).select(
        F.inline(build_check_results(F.lit(table), [check]))
    )


def record(store: Store, layer: str, results_df: DataFrame) -> int:
    """Log the results, write them to `quality.<layer>`, and return the number of failed checks."""
    results = [row.asDict() for row in results_df.collect()]
    for result in results:
        message = "{status} {check_name} {table_name}.{column_name}: {observed}".format(
            **result
        )
        remark = f" ({result['remark']})" if result["remark"] else ""
        log.log(_LOG_LEVELS[result["status"]], "%s gate: %s%s", layer, message, remark)
    store.table("quality", layer).overwrite(
        create_literal_df(store.spark, results, results_df.schema)
    )
    return sum(result["status"] == FAIL for result in results)
