"""Run the quality gates on an extract, returning one row per executed check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.gold.publish import GoldPublisher
from wardlake.quality.checks import run_gate
from wardlake.quality.gate import SKIP
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.store import Store


def _get_check_results(store: Store, extract: Extract, layer: str) -> DataFrame:
    run_gate(store, extract, layer, EXTRACT_CLOCK)
    return (
        store.table("quality", layer)
        .read()
        .filter(F.col("status") != SKIP)
        .drop("remark")
    )


def check_bronze_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check table existence, row counts, required columns, JSON validity and missing or duplicate ids."""
    return _get_check_results(
        Store.scratch(spark), Extract(spark, data_dir), "bronze"
    ).select(
        "check_name",
        F.col("table_name").alias("resource_type"),
        F.col("observed").cast("bigint"),
        "status",
    )


def check_silver_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, date and code completeness, PII column presence and age range."""
    return _get_check_results(Store.scratch(spark), Extract(spark, data_dir), "silver")


def check_gold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both patient tables, then check keys, readmission rate, negative values, PII and nulls."""
    store = Store.scratch(spark)
    extract = Extract(spark, data_dir)
    publisher = GoldPublisher(store, extract, EXTRACT_CLOCK)
    publisher.patient_summary()
    publisher.patient_features()
    return _get_check_results(store, extract, "gold")
