"""Run the end-to-end refresh pipelines against an extract and an empty store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.gold.publish import BUILD_TIMESTAMP_COLUMN
from wardlake.model.features import LABEL
from wardlake.plans.reconcile import load_and_reconcile
from wardlake.plans.refresh import TableRefresh, refresh_model
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.store import Store


def run_bundles_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landed bundles through bronze, silver and gold, and return the stored feature table."""
    store = Store.scratch(spark)
    TableRefresh(store, EXTRACT_CLOCK).run(Extract(spark, data_dir).bundle_files())
    return store.gold("patient_features").drop(BUILD_TIMESTAMP_COLUMN)


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed bundles into silver and return a reconciliation of each file's entries."""
    files = Extract(spark, data_dir).bundle_files()
    return load_and_reconcile(Store.scratch(spark), files, EXTRACT_CLOCK)


def run_silver_to_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on silver and return each patient's label, holdout flag, score and top risk factors."""
    store = Store.scratch(spark)
    refresh_model(store, Extract(spark, data_dir), EXTRACT_CLOCK)
    holdout_df = store.gold("readmission_scores").select(
        "patient_id", F.lit(True).alias("held_out")
    )
    return (
        store.gold("patient_features")
        .select("patient_id", F.col(LABEL).cast("int").alias("actual_readmitted"))
        .join(holdout_df, "patient_id", "left")
        .fillna({"held_out": False})
        .join(store.gold("patient_risk_factors"), "patient_id")
    )
