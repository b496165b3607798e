"""Queries that run a streaming job to completion on an extract table and return its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.model.features import FeatureEncoding
from wardlake.silver.load import LOAD_TIMESTAMP_COLUMN
from wardlake.silver.parse import LINEAGE_COLUMNS
from wardlake.sources.extract import Extract
from wardlake.sources.store import Store
from wardlake.streaming import alerts, jobs
from wardlake.streaming.runner import StreamRunner

Job = Callable[[StreamRunner, DataFrame], StreamingQuery]


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table_name: str, job: Job
) -> Store:
    store = Store.scratch(spark)
    job(
        StreamRunner(store), Extract(spark, data_dir).stream(table_name)
    ).awaitTermination()
    return store


def stream_ingest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bundle files as a stream and return the bronze rows."""
    bronze_df = _run_stream_to_completion(
        spark, data_dir, "bundle_files", jobs.ingest_bundles
    ).bronze()
    return bronze_df.select("resource_type", *bronze_df.drop("resource_type").columns)


def stream_silver_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, deduplicated observations.

    Lineage columns are dropped because they depend on which duplicate arrives first.
    """
    store = _run_stream_to_completion(
        spark, data_dir, "bronze_resources", jobs.silver_observations
    )
    return store.silver("observation").drop(*LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN)


def stream_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest version and the number of versions received."""
    store = _run_stream_to_completion(
        spark, data_dir, "bronze_resources", jobs.current_patients
    )
    return store.table("live", "patient").read()


def stream_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and distinct encounter counts by month and class."""
    store = _run_stream_to_completion(
        spark, data_dir, "silver_encounter", jobs.encounter_volume
    )
    return store.table("live", "encounter_volume").read()


def stream_latest_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest key lab values and risk flags."""
    store = _run_stream_to_completion(
        spark, data_dir, "silver_observation", jobs.latest_labs
    )
    return store.table("live", "latest_labs").read()


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission alerts that remain after all updates and retractions."""
    store = _run_stream_to_completion(
        spark, data_dir, "silver_encounter", alerts.readmission_alerts
    )
    return store.table("live", alerts.ALERTS_TABLE).read()


def stream_sensitive_access_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly access and change counts per user for the bronze and silver layers."""
    store = _run_stream_to_completion(
        spark, data_dir, "access_events", jobs.sensitive_access
    )
    return store.table("live", "sensitive_access_hourly").read()


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worklist of patients the saved model predicts will be readmitted."""
    extract = Extract(spark, data_dir)
    encoding = FeatureEncoding.fit(extract.read("cohort_features"))
    job = partial(
        jobs.risk_worklist, trees=extract.read("model_trees"), encoding=encoding
    )
    return (
        _run_stream_to_completion(spark, data_dir, "cohort_features", job)
        .table("live", jobs.WORKLIST_TABLE)
        .read()
    )
