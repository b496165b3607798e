"""Gold jobs and reports run against an extract. Results exclude the build timestamp column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.gold import labs, population, readmission
from wardlake.gold.incremental import refresh_summary
from wardlake.gold.publish import BUILD_TIMESTAMP_COLUMN, SUMMARY_INPUTS, GoldPublisher
from wardlake.sources.extract import EXTRACT_CLOCK, Extract
from wardlake.sources.store import Store

LAST_MONTH = "2024-12"


def _make_publisher(spark: SparkSession, data_dir: str) -> GoldPublisher:
    return GoldPublisher(Store.scratch(spark), Extract(spark, data_dir), EXTRACT_CLOCK)


def gold_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics, diagnoses, utilization and the 30-day readmission flag per patient."""
    return (
        _make_publisher(spark, data_dir).patient_summary().drop(BUILD_TIMESTAMP_COLUMN)
    )


def gold_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission model's features for each patient."""
    return (
        _make_publisher(spark, data_dir).patient_features().drop(BUILD_TIMESTAMP_COLUMN)
    )


def gold_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient counts per diagnosis, in descending order."""
    return _make_publisher(spark, data_dir).condition_prevalence()


def gold_encounter_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter counts by month and encounter class."""
    return _make_publisher(spark, data_dir).encounter_volume_monthly()


def gold_readmission_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates per active diagnosis, in descending order."""
    return _make_publisher(spark, data_dir).readmission_by_condition()


def refresh_patient_summary_incremental(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the summary without the last month's load, then apply that load incrementally.

    Returns the stored summary with a `refreshed` flag marking the updated patients.
    """
    store = Store.scratch(spark)
    extract = Extract(spark, data_dir)
    silver_tables = {name: extract.silver(name) for name in SUMMARY_INPUTS}
    baseline_tables = {
        name: silver_tables[name].filter(F.col("ingestion_timestamp") < LAST_MONTH)
        for name in ("condition", "encounter")
    }
    refresh_summary(store, silver_tables | baseline_tables, EXTRACT_CLOCK)
    refreshed = refresh_summary(store, silver_tables, EXTRACT_CLOCK).withColumn(
        "refreshed", F.lit(True)
    )
    summary = store.gold("patient_summary").drop(BUILD_TIMESTAMP_COLUMN)
    return summary.join(refreshed, "patient_id", "left").fillna({"refreshed": False})


def inpatient_readmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient records with the next admission and the gap used to flag readmission."""
    return readmission.compute_record_gaps(Extract(spark, data_dir).silver("encounter"))


def readmission_by_provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readmission rate and mean length of stay by discharging provider and year."""
    return readmission.compute_rates_by_provider_and_year(
        Extract(spark, data_dir).silver("encounter")
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of consecutive stays separated by at most 30 days."""
    return readmission.find_chains(Extract(spark, data_dir).silver("encounter"))


def readmission_by_condition_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates per active diagnosis, with patients and stays deduplicated."""
    read_silver = Extract(spark, data_dir).silver
    return population.compute_readmitted_share_by_condition(
        read_silver("condition"), read_silver("patient"), read_silver("encounter")
    )


def population_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient counts by ten-year age band and gender."""
    patients = Extract(spark, data_dir).silver("patient")
    return population.compute_age_distribution(patients, EXTRACT_CLOCK.today)


def top_conditions_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common diagnoses in each ten-year age band."""
    read_silver = Extract(spark, data_dir).silver
    return population.get_top_conditions(
        read_silver("condition"), read_silver("patient"), EXTRACT_CLOCK.today
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of active diagnoses that co-occur in at least ten patients."""
    read_silver = Extract(spark, data_dir).silver
    return population.compute_comorbidities(
        read_silver("condition"), read_silver("patient")
    )


def approx_condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate patient counts per diagnosis code."""
    read_silver = Extract(spark, data_dir).silver
    return population.estimate_prevalence(
        read_silver("condition"), read_silver("patient")
    )


def latest_observation_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest numeric result for each patient and LOINC code."""
    return labs.get_latest_per_code(Extract(spark, data_dir).silver("observation"))


def labs_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's key lab results as of discharge, to prevent data leakage."""
    read_silver = Extract(spark, data_dir).silver
    return labs.get_labs_at_discharge(
        read_silver("encounter"), read_silver("observation")
    )


def abnormal_lab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of results outside the reference range, by test and month."""
    return labs.compute_abnormal_rates(Extract(spark, data_dir).silver("observation"))


def approx_observed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate patient counts per test, by month and over the trailing 12 months."""
    return labs.estimate_tested_patients(Extract(spark, data_dir).silver("observation"))


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles for each numeric test."""
    return labs.estimate_quantiles(Extract(spark, data_dir).silver("observation"))
