"""Lab results and vital signs: latest values, values at discharge, and statistics per test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.clinical import KEY_LABS
from wardlake.functions.times import format_month, utc_month
from wardlake.functions.values import nan_as_null
from wardlake.gold.readmission import build_inpatient_stays, with_readmission_outcome
from wardlake.operators.latest import latest_per_key
from wardlake.operators.projection import alias_columns
from wardlake.operators.timeline import add_timeline_columns, add_balanced_slices

# Pick the latest measurement, breaking ties by latest ingestion time and then by highest value.
_RECENCY_COLUMNS = ("effective_datetime", "ingestion_timestamp", "value_quantity")

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use 16 KB per sketch.
_SKETCH_BITS = 14
TRAILING_MONTHS = 12


def _filter_key_labs(observations: DataFrame) -> DataFrame:
    is_key_lab = F.col("loinc_code").isin(*KEY_LABS.values())
    results_df = observations.filter(is_key_lab & F.col("value_quantity").isNotNull())
    return results_df.select("patient_id", "loinc_code", *_RECENCY_COLUMNS)


def get_latest_key_labs(observations: DataFrame) -> DataFrame:
    """Return one row per tested patient, with a column for the latest value of each key lab.

    A single aggregation selects and pivots the latest values, so this also works on a stream.
    """
    latest_values = {
        name: F.max(F.when(F.col("loinc_code") == code, F.struct(*_RECENCY_COLUMNS)))[
            "value_quantity"
        ]
        for name, code in KEY_LABS.items()
    }
    return (
        _filter_key_labs(observations)
        .groupBy("patient_id")
        .agg(*alias_columns(**latest_values))
    )


def get_latest_per_code(observations: DataFrame) -> DataFrame:
    """Return the latest numeric result and the result count per patient and LOINC code."""
    key_cols = ["patient_id", "loinc_code"]
    results_df = observations.select(*key_cols, *_RECENCY_COLUMNS).filter(
        F.col("loinc_code").isNotNull() & F.col("value_quantity").isNotNull()
    )
    latest_df = latest_per_key(
        results_df, key_cols, _RECENCY_COLUMNS, result_count=F.count("*")
    )
    return latest_df.drop("ingestion_timestamp")


def get_labs_at_discharge(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each completed stay with its readmission outcome and key labs as of discharge.

    Results and discharges are unioned into one timeline and lab values are forward-filled.
    This avoids a many-to-many join between a patient's stays and results.
    """
    discharges_df = (
        with_readmission_outcome(build_inpatient_stays(encounters), numbered=True)
        .withColumn("effective_datetime", F.col("end_datetime"))
        .select(
            "patient_id",
            "effective_datetime",
            "start_datetime",
            "stay_no",
            "readmitted_30d",
        )
    )
    events_df = (
        _filter_key_labs(observations)
        .unionByName(discharges_df, allowMissingColumns=True)
        .filter(F.col("effective_datetime").isNotNull())
    )
    # Results have a null stay_no, so they sort before a discharge with the same timestamp.
    order_cols = [
        "effective_datetime",
        "stay_no",
        "ingestion_timestamp",
        "value_quantity",
    ]
    lab_values = {
        name: F.when(F.col("loinc_code") == code, F.col("value_quantity"))
        for name, code in KEY_LABS.items()
    }
    return add_timeline_columns(
        add_balanced_slices(events_df, "patient_id", order_cols),
        "patient_id",
        order_cols,
        latest=lab_values,
        keep=F.col("stay_no").isNotNull(),
    ).select(
        "patient_id",
        "start_datetime",
        *alias_columns(
            end_datetime=F.col("effective_datetime"), prior_stays=F.col("stay_no") - 1
        ),
        *KEY_LABS,
        "readmitted_30d",
    )


def _filter_coded_with_month(observations: DataFrame) -> DataFrame:
    has_code_and_time = (
        F.col("loinc_code").isNotNull() & F.col("effective_datetime").isNotNull()
    )
    return observations.filter(has_code_and_time).withColumn(
        "month", utc_month("effective_datetime")
    )


def _with_year_month(monthly_df: DataFrame) -> DataFrame:
    formatted_df = monthly_df.withColumn("month", format_month("month"))
    return formatted_df.withColumnRenamed("month", "year_month")


def compute_abnormal_rates(observations: DataFrame) -> DataFrame:
    """Compute counts and rates of results outside their own reference range, per test and month."""
    value = nan_as_null("value_quantity")
    low = nan_as_null("reference_range_low")
    high = nan_as_null("reference_range_high")
    finding = F.col("finding")
    monthly_df = (
        _filter_coded_with_month(observations)
        .filter(value.isNotNull() & F.coalesce(low, high).isNotNull())
        .withColumn("finding", F.when(value < low, "low").when(value > high, "high"))
        .groupBy("loinc_code", "month")
        .agg(
            *alias_columns(
                result_count=F.count("*"),
                low_count=F.count_if(finding == "low"),
                high_count=F.count_if(finding == "high"),
                abnormal_patients=F.count_distinct(
                    F.when(finding.isNotNull(), F.col("patient_id"))
                ),
                abnormal_rate=F.count(finding) / F.count("*"),
            )
        )
    )
    return _with_year_month(monthly_df)


def estimate_tested_patients(observations: DataFrame) -> DataFrame:
    """Estimate distinct patients per test for each month and its trailing 12-month window.

    One scan builds an HLL sketch per test and month; the trailing window merges those sketches.
    """
    is_source_month = F.col("months_later") == 0
    monthly_df = (
        _filter_coded_with_month(observations)
        .groupBy("loinc_code", "month")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                sketch=F.hll_sketch_agg(F.xxhash64("patient_id"), _SKETCH_BITS),
            )
        )
        .withColumn("patients", F.hll_sketch_estimate("sketch"))
        .withColumn("months_later", F.explode(F.lit(list(range(TRAILING_MONTHS)))))
        .groupBy("loinc_code", F.add_months("month", "months_later").alias("month"))
        .agg(
            *alias_columns(
                row_count=F.max(F.when(is_source_month, F.col("rows"))),
                approx_patients_month=F.max(F.when(is_source_month, F.col("patients"))),
                approx_patients_12m=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
            )
        )
        .filter(F.col("row_count").isNotNull())
    )
    return _with_year_month(monthly_df)


def estimate_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of numeric results per test and unit, to help detect unit errors."""
    estimates = F.percentile_approx(
        "value_quantity", [*QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        observations.filter(F.col("loinc_code").isNotNull())
        .filter(F.col("value_quantity").isNotNull() & ~F.isnan("value_quantity"))
        .groupBy("loinc_code", "value_unit")
        .agg(*alias_columns(value_count=F.count("*"), estimates=estimates))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
