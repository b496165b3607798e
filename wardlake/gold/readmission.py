"""Record-level and stay-level readmission metrics.

Record-level: every inpatient row counts, including duplicates, and any gap of at most 30 days is a
readmission, even if negative. Used for the patient summary flag and the model label.

Stay-level: rows are deduplicated by patient and start time, and a readmission begins 0 to 30 days
after discharge. Duplicate and overlapping records do not inflate this metric.

Gaps are measured in whole days between UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.clinical import INPATIENT, READMISSION_DAYS
from wardlake.functions.times import SECONDS_PER_DAY, utc_date
from wardlake.operators.projection import alias_columns
from wardlake.operators.timeline import SLICE, add_timeline_columns, add_balanced_slices


def _filter_inpatient(encounters: DataFrame) -> DataFrame:
    return encounters.filter(F.col("class_code") == INPATIENT)


def _days_between(discharge: Column | str, admission: Column | str) -> Column:
    return F.datediff(utc_date(admission), utc_date(discharge))


def _is_readmission(gap_days: Column) -> Column:
    return gap_days.between(0, READMISSION_DAYS).eqNullSafe(True)


def find_readmitted_patients(encounters: DataFrame) -> DataFrame:
    """Return patients with a record-level readmission and their shortest gap, `min_readmit_days`.

    Gaps depend only on dates, so records are pre-aggregated by admission and discharge date. This
    bounds each window partition by the number of date pairs, regardless of patient skew. Within a
    group, the next admission of every record but the last falls on the group's admission date.
    """
    date_ranges = (
        _filter_inpatient(encounters)
        .groupBy(
            "patient_id",
            *alias_columns(
                admitted=utc_date("start_datetime"), discharged=utc_date("end_datetime")
            ),
        )
        .agg(*alias_columns(records=F.count("*"), last_start=F.max("start_datetime")))
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "last_start", "discharged"
    )
    next_admission = F.least(
        F.when(F.col("records") > 1, F.col("admitted")),
        F.lead("admitted").over(patient_window),
    )
    return (
        date_ranges.withColumn("gap", F.datediff(next_admission, "discharged"))
        .filter(F.col("gap") <= READMISSION_DAYS)
        .groupBy("patient_id")
        .agg(F.min("gap").alias("min_readmit_days"))
    )


def with_readmission_flag(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add record-level `readmitted_30d` and `min_readmit_days` to a one-row-per-patient table."""
    return patients.join(
        find_readmitted_patients(encounters), "patient_id", "left"
    ).select(
        *patients.columns,
        F.col("min_readmit_days").isNotNull().alias("readmitted_30d"),
        "min_readmit_days",
    )


def compute_record_gaps(encounters: DataFrame) -> DataFrame:
    """Return each inpatient record with its sequence number, next admission and gap in days."""
    order_by = ["start_datetime", "end_datetime", "encounter_id"]
    records = add_timeline_columns(
        add_balanced_slices(
            _filter_inpatient(encounters).select("patient_id", *order_by),
            "patient_id",
            order_by,
        ),
        "patient_id",
        order_by,
        following={"next_admit": F.col("start_datetime")},
        totals={"stay_no": F.lit(1)},
    )
    gap_days = _days_between("end_datetime", "next_admit")
    return records.select(
        "patient_id",
        "stay_no",
        "encounter_id",
        "start_datetime",
        "end_datetime",
        "next_admit",
        *alias_columns(
            days_to_readmit=gap_days, readmitted_30d=gap_days <= READMISSION_DAYS
        ),
    )


def build_inpatient_stays(encounters: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate stays by patient and start time, taking the max of end time and extra columns."""
    return (
        _filter_inpatient(encounters)
        .filter(F.col("start_datetime").isNotNull())
        .groupBy("patient_id", "start_datetime")
        .agg(*(F.max(name).alias(name) for name in ("end_datetime", *extra_columns)))
    )


def with_readmission_outcome(stays: DataFrame, numbered: bool = False) -> DataFrame:
    """Add `next_admit`, `days_to_readmit` and `readmitted_30d`, plus `stay_no` if `numbered`.

    Start times are unique per patient, so slicing by day keeps window partitions small.
    """
    gap_days = _days_between("end_datetime", "next_admit")
    return add_timeline_columns(
        stays.withColumn(SLICE, utc_date("start_datetime")),
        "patient_id",
        ["start_datetime"],
        following={"next_admit": F.col("start_datetime")},
        totals={"stay_no": F.lit(1)} if numbered else None,
    ).withColumns(
        {"days_to_readmit": gap_days, "readmitted_30d": _is_readmission(gap_days)}
    )


def compute_rates_by_provider_and_year(encounters: DataFrame) -> DataFrame:
    """Compute stay-level readmission rate and mean length of stay by provider and discharge year."""
    duration_micros = F.unix_micros("end_datetime") - F.unix_micros("start_datetime")
    return (
        with_readmission_outcome(build_inpatient_stays(encounters, "service_provider"))
        .filter(F.col("end_datetime").isNotNull())
        .groupBy(
            "service_provider", F.year(utc_date("end_datetime")).alias("discharge_year")
        )
        .agg(
            *alias_columns(
                stay_count=F.count("*"),
                readmitted_count=F.count_if("readmitted_30d"),
                readmission_rate=F.count_if("readmitted_30d") / F.count("*"),
                avg_los_days=F.avg(duration_micros / 1e6) / SECONDS_PER_DAY,
            )
        )
    )


def find_chains(encounters: DataFrame) -> DataFrame:
    """Find maximal chains of two or more stays, each a readmission after the previous one.

    Stays are first merged within each day. Only a day's first and last chains can extend to other
    days, so only those are compared across days for each patient.
    """
    single_stays = build_inpatient_stays(encounters).select(
        "patient_id",
        *alias_columns(
            chain_start=F.col("start_datetime"),
            chain_end=F.col("end_datetime"),
            stay_count=F.lit(1),
            max_gap_days=F.lit(None).cast("int"),
        ),
    )
    start_date = utc_date("chain_start")
    daily_chains = _merge_adjacent_runs(single_stays, scope=start_date, same_day=True)
    chains = _merge_adjacent_runs(
        daily_chains, scope=F.when(~F.col("on_edge"), start_date), same_day=False
    )
    return chains.filter(F.col("stay_count") > 1).drop("on_edge")


def _merge_adjacent_runs(chains: DataFrame, scope: Column, same_day: bool) -> DataFrame:
    """Merge adjacent chains linked by a readmission within each (patient, `scope`) partition.

    Linked chains must start on the same day if `same_day` is true, and on different days otherwise.
    """
    window = Window.partitionBy("patient_id", "scope").orderBy("chain_start")
    start = F.col("chain_start")
    previous_start = F.lag("chain_start").over(window)
    gap_days = _days_between(F.lag("chain_end").over(window), start)
    is_linked = _is_readmission(gap_days) & (
        (utc_date(previous_start) == utc_date(start)) == same_day
    )
    is_boundary = previous_start.isNull() | F.lead(start).over(window).isNull()
    return (
        chains.withColumn("scope", scope)
        .withColumns({"link_days": F.when(is_linked, gap_days), "on_edge": is_boundary})
        .withColumn(
            "head", F.max(F.when(F.col("link_days").isNull(), start)).over(window)
        )
        .groupBy("patient_id", "scope", "head")
        .agg(
            *alias_columns(
                chain_end=F.max_by("chain_end", start),
                stay_count=F.sum("stay_count"),
                max_gap_days=F.max(F.greatest("max_gap_days", "link_days")),
                on_edge=F.max("on_edge"),
            )
        )
        .withColumnRenamed("head", "chain_start")
        .drop("scope")
    )
