"""Timestamps parse as UTC and invalid values become null, even in a non-UTC session time zone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_records, settings
from wardlake.clock import Clock
from wardlake.functions import times
from wardlake.sources.literal import create_literal_df

INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "now",
    "2023-02-29",
    "2024-13",
    "24-01-01",
    "01.02.2024",
    "2024-1-1",
]


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        yield


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string"):
    df = create_literal_df(
        spark, ({"given": value} for value in expected), f"given {input_type}"
    )
    actual = collect_records(df.withColumn("result", column_fn(F.col("given"))))
    assert {row["given"]: row["result"] for row in actual} == expected


def test_iso_instant_parses_any_precision(spark):
    expected = {
        "2024": "2024-01-01",
        "2024-03": "2024-03-01",
        "2024-02-29": "2024-02-29",
        "2024-03-05T10:20": "2024-03-05T10:20",
        "2024-03-05T10:20:30": "2024-03-05T10:20:30",
        "2024-03-05T10:20:30.250Z": "2024-03-05T10:20:30.25",
        "2024-03-05T23:30:00-05:00": "2024-03-06T04:30",
        "2024-03-05T01:00:00+0530": "2024-03-04T19:30",
        "2024-03-05T25:00:00Z": None,
        None: None,
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }
    assert_maps(
        spark,
        times.iso_instant,
        {text: at(utc_time) for text, utc_time in expected.items()},
    )


def test_iso_day_ignores_utc_offset(spark):
    expected = {
        "2024-03-05T23:30:00-05:00": date(2024, 3, 5),
        "2024-03": date(2024, 3, 1),
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }
    assert_maps(spark, times.iso_day, expected)


def test_truncates_to_date_and_hour_in_utc(spark):
    year_end = at("2024-12-31T23:59:59")
    pre_epoch = at("1969-12-31T23:30:00.5")
    expected_dates = {year_end: date(2024, 12, 31), pre_epoch: date(1969, 12, 31)}
    expected_hours = {
        year_end: at("2024-12-31T23:00"),
        pre_epoch: at("1969-12-31T23:00"),
    }
    assert_maps(spark, times.utc_date, expected_dates, "timestamp")
    assert_maps(spark, times.utc_hour, expected_hours, "timestamp")


def test_iso_text_formats_in_utc_during_session_dst_gap(spark):
    expected = {
        at("2024-09-29T02:30:00"): "2024-09-29T02:30:00.000000+00:00",
        at("2024-01-02T03:04:05.25"): "2024-01-02T03:04:05.250000+00:00",
    }
    assert_maps(spark, times.iso_text, expected, "timestamp")


def test_age_counts_completed_years_and_requires_full_date(spark):
    expected = {
        "2000-06-15": 24,
        "2000-06-16": 23,
        "2000-02-29": 24,
        "2024-06-16": -1,
        **dict.fromkeys(
            ["2000", "2000-06", "2001-02-29", "2000-06-15T00:00", " 2000-06-15"]
        ),
    }
    assert_maps(
        spark,
        lambda birth_date: times.age_in_years(birth_date, date(2024, 6, 15)),
        expected,
    )


def test_clock_formats_batch_id_and_timestamp_in_utc():
    clock = Clock.at("2025-01-01T01:02:03+02:00")
    assert clock.batch_id == "20241231_230203"
    assert clock.ingestion_timestamp == "2024-12-31T23:02:03+00:00"
