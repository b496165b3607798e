"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Group 1 is the local time, which may be truncated after any field; group 2 is its UTC offset.
_ISO_8601 = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?|\d{4}(?:-\d\d){0,2}\z)"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
# Defaults for fields missing from a partial timestamp. Does not parse unless a year is overlaid.
_START_OF_YEAR = "yyyy-01-01T00:00:00"


def _local_time(text: Column) -> Column:
    return F.overlay(F.lit(_START_OF_YEAR), F.regexp_extract(text, _ISO_8601, 1), 1)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    A missing offset defaults to UTC. A date, month or year resolves to the start of that period.
    """
    offset = F.overlay(F.lit("Z"), F.regexp_extract(text, _ISO_8601, 2), 1)
    return F.concat(_local_time(text), offset).try_cast("timestamp_ltz")


def iso_day(text: Column) -> Column:
    """Parse the local date of an ISO 8601 string, ignoring time and offset; null if invalid."""
    return _local_time(text).try_cast("timestamp_ntz").cast("date")


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month. Group by this, then apply `format_month`."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    epoch_hours = F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def format_utc(instant: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using `to_csv`, which, unlike `date_format`, takes a time zone."""
    return F.to_csv(F.struct(instant), {"timeZone": "UTC", "timestampFormat": pattern})


def iso_text(instant: Column) -> Column:
    return format_utc(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def format_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on `as_of`; null unless given a valid yyyy-MM-dd date."""
    parsed_date = F.when(
        birth_date.rlike(r"^\d{4}-\d\d-\d\d\z"), birth_date.try_cast("date")
    )
    is_before_birthday = F.substring(birth_date, 6, 5) > as_of.strftime("%m-%d")
    return as_of.year - F.year(parsed_date) - is_before_birthday.cast("int")
