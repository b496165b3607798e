"""A job's logical run time, passed explicitly so that reruns produce the same tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


@dataclass(frozen=True)
class Clock:
    """A fixed UTC run time, with the batch id and timestamps derived from it."""

    now: datetime

    @classmethod
    def at(cls, text: str) -> Clock:
        return cls(parse_instant(text))

    @classmethod
    def current(cls) -> Clock:
        return cls(datetime.now(timezone.utc))

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def batch_id(self) -> str:
        return self.now.strftime("%Y%m%d_%H%M%S")

    @property
    def ingestion_timestamp(self) -> str:
        """The run time as an ISO 8601 string, which sorts chronologically."""
        return self.now.isoformat()

    @property
    def stamp(self) -> Column:
        return F.lit(self.now)
