"""Jobs that rebuild silver tables from bronze."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions.clinical import is_active_prescription
from wardlake.functions.fhir import CORE_TYPES, OTHER_TYPES
from wardlake.governance.tags import annotate
from wardlake.operators.tally import MetricsCollector
from wardlake.silver import parse
from wardlake.silver.profile import count_by_value
from wardlake.silver.resources import get_rejected_resources
from wardlake.sources.extract import Source
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

LOAD_TIMESTAMP_COLUMN = "silver_timestamp"


def add_silver_metadata(df: DataFrame, entity: str, clock: Clock) -> DataFrame:
    """Add the silver load timestamp, column tags and comments."""
    return annotate(df.withColumn(LOAD_TIMESTAMP_COLUMN, clock.stamp), entity)


class SilverLoader:
    """Overwrites the silver tables of `store` from the bronze tables of `source`.

    With `strict`, a Patient row without an id fails the patient load before it writes anything.
    """

    def __init__(
        self, store: Store, source: Source, clock: Clock, strict: bool = False
    ):
        self.store = store
        self.source = source
        self.clock = clock
        self.strict = strict

    def load(self, entity: str) -> dict:
        """Load one table, then log and return a report with its input and output row counts."""
        loaders = {
            "patient": self._patient,
            "condition": self._condition,
            "encounter": self._encounter,
            "medication": self._medication,
            "observation": self._observation,
            "procedure": self._procedure,
            "other_records": self._other_records,
        }
        report = loaders[entity](MetricsCollector())
        log.info("silver %s: %s", entity, report)
        return report

    def _patient(self, metrics: MetricsCollector) -> dict:
        if self.strict and (
            rejected_count := get_rejected_resources(
                self.source.bronze("Patient")
            ).count()
        ):
            raise ValueError(f"{rejected_count} bronze Patient rows have no patient id")
        latest_df = parse.current_patients(self._read(metrics, "Patient"))
        latest_df = metrics.watch(latest_df, rows_with_id=F.sum("version_count"))
        self._write(metrics, "patient", latest_df.drop("version_count"))
        report = metrics.result()
        report["rows_without_id"] = report["rows_read"] - (
            report.pop("rows_with_id") or 0
        )
        return report

    def _condition(self, metrics: MetricsCollector) -> dict:
        self._write(
            metrics, "condition", parse.conditions(self._read(metrics, "Condition"))
        )
        return metrics.result()

    def _encounter(self, metrics: MetricsCollector) -> dict:
        self._write(
            metrics, "encounter", parse.encounters(self._read(metrics, "Encounter"))
        )
        return metrics.result()

    def _medication(self, metrics: MetricsCollector) -> dict:
        df = parse.parse_medications(
            self._read(metrics, "MedicationRequest"), self.clock.today
        )
        active_count = F.count_if(is_active_prescription())
        chronic_count = F.count_if("is_chronic")
        self._write(
            metrics, "medication", df, active=active_count, chronic=chronic_count
        )
        return metrics.result()

    def _observation(self, metrics: MetricsCollector) -> dict:
        df = parse.observations(self._read(metrics, "Observation"))
        stored_df = self._write(metrics, "observation", df)
        return metrics.result() | self._breakdown(stored_df, "observation", "category")

    def _procedure(self, metrics: MetricsCollector) -> dict:
        stored_df = self._write(
            metrics, "procedure", parse.procedures(self._read(metrics, "Procedure"))
        )
        return metrics.result() | self._breakdown(stored_df, "procedure", "status")

    def _other_records(self, metrics: MetricsCollector) -> dict:
        self._write(
            metrics,
            "other_records",
            parse.other_records(self._read(metrics, *OTHER_TYPES)),
        )
        return metrics.result()

    def _read(self, metrics: MetricsCollector, *resource_types: str) -> DataFrame:
        return metrics.watch(
            self.source.bronze(*resource_types), rows_read=F.count("*")
        )

    def _write(
        self,
        metrics: MetricsCollector,
        entity: str,
        df: DataFrame,
        **metric_exprs: Column,
    ) -> DataFrame:
        df = metrics.watch(
            add_silver_metadata(df, entity, self.clock),
            rows_written=F.count("*"),
            **metric_exprs,
        )
        return self.store.table("silver", entity).overwrite(df)

    def _breakdown(self, stored_df: DataFrame, entity: str, column: str) -> dict:
        """Write row counts per value to a table, since cardinality is unbounded, and report its name."""
        table_name = f"{entity}_by_{column}"
        self.store.table("reports", table_name).overwrite(
            count_by_value(stored_df, column)
        )
        return {f"by_{column}": f"reports.{table_name}"}


def quarantine_rows(store: Store, source: Source) -> DataFrame:
    """Write bronze rows rejected from silver to `quarantine.bronze_rows`."""
    rejected_df = get_rejected_resources(source.bronze(*CORE_TYPES))
    return store.table("quarantine", "bronze_rows").overwrite(rejected_df)
