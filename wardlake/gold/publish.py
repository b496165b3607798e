"""Jobs that rebuild the gold tables from silver."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.functions.values import ratio_or_zero
from wardlake.gold import population
from wardlake.gold.patients import patient_features, patient_summary
from wardlake.governance.audit import READ, WRITE, AuditTrail
from wardlake.operators.projection import union_with_label
from wardlake.operators.tally import MetricsCollector
from wardlake.session import run_in_parallel
from wardlake.sources.extract import Source
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

BUILD_TIMESTAMP_COLUMN = "gold_timestamp"
SUMMARY_INPUTS = ("patient", "condition", "encounter")
FEATURE_INPUTS = ("medication", "observation", "procedure")
GOLD_TABLES = (
    "patient_summary",
    "patient_features",
    "condition_prevalence",
    "encounter_volume_monthly",
    "readmission_by_condition",
)


class GoldPublisher:
    """Overwrites the gold tables of `store` from the silver tables of `source`.

    Each table method writes the table it is named after and returns the stored data. Metrics for
    patient-level tables are kept in `reports`. Once the summary is written, downstream tables reuse
    the stored copy. Patient-level builds log their reads to the audit `trail` first, and log the
    write only after it succeeds.
    """

    def __init__(
        self,
        store: Store,
        source: Source,
        clock: Clock,
        trail: AuditTrail | None = None,
    ):
        self.store = store
        self.silver = source.silver
        self.clock = clock
        self.trail = trail or AuditTrail(store, clock, "build_gold")
        self.reports: dict[str, dict] = {}
        self._stored_summary: DataFrame | None = None

    def publish_all(self) -> dict[str, dict]:
        """Write all five gold tables, running independent builds in parallel."""
        spark = self.store.spark

        def publish_summary_and_downstream() -> None:
            self.patient_summary()
            run_in_parallel(spark, self.patient_features, self.readmission_by_condition)

        run_in_parallel(
            spark,
            publish_summary_and_downstream,
            self.condition_prevalence,
            self.encounter_volume_monthly,
        )
        return self.reports

    def patient_summary(self) -> DataFrame:
        self._log_reads(SUMMARY_INPUTS)
        self._stored_summary = self._write_patients(
            "patient_summary", self._fresh_summary()
        )
        return self._stored_summary

    def patient_features(self) -> DataFrame:
        self._log_reads(
            FEATURE_INPUTS + (SUMMARY_INPUTS if self._stored_summary is None else ())
        )
        input_dfs = map(self.silver, FEATURE_INPUTS)
        return self._write_patients(
            "patient_features",
            patient_features(self._summary(), *input_dfs, self.clock.today),
            diabetic=F.count_if("is_diabetic"),
            obese=F.count_if("is_obese"),
            on_dialysis=F.count_if("has_dialysis"),
        )

    def condition_prevalence(self) -> DataFrame:
        df = population.condition_prevalence(
            self.silver("condition"), self.silver("patient")
        )
        stored_df = self.store.table("gold", "condition_prevalence").overwrite(df)
        return stored_df.orderBy(F.desc("patient_count"), *population.DIAGNOSIS)

    def encounter_volume_monthly(self) -> DataFrame:
        df = population.encounter_volume(self.silver("encounter"))
        return self.store.table("gold", "encounter_volume_monthly").overwrite(df)

    def readmission_by_condition(self) -> DataFrame:
        df = population.readmission_by_condition(
            self.silver("condition"), self._summary()
        )
        stored_df = self.store.table("gold", "readmission_by_condition").overwrite(df)
        return stored_df.orderBy(F.desc("readmission_rate_pct"), *population.DIAGNOSIS)

    def _fresh_summary(self) -> DataFrame:
        return patient_summary(*map(self.silver, SUMMARY_INPUTS), self.clock.today)

    def _summary(self) -> DataFrame:
        return (
            self._fresh_summary()
            if self._stored_summary is None
            else self._stored_summary
        )

    def _log_reads(self, entities: Sequence[str]) -> None:
        count_dfs = {
            entity: self.silver(entity).agg(F.count("*")) for entity in entities
        }
        row_counts = dict(union_with_label(count_dfs, "entity").collect())
        self.trail.log(
            *((READ, "silver", entity, row_counts[entity]) for entity in entities)
        )

    def _write_patients(
        self, table_name: str, df: DataFrame, **extra_metrics: Column
    ) -> DataFrame:
        collector = MetricsCollector()
        df = collector.watch(
            df.withColumn(BUILD_TIMESTAMP_COLUMN, self.clock.stamp),
            rows_written=F.count("*"),
            readmission_rate=ratio_or_zero(F.count_if("readmitted_30d"), F.count("*")),
            **extra_metrics,
        )
        stored_df = self.store.table("gold", table_name).overwrite(df)
        self.reports[table_name] = collector.result()
        self.trail.log(
            (WRITE, "gold", table_name, self.reports[table_name]["rows_written"])
        )
        log.info("gold %s: %s", table_name, self.reports[table_name])
        return stored_df
