"""Scheduled jobs that refresh the tables and the model.

To resume an interrupted refresh, rerun it with the same clock. Completed steps are skipped and
the interrupted step is retried, which is safe because every step is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wardlake.bronze.ingest import IncrementalIngest, ingest
from wardlake.clock import Clock
from wardlake.gold.publish import GoldPublisher
from wardlake.governance.audit import READ, WRITE, AuditTrail
from wardlake.governance.masking import PERSONAL_COLUMNS, publish_masked
from wardlake.model.boosting import Settings
from wardlake.model.explain import publish_risk_factors
from wardlake.model.registry import READMISSION_MODEL, ModelRegistry
from wardlake.model.training import Trainer
from wardlake.quality.checks import run_gate
from wardlake.session import map_in_parallel, run_in_parallel
from wardlake.silver.load import SilverLoader
from wardlake.sources.extract import Source
from wardlake.sources.progress import ProgressTracker
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.store import Store


class TableRefresh:
    """Loads landed files through the bronze, silver and gold layers.

    With `new_only`, files loaded by earlier incremental runs are skipped. Use it when the landing
    directory retains processed files. `salt` is used to hash values in the masked tables.
    """

    def __init__(
        self, store: Store, clock: Clock, new_only: bool = False, salt: str = ""
    ):
        self.store = store
        self.clock = clock
        self.new_only = new_only
        self.salt = salt
        self._progress = ProgressTracker(store, "refresh_tables", clock.batch_id)
        self._trail = AuditTrail(store, clock, self._progress.job, resumable=True)

    def run(self, files_df: DataFrame) -> dict:
        """Run the refresh and return the report for each step.

        Each layer's quality gate runs in parallel with the next layer's build. Failed checks are
        persisted to the store and counted in the report, but they do not stop the refresh.
        """
        spark = self.store.spark
        run_once = self._progress.once
        report = {"bronze": run_once("bronze", partial(self._bronze, files_df))}
        failure_counts = {}
        report["silver"], failure_counts["bronze"] = run_in_parallel(
            spark, self._silver, partial(self._gate, "bronze")
        )
        report["gold"], failure_counts["silver"] = run_in_parallel(
            spark, partial(run_once, "gold", self._gold), partial(self._gate, "silver")
        )
        failure_counts["gold"] = self._gate("gold")
        self._progress.finish()
        return {**report, "failed_checks": failure_counts}

    def _gate(self, layer: str) -> int:
        check_layer = partial(run_gate, self.store, self.store, layer, self.clock)
        return self._progress.once(f"check_{layer}", check_layer)

    def _bronze(self, files_df: DataFrame) -> dict | None:
        if self.new_only:
            report = IncrementalIngest(self.store).run(files_df, self.clock)[
                self.clock.batch_id
            ]
        else:
            report = ingest(self.store, files_df, self.clock)
        if report:
            self._trail.log((WRITE, "bronze", "patient", report["rows"]["Patient"]))
        return report

    def _silver(self) -> dict:
        def load_once(entity: str) -> dict:
            return self._progress.once(
                f"silver_{entity}", partial(self._silver_table, entity)
            )

        return dict(
            zip(ENTITIES, map_in_parallel(self.store.spark, load_once, ENTITIES))
        )

    def _silver_table(self, entity: str) -> dict:
        report = SilverLoader(self.store, self.store, self.clock).load(entity)
        if entity in PERSONAL_COLUMNS:
            publish_masked(self.store, self.store, entity, self.salt)
        if entity == "patient":
            self._trail.log(
                (READ, "bronze", "patient", report["rows_read"]),
                (WRITE, "silver", "patient", report["rows_written"]),
                (WRITE, "silver", "patient_masked", report["rows_written"]),
            )
        return report

    def _gold(self) -> dict:
        return GoldPublisher(
            self.store, self.store, self.clock, self._trail
        ).publish_all()


def refresh_model(
    store: Store, source: Source, clock: Clock, settings: Settings = Settings()
) -> dict:
    """Build features from silver, train the model, and explain every patient's score.

    Returns the new model's evaluation metrics on the holdout set.
    """
    progress = ProgressTracker(store, "refresh_model", clock.batch_id)

    def build_features() -> dict:
        audit_trail = AuditTrail(store, clock, progress.job, resumable=True)
        publisher = GoldPublisher(store, source, clock, audit_trail)
        publisher.patient_features()
        return publisher.reports

    progress.once("features", build_features)
    trainer = Trainer(store, clock, settings)
    cohort_df = store.gold("patient_features")
    fit_result = progress.once("fit", partial(trainer.fit, cohort_df))
    metrics = progress.once("assess", partial(trainer.assess, cohort_df, fit_result))
    progress.once("explain", partial(explain_patients, store, fit_result["version"]))
    progress.finish()
    return metrics


def explain_patients(store: Store, version: int | None = None) -> None:
    """Overwrite `gold.patient_risk_factors` from the stored features and a saved model."""
    model = ModelRegistry(store).load(READMISSION_MODEL, version)
    publish_risk_factors(
        store, model.encoding.apply(store.gold("patient_features")), model.forest
    )
