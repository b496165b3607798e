"""CLI command implementations. Each command's docstring is used as its help text.

A command returns either a JSON-serializable summary or a DataFrame to show or save.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlake.bronze import ingest as ingestion
from wardlake.bronze.bundles import count_entries_by_type
from wardlake.clock import Clock
from wardlake.gold.incremental import refresh_summary
from wardlake.gold.publish import SUMMARY_INPUTS, GoldPublisher
from wardlake.governance import retention
from wardlake.governance.audit import AuditLog
from wardlake.governance.catalog import Catalog
from wardlake.governance.export import export_bundles
from wardlake.governance.grants import GuardedStore
from wardlake.governance.masking import PERSONAL_COLUMNS, publish_masked
from wardlake.model.baseline import BaselineModel
from wardlake.model.boosting import Settings
from wardlake.model.features import FEATURES, LABEL, FeatureEncoding
from wardlake.model.forest import Forest
from wardlake.model.registry import READMISSION_MODEL, ModelRegistry, collect_trees
from wardlake.model.scoring import publish_scores
from wardlake.model.training import Trainer, record_evaluation
from wardlake.operators.projection import union_with_label
from wardlake.plans import refresh as refreshes
from wardlake.plans.reconcile import load_and_reconcile
from wardlake.quality.checks import run_gate
from wardlake.reports import REPORTS, ReportInputs
from wardlake.session import map_in_parallel
from wardlake.silver.history import publish_patient_history
from wardlake.silver.load import SilverLoader, quarantine_rows
from wardlake.silver.merge import deduplicate, merge_encounters, merge_patients
from wardlake.sources import schemas
from wardlake.sources.landing import read_landing
from wardlake.sources.store import Store
from wardlake.sources.streams import stream_files
from wardlake.streaming import alerts, jobs
from wardlake.streaming.runner import StreamRunner

# Stream name -> (job, input Parquet schema). The bundles job takes a folder path and needs no schema.
STREAMS = {
    "bundles": (jobs.follow_landing, None),
    "observations": (jobs.silver_observations, schemas.BRONZE),
    "patients": (jobs.current_patients, schemas.BRONZE),
    "encounter-volume": (jobs.encounter_volume, schemas.SILVER["encounter"]),
    "latest-labs": (jobs.latest_labs, schemas.SILVER["observation"]),
    "readmission-alerts": (alerts.readmission_alerts, schemas.SILVER["encounter"]),
    "sensitive-access": (jobs.sensitive_access, schemas.ACCESS_EVENTS),
    "risk-worklist": (jobs.risk_worklist, schemas.COHORT_FEATURES),
}


class ChecksFailed(Exception):
    """Raised when a quality gate has failing checks."""


def refresh(store: Store, clock: Clock, source: str, new_only: bool, salt: str) -> dict:
    """Process landing bundles through all layers. Reuse the run time to resume an interrupted run."""
    files_df = read_landing(store.spark, source)
    return refreshes.TableRefresh(store, clock, new_only, salt).run(files_df)


def refresh_model(store: Store, clock: Clock, **settings: int) -> dict:
    """Build features from silver, train, and explain every patient's score. Resumable."""
    return refreshes.refresh_model(store, store, clock, Settings(**settings))


def ingest(store: Store, clock: Clock, source: str, new_only: bool) -> dict:
    """Append the bundles in a landing folder to the bronze tables."""
    files_df = read_landing(store.spark, source)
    if new_only:
        return ingestion.IncrementalIngest(store).run(files_df, clock)
    return ingestion.ingest(store, files_df, clock)


def census(store: Store, clock: Clock, source: str) -> DataFrame:
    """Count a landing folder's entries by resource type, without loading anything."""
    return count_entries_by_type(read_landing(store.spark, source))


def quarantine(store: Store, clock: Clock, source: str) -> DataFrame:
    """Quarantine skipped landing files and bronze rows, with their skip reasons."""
    quarantined = {
        "bundle_files": ingestion.quarantine_files(
            store, read_landing(store.spark, source)
        ),
        "bronze_rows": quarantine_rows(store, store),
    }
    return _count_by(quarantined, "reason")


def reconcile(store: Store, clock: Clock, source: str) -> DataFrame:
    """Load a landing folder into bronze and silver, and reconcile its files and entries."""
    return load_and_reconcile(store, read_landing(store.spark, source), clock)


def silver(store: Store, clock: Clock, tables: Sequence[str], strict: bool) -> dict:
    """Rebuild silver tables from bronze."""
    loader = SilverLoader(store, store, clock, strict)
    return dict(zip(tables, map_in_parallel(store.spark, loader.load, tables)))


def history(store: Store, clock: Clock) -> dict:
    """Rebuild silver.patient_history: what was on record about each patient, and when."""
    return {"periods": publish_patient_history(store, store).count()}


def merge(store: Store, clock: Clock, since_batch: str) -> DataFrame:
    """Upsert bronze patients and encounters into their silver tables, without a full rebuild."""
    actions = {
        "patient": merge_patients(
            store, store.bronze_since("Patient", since_batch), clock
        ),
        "encounter": merge_encounters(
            store, store.bronze_since("Encounter", since_batch), clock
        ),
    }
    return _count_by(actions, "merge_action")


def dedup(store: Store, clock: Clock, table: str) -> dict:
    """Remove duplicates and superseded versions from a clinical silver table."""
    rows_before = store.silver(table).count()
    return {"rows_before": rows_before, "rows_after": deduplicate(store, table).count()}


def gold(store: Store, clock: Clock, incremental: bool) -> dict:
    """Rebuild the five gold tables from silver."""
    if incremental:
        tables = {name: store.silver(name) for name in SUMMARY_INPUTS}
        return {"patients_refreshed": refresh_summary(store, tables, clock).count()}
    return GoldPublisher(store, store, clock).publish_all()


def check(store: Store, clock: Clock, layers: Sequence[str]) -> dict:
    """Run quality gates. Exits with status 1 if a check fails; warnings are not failures."""
    failed_checks = {layer: run_gate(store, store, layer, clock) for layer in layers}
    if any(failed_checks.values()):
        raise ChecksFailed(f"failed checks per layer: {failed_checks}")
    return {"failed_checks": failed_checks}


def mask(store: Store, clock: Clock, salt: str) -> dict:
    """Publish the masked patient and medication tables."""
    return {
        name: publish_masked(store, store, name, salt).count()
        for name in PERSONAL_COLUMNS
    }


def register(store: Store, clock: Clock, prefix: str) -> DataFrame:
    """Register the stored tables and the analyst view in the session catalog."""
    catalog = Catalog(store, prefix)
    inventory_df = catalog.register_all()
    if all(store.table("silver", name).exists() for name in SUMMARY_INPUTS):
        catalog.publish_analyst_summary(store, clock)
    return inventory_df


def read(store: GuardedStore, clock: Clock, table: str) -> DataFrame:
    """Read a table, such as gold.patient_summary, as far as a user's groups allow."""
    layer, _, name = table.partition(".")
    return store.read(layer, name)


def export(store: Store, clock: Clock, target: str, page_size: int, user: str) -> dict:
    """Export every patient's current records from bronze as FHIR bundles."""
    return {
        "bundles": export_bundles(store, store, target, clock, page_size, user).count()
    }


def audit(store: Store, clock: Clock, source: str) -> dict:
    """Append access events from a Parquet table to the audit log."""
    audit_log = AuditLog(store)
    audit_log.append(store.spark.read.schema(schemas.ACCESS_EVENTS).parquet(source))
    return {"log_entries": audit_log.read().count()}


def purge(store: Store, clock: Clock, cut_off: datetime, user: str) -> DataFrame:
    """Delete patients from silver whose latest encounter started before the cut-off."""
    return retention.purge(store, cut_off, clock, user)


def train(store: Store, clock: Clock, **settings: int) -> dict:
    """Train and save the readmission model on gold.patient_features."""
    return Trainer(store, clock, Settings(**settings)).train(
        store.gold("patient_features")
    )


def cross_validate(store: Store, clock: Clock, **settings: int) -> DataFrame:
    """Compute an out-of-fold score for every patient."""
    trainer = Trainer(store, clock, Settings(**settings))
    return trainer.cross_validate(store.gold("patient_features"))


def tune(
    store: Store,
    clock: Clock,
    depths: Sequence[int],
    rounds: Sequence[int],
    **limits: int,
) -> DataFrame:
    """Tune tree depth and the number of boosting rounds, and save the best model."""
    trainer = Trainer(store, clock, Settings(rounds=max(rounds), **limits))
    return trainer.tune(store.gold("patient_features"), depths, rounds)


def baseline(store: Store, clock: Clock) -> dict:
    """Fit and save the logistic regression baseline used to benchmark the tree model."""
    cohort_df = store.gold("patient_features")
    model = BaselineModel.fit(FeatureEncoding.fit(cohort_df).apply(cohort_df, LABEL))
    model.save(store)
    return {"intercept": model.intercept, "weights": dict(zip(FEATURES, model.weights))}


def import_model(store: Store, clock: Clock, source: str, max_trees: int) -> dict:
    """Import externally trained trees as the model, fitting its encoding on gold.patient_features."""
    trees_df = store.spark.read.schema(schemas.MODEL_TREES).parquet(source)
    forest = Forest(collect_trees(trees_df, max_trees))
    ModelRegistry(store).save(
        READMISSION_MODEL, trees_df, FeatureEncoding.fit(store.gold("patient_features"))
    )
    return {"trees": len(forest.trees)}


def score(store: Store, clock: Clock) -> DataFrame:
    """Publish every patient's score and prediction from the saved model."""
    return publish_scores(store, ReportInputs(store, clock).verdicts())


def evaluate(store: Store, clock: Clock) -> DataFrame:
    """Evaluate the saved model on all current patients, and record the run."""
    return record_evaluation(store, ReportInputs(store, clock).verdicts(), clock)


def explain(store: Store, clock: Clock) -> DataFrame:
    """Publish every patient's risk score and top risk factors from the saved model."""
    refreshes.explain_patients(store)
    return store.gold("patient_risk_factors")


def report(store: Store, clock: Clock, name: str, other: str | None) -> DataFrame:
    """Generate a report from the store."""
    return REPORTS[name](ReportInputs(store, clock, other))


def stream(
    store: Store, clock: Clock, name: str, source: str, interval: str | None
) -> dict:
    """Start or resume a streaming query over files arriving in a folder."""
    job, schema = STREAMS[name]
    if job is jobs.risk_worklist:
        trees, encoding = ModelRegistry(store).read(READMISSION_MODEL)
        job = partial(job, trees=trees, encoding=encoding)
    stream_input = stream_files(store.spark, source, schema) if schema else source
    query = job(StreamRunner(store, interval), stream_input)
    query.awaitTermination()
    return {"stream_id": query.id}


def _count_by(tables: dict[str, DataFrame], column: str) -> DataFrame:
    counts = {name: df.groupBy(column).count() for name, df in tables.items()}
    return union_with_label(counts, "table_name")
