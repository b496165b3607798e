"""Jobs that load bundle files from the landing folder into the bronze tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.bronze import bundles
from wardlake.clock import Clock
from wardlake.functions.fhir import INGESTED_TYPES
from wardlake.operators.hot_keys import filter_by_keys
from wardlake.operators.tally import MetricsCollector
from wardlake.sources.progress import ProgressTracker
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

# Maximum number of claimed files to select from the folder listing with an IN filter on path hashes.
MAX_NAMED_FILES = 50_000


def ingest(store: Store, files: DataFrame, clock: Clock) -> dict:
    """Append the files' resources to bronze under `clock.batch_id` and return load metrics.

    Unparsable files are skipped with a warning. Rerunning a batch is idempotent, but raises
    ValueError if it would drop or replace a file already loaded in that batch.
    """
    files = files.filter(bundles.is_scanned())
    _check_batch_conflict(store, files, clock.batch_id)
    collector = MetricsCollector()
    bundles_df = collector.watch(
        bundles.parse_bundles(files),
        files_found=F.count("*"),
        bundles_loaded=F.count_if(F.col("reason").isNull()),
        files_unparsable=F.count_if(F.col("reason") == bundles.INVALID_JSON),
    )
    bronze_df = collector.watch(
        bundles.build_bronze_rows(
            bundles_df, F.lit(clock.ingestion_timestamp), F.lit(clock.batch_id)
        ),
        **{name: F.count_if(F.col("resource_type") == name) for name in INGESTED_TYPES},
    )
    store.append_bronze(bronze_df, clock.batch_id)

    metrics = collector.result()
    metrics["rows"] = {name: metrics.pop(name) for name in INGESTED_TYPES}
    if metrics["files_unparsable"]:
        warn_of_unparsable_files(store, clock.batch_id)
    log.info("ingested batch %s: %s", clock.batch_id, metrics)
    return metrics


def _check_batch_conflict(store: Store, files: DataFrame, batch_id: str) -> None:
    existing_df = bundles.read_receipts(store, batch_id)
    incoming_df = files.select(
        "file_path", F.unix_micros("modified_at").alias("modified_micros")
    )
    if existing_df.inputFiles() and (
        conflict := existing_df.select(incoming_df.columns)
        .subtract(incoming_df)
        .first()
    ):
        raise ValueError(
            f"batch {batch_id} holds {conflict.file_path!r}, which this delivery lacks or has changed;"
            " give the delivery a run time of its own"
        )


def warn_of_unparsable_files(store: Store, load_id: str) -> None:
    """Log a warning for each file that the load's receipts mark as invalid JSON."""
    unparsable_df = bundles.read_receipts(store, load_id).filter(
        F.col("outcome") == bundles.INVALID_JSON
    )
    for row in unparsable_df.select("file_path").toLocalIterator():
        log.warning("skipped %r, which cannot be read as JSON", row.file_path)


def quarantine_files(store: Store, files: DataFrame) -> DataFrame:
    """Write skipped files to `quarantine.bundle_files` so they can be fixed upstream."""
    return store.table("quarantine", "bundle_files").overwrite(
        bundles.get_skipped_files(files)
    )


class IncrementalIngest:
    """Loads each file exactly once, across repeated scans and interrupted runs.

    A run claims its files in `governance.loaded_files` before loading them. Each file is therefore
    loaded under the batch that claimed it, either by the original run or by a later one.
    """

    JOB = "ingest_new_files"

    def __init__(self, store: Store):
        self.store = store
        self.ledger = store.table("governance", "loaded_files")

    def run(self, files: DataFrame, clock: Clock) -> dict[str, dict | None]:
        """Load the files that have not been loaded yet.

        Returns load metrics by batch id for the current batch and any interrupted batches it resumed.
        """
        self.claim(files, clock)
        return {
            batch.run_id: batch.once("load", lambda: self.load(files, batch))
            for batch in self._claims()
            if batch.run_id == clock.batch_id or not batch.is_done("load")
        }

    def claim(self, files: DataFrame, clock: Clock) -> ProgressTracker:
        """Assign unclaimed files to the current batch, matching on path only.

        Each batch claims files only once; files that arrive afterwards need a later run time.
        """

        def record_new_paths() -> dict:
            new_df = files.filter(bundles.is_scanned()).select(
                "file_path", "modified_at"
            )
            if claimed_batch_ids := [batch.run_id for batch in self._claims()]:
                new_df = new_df.join(
                    self.ledger.read_loads(claimed_batch_ids), "file_path", "left_anti"
                )
            collector = MetricsCollector()
            new_df = collector.watch(
                new_df, files=F.count("*"), since=F.min(F.unix_seconds("modified_at"))
            )
            self.ledger.append(
                new_df.withColumn("batch_id", F.lit(clock.batch_id)), clock.batch_id
            )
            return {**collector.result(), "run_time": clock.ingestion_timestamp}

        batch = ProgressTracker(self.store, self.JOB, clock.batch_id)
        batch.once("claim", record_new_paths)
        return batch

    def load(self, files: DataFrame, batch: ProgressTracker) -> dict | None:
        """Write a batch's claimed files to bronze.

        Other files are pruned without being read. Above `MAX_NAMED_FILES`, pruning only covers
        files modified before the earliest claimed file.
        """
        claim = batch.result("claim")
        if not claim["files"]:
            log.info("batch %s has no new files", batch.run_id)
            return None
        paths_df = self.ledger.read_loads([batch.run_id]).select("file_path")
        if claim["files"] <= MAX_NAMED_FILES:
            path_hashes = paths_df.agg(
                F.listagg(F.xxhash64("file_path").cast("string"), ",")
            ).first()[0]
            file_filter = F.expr(f"xxhash64(file_path) IN ({path_hashes})")
        else:
            file_filter = F.col("modified_at") >= F.timestamp_seconds(
                F.lit(claim["since"])
            )
        claimed_df = filter_by_keys(
            files.filter(file_filter), paths_df, claim["files"], keep=True
        )
        return ingest(self.store, claimed_df, Clock.at(claim["run_time"]))

    def _claims(self) -> list[ProgressTracker]:
        return [
            run
            for run in ProgressTracker.history(self.store, self.JOB)
            if run.is_done("claim")
        ]
