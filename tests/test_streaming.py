"""Check that streaming jobs match batch results with out-of-order data and recover from failures."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stop,
    assert_matches_sql,
    at,
    make_bundle,
    write_landing_files,
    read_rows,
    make_resource,
    settings,
    make_stay,
    values,
    write_extract,
    write_rows,
)
from wardlake.bronze.queries import ingest_bundles_to_bronze
from wardlake.clock import Clock
from wardlake.gold import sql as gold_sql
from wardlake.model import sql as model_sql
from wardlake.model.features import FeatureEncoding
from wardlake.silver import sql as silver_sql
from wardlake.silver.load import LOAD_TIMESTAMP_COLUMN
from wardlake.silver.parse import LINEAGE_COLUMNS
from wardlake.sources.extract import TABLES, Extract
from wardlake.sources.landing import stream_landing
from wardlake.sources.streams import stream_files
from wardlake.streaming import alerts, jobs, queries, sql
from wardlake.streaming.runner import StreamRunner


class CrashingRunner(StreamRunner):
    """Runner that forces a replay by failing after a micro-batch write, before Spark commits it."""

    def start(self, name, rows, sink, mode="append"):
        def write_and_fail(batch_df, load_id):
            sink(batch_df, load_id)
            raise Stop

        return super().start(name, rows, write_and_fail, mode)


class FileStreamSource:
    """Streaming source backed by a folder that receives batches of a table's rows as Parquet."""

    def __init__(self, store, table: str):
        self.store, self.schema = store, TABLES[table]
        self.folder = Path(store.root.path).with_name("feed")

    def deliver(self, rows, job, runner_cls=StreamRunner) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.glob('*')))}.parquet",
            rows,
            self.schema,
        )
        stream_df = stream_files(self.store.spark, str(self.folder), self.schema)
        job(runner_cls(self.store), stream_df).awaitTermination()

    def deliver_shuffled_with_a_stop(self, rows, job) -> None:
        random.Random(2).shuffle(rows)
        self.deliver(rows[0::3], job)
        with pytest.raises(StreamingQueryException, match="Stop"):
            self.deliver(rows[1::3], job, CrashingRunner)
        self.deliver(rows[2::3], job)


STREAMING_TABLES = {
    "patient": (
        jobs.current_patients,
        "bronze_resources",
        silver_sql.PATIENTS_WITH_VERSION_COUNT,
    ),
    "encounter_volume": (
        jobs.encounter_volume,
        "silver_encounter",
        gold_sql.ENCOUNTER_VOLUME_WITH_DISTINCT,
    ),
    "latest_labs": (jobs.latest_labs, "silver_observation", gold_sql.LATEST_LABS),
    alerts.ALERTS_TABLE: (
        alerts.readmission_alerts,
        "silver_encounter",
        gold_sql.READMISSION_ALERTS,
    ),
    "sensitive_access_hourly": (
        jobs.sensitive_access,
        "access_events",
        sql.SENSITIVE_ACCESS_HOURLY,
    ),
}


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_streaming_tables_match_batch_results(store, extract, name, monkeypatch):
    monkeypatch.setattr("wardlake.sources.table.MAX_CHANGE_SETS", 2)
    job, source_table, reference_sql = STREAMING_TABLES[name]
    FileStreamSource(store, source_table).deliver_shuffled_with_a_stop(
        read_rows(extract, source_table), job
    )
    assert_matches_sql(store.table("live", name).read(), reference_sql, extract)


def test_observations_are_deduplicated_across_micro_batches(store, tiny_extract):
    rows = read_rows(tiny_extract, "bronze_resources") * 3
    FileStreamSource(store, "bronze_resources").deliver_shuffled_with_a_stop(
        rows, jobs.silver_observations
    )
    observations_df = store.silver("observation").drop(
        *LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN
    )
    assert_matches_sql(observations_df, silver_sql.DISTINCT_OBSERVATIONS, tiny_extract)


def test_worklist_reuses_initial_model_across_restarts(spark, store, tiny_extract):
    source = Extract(spark, tiny_extract)
    trees_df = source.read("model_trees")
    encoding = FeatureEncoding.fit(source.read("cohort_features"))
    model_versions = iter([trees_df, trees_df.limit(1), trees_df.limit(1)])

    def start_worklist_job(runner, features_df):
        return jobs.risk_worklist(runner, features_df, next(model_versions), encoding)

    rows = read_rows(tiny_extract, "cohort_features")
    FileStreamSource(store, "cohort_features").deliver_shuffled_with_a_stop(
        rows, start_worklist_job
    )
    worklist_df = store.table("live", jobs.WORKLIST_TABLE).read()
    assert_matches_sql(worklist_df, model_sql.RISK_WORKLIST, tiny_extract)


def test_late_records_update_and_retract_alerts(store):
    deliver = partial(
        FileStreamSource(store, "silver_encounter").deliver,
        job=alerts.readmission_alerts,
    )

    def get_active_alerts():
        return values(
            store.table("live", alerts.ALERTS_TABLE).read(),
            "admitted_at",
            "days_to_readmit",
        )

    deliver(
        [make_stay("p", "2024-01-01", "2024-01-05"), make_stay("p", "2024-01-20", None)]
    )
    assert get_active_alerts() == [(at("2024-01-20"), 15)]
    deliver([make_stay("p", "2024-01-01", "2024-01-08")])
    assert get_active_alerts() == [(at("2024-01-20"), 12)]
    deliver([make_stay("p", "2024-01-10", None)])
    assert get_active_alerts() == [(at("2024-01-10"), 2)]


def test_alerts_for_long_and_overlapping_stays_match_batch_results(store, tmp_path):
    rng = random.Random(4)
    source = FileStreamSource(store, "silver_encounter")
    stays = []
    for _ in range(600):
        start = at("2023-01-01") + timedelta(hours=60 * rng.randrange(200))
        end = start + timedelta(days=rng.choice([-3, 0, 2, 9, 29, 200]))
        discharge = str(end) if rng.randrange(6) else None
        stays.append(make_stay(f"p{rng.randrange(80)}", str(start), discharge))
    for batch in (stays[:450], stays[450:530], stays[530:], []):
        source.deliver(batch, alerts.readmission_alerts)
    full_extract = write_extract(tmp_path / "whole", silver_encounter=stays)
    alerts_df = store.table("live", alerts.ALERTS_TABLE).read()
    assert_matches_sql(alerts_df, gold_sql.READMISSION_ALERTS, full_extract)


def test_small_batch_skips_scanning_historical_stays_and_alerts(spark, store):
    deliver = partial(
        FileStreamSource(store, "silver_encounter").deliver,
        job=alerts.readmission_alerts,
    )
    days = [str(at("2005-01-01") + timedelta(days=20 * index)) for index in range(360)]
    deliver([make_stay("p", day, day) for day in days[:-2]])
    for name in ("stays", alerts.ALERTS_TABLE):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            store.table("live", name).compact()
        files = Path(store.table("live", name).folder.path).glob("*.parquet")
        *older_files, _ = sorted(
            files, key=lambda file: max(pq.read_table(file)[1].to_pylist())
        )
        assert len(older_files) == 3
        # Deliberately corrupt each older file's first page so only its Parquet footer is readable.
        for file in older_files:
            file.write_bytes(b"PAR1" + b"\xff" * 40 + file.read_bytes()[44:])
            file.with_name(f".{file.name}.crc").unlink()

    for day in days[-2:]:
        deliver([make_stay("p", day, day)])
    recent_df = (
        store.table("live", alerts.ALERTS_TABLE)
        .read()
        .filter(f"admitted_at >= '{days[-3]}'")
    )
    assert values(recent_df, "admitted_at", "days_to_readmit") == [
        (at(day), 20) for day in days[-3:]
    ]


def test_streaming_ingestion_matches_batch_ingestion(spark, tiny_extract):
    columns = ("resource_type", "resource_id", "raw_json", "source_file")
    streamed_df = queries.stream_ingest_bundles(spark, tiny_extract)
    batch_df = ingest_bundles_to_bronze(spark, tiny_extract)
    assert values(streamed_df, *columns) == values(batch_df, *columns)


def test_landing_files_are_ingested_exactly_once(spark, store, tmp_path):
    def run_ingestion(runner_cls, contents):
        files_df = stream_landing(
            spark, write_landing_files(tmp_path / "landing", contents)
        )
        jobs.ingest_bundles(runner_cls(store), files_df).awaitTermination()

    # The second file is deliberately truncated.
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_ingestion(
            CrashingRunner,
            {"a b.json": make_bundle(make_resource("Patient", "a")), "bad.json": "{"},
        )
    run_ingestion(StreamRunner, {"c.json": make_bundle(make_resource("Patient", "c"))})
    bronze_df = store.bronze()
    assert values(bronze_df, "source_file", "resource_id") == [
        ("a b.json", "a"),
        ("c.json", "c"),
    ]
    for timestamp, batch_id in values(bronze_df, "ingestion_timestamp", "batch_id"):
        assert Clock.at(timestamp).batch_id == batch_id
