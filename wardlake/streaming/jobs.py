"""Streaming jobs. Each starts writing an input stream to the store and returns the query.

No job uses a watermark, so late records are never dropped and the final tables are independent
of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.bronze import bundles
from wardlake.bronze.ingest import IncrementalIngest, warn_of_unparsable_files
from wardlake.clock import Clock
from wardlake.functions.clinical import KEY_LABS, risk_flags
from wardlake.functions.times import iso_text, utc_hour, utc_month, format_utc
from wardlake.gold.labs import get_latest_key_labs
from wardlake.gold.population import aggregate_by_month_and_class
from wardlake.governance.audit import DELETE, SENSITIVE_LAYERS, WRITE
from wardlake.model.features import FeatureEncoding, missing_feature_count
from wardlake.model.registry import ModelRegistry
from wardlake.model.scoring import DECISION_THRESHOLD, SCORE_COLUMN, score
from wardlake.operators.projection import alias_columns
from wardlake.silver import parse
from wardlake.silver.load import LOAD_TIMESTAMP_COLUMN
from wardlake.sources.landing import read_hidden_files, stream_landing
from wardlake.streaming.dedup import deduplicate_stream
from wardlake.streaming.runner import StreamRunner

WORKLIST_TABLE = "risk_worklist"
HIDDEN_FILES_POLL_SECONDS = 60


def ingest_bundles(runner: StreamRunner, files: DataFrame) -> StreamingQuery:
    """Append landing files to bronze with the micro-batch timestamp, which is stable on replay."""
    now = F.current_timestamp()
    bronze_df = bundles.build_bronze_rows(
        bundles.parse_bundles(files.filter(bundles.is_scanned())),
        ingestion_timestamp=iso_text(now),
        batch_id=format_utc(now, "yyyyMMdd_HHmmss"),
    )

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        runner.store.append_bronze(batch_df, load_id)
        warn_of_unparsable_files(runner.store, load_id)

    return runner.start("bronze", bronze_df, append_batch)


def follow_landing(runner: StreamRunner, source: str) -> StreamingQuery:
    """Run `ingest_bundles` on a landing directory and block until the query terminates.

    File streams skip names that start with a dot or an underscore, so those bundles are polled
    separately and each is ingested once in batch mode.
    """
    spark, last_checksum = runner.store.spark, None
    query = ingest_bundles(runner, stream_landing(spark, source))
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(HIDDEN_FILES_POLL_SECONDS)
        hidden_df = read_hidden_files(spark, source).filter(bundles.is_scanned())
        if (
            paths_checksum := hidden_df.agg(F.bit_xor(F.xxhash64("file_path"))).first()[
                0
            ]
        ) != last_checksum:
            IncrementalIngest(runner.store).run(hidden_df, Clock.current())
            last_checksum = paths_checksum
    return query


def silver_observations(runner: StreamRunner, bronze: DataFrame) -> StreamingQuery:
    """Deduplicate Observations by raw JSON and append them to `silver.observation`.

    Replaces the batch load. State holds a 32-byte digest per observation, not the full record.
    """
    hashed_df = bronze.withColumn("digest", F.unhex(F.sha2("raw_json", 256)))
    parsed_df = parse.observations(
        hashed_df, carried=(*parse.LINEAGE_COLUMNS, "digest")
    )
    deduped_df = deduplicate_stream(parsed_df, "digest").drop("digest")
    table = runner.store.table("silver", "observation")
    return runner.start(
        "observation",
        deduped_df.withColumn(LOAD_TIMESTAMP_COLUMN, F.now()),
        table.append,
    )


def current_patients(runner: StreamRunner, bronze: DataFrame) -> StreamingQuery:
    """Maintain each patient's latest version in `live.patient`, regardless of arrival order."""
    return runner.keep_current("patient", parse.current_patients(bronze))


def encounter_volume(runner: StreamRunner, encounters: DataFrame) -> StreamingQuery:
    """Maintain row and distinct encounter counts by month and class in `live.encounter_volume`.

    Streaming does not support exact distinct aggregations, so the deduplicated encounters are
    unioned with all rows and counted separately.
    """
    projected_df = encounters.select("start_datetime", "class_code", "encounter_id")
    with_id_df = projected_df.filter(F.col("encounter_id").isNotNull())
    distinct_df = deduplicate_stream(
        with_id_df.withColumn("month", utc_month("start_datetime")),
        "month",
        "class_code",
        "encounter_id",
    ).drop("month")
    combined_df = projected_df.withColumn("is_new", F.lit(False)).union(
        distinct_df.withColumn("is_new", F.lit(True))
    )
    counts_df = aggregate_by_month_and_class(
        combined_df,
        encounter_count=F.count_if(~F.col("is_new")),
        distinct_encounters=F.count_if("is_new"),
    )
    return runner.keep_current("encounter_volume", counts_df)


def latest_labs(runner: StreamRunner, observations: DataFrame) -> StreamingQuery:
    """Maintain each patient's latest key labs and derived risk flags in `live.latest_labs`."""
    labs_df = get_latest_key_labs(observations).withColumns(risk_flags(KEY_LABS))
    return runner.keep_current("latest_labs", labs_df)


def sensitive_access(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Aggregate bronze and silver access by user and hour into `live.sensitive_access_hourly`."""
    hourly_df = (
        events.filter(F.col("schema_name").isin(*SENSITIVE_LAYERS))
        .groupBy(utc_hour("event_timestamp").alias("hour_start"), "user_name")
        .agg(
            *alias_columns(
                access_count=F.count("*"),
                change_count=F.count_if(F.upper("action").isin(WRITE, DELETE)),
                rows_touched=F.sum(F.coalesce("row_count", F.lit(0))),
            )
        )
    )
    return runner.keep_current("sensitive_access_hourly", hourly_df)


def risk_worklist(
    runner: StreamRunner,
    features: DataFrame,
    trees: DataFrame,
    encoding: FeatureEncoding,
) -> StreamingQuery:
    """Append patients with a predicted readmission to `live.risk_worklist`.

    The model is pinned when the stream first starts. Restarts reuse the pinned model and ignore
    the one passed in, so all worklist scores remain comparable.
    """
    registry = ModelRegistry(runner.store)
    if not registry.has(WORKLIST_TABLE):
        registry.save(WORKLIST_TABLE, trees, encoding)
    model = registry.load(WORKLIST_TABLE)
    encoded_df = model.encoding.apply(
        features, missing_feature_count().alias("filled_features")
    )
    at_risk_df = (
        score(encoded_df, model.forest)
        .filter(F.col(SCORE_COLUMN) >= DECISION_THRESHOLD)
        .select("patient_id", SCORE_COLUMN, "filled_features")
    )
    return runner.start(
        WORKLIST_TABLE, at_risk_df, runner.store.table("live", WORKLIST_TABLE).append
    )
