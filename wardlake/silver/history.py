"""Patient demographics history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.governance.tags import annotate
from wardlake.operators.latest import latest_per_key
from wardlake.operators.projection import alias_columns
from wardlake.silver.parse import LINEAGE_COLUMNS, parse_patient_versions
from wardlake.sources.extract import Source
from wardlake.sources.store import Store


def build_patient_history(bronze_df: DataFrame) -> DataFrame:
    """Return one row per patient and validity period with unchanged demographics.

    Each ingestion run is deduplicated with the same rule as the silver load, so a patient's window
    partition has at most one row per run. A period spans `valid_from` to `valid_to`, which is null
    for the current record. Reverting to earlier values starts a new period.
    """
    versions_df = parse_patient_versions(bronze_df)
    tracked_columns = versions_df.drop(
        "patient_id", "source_file", *LINEAGE_COLUMNS
    ).columns
    deduplicated_df = latest_per_key(
        versions_df, ["patient_id", "ingestion_timestamp"], ["source_file"]
    )

    patient_window = Window.partitionBy("patient_id").orderBy("ingestion_timestamp")
    previous = F.col("before")
    change_exprs = (
        F.when(previous.isNotNull() & ~F.col(name).eqNullSafe(previous[name]), name)
        for name in tracked_columns
    )
    scd_columns = alias_columns(
        version=F.row_number().over(patient_window),
        valid_from=F.col("ingestion_timestamp"),
        valid_to=F.lead("ingestion_timestamp").over(patient_window),
    )
    return (
        deduplicated_df.withColumn(
            "before", F.lag(F.struct(*tracked_columns)).over(patient_window)
        )
        .withColumn("changed_columns", F.concat_ws(",", *change_exprs))
        .filter(previous.isNull() | (F.col("changed_columns") != ""))
        .select("patient_id", *scd_columns, "changed_columns", *tracked_columns)
    )


def publish_patient_history(store: Store, source: Source) -> DataFrame:
    """Overwrite `silver.patient_history`, whose personal columns are tagged as a patient's are."""
    history_df = annotate(build_patient_history(source.bronze("Patient")), "patient")
    return store.table("silver", "patient_history").overwrite(history_df)
