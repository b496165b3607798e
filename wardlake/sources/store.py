"""Data lake storage layout: one directory per layer, with one subdirectory per table."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.sources import schemas
from wardlake.sources.folder import Folder
from wardlake.sources.literal import create_literal_df
from wardlake.sources.scratch import get_checkpoint_folder
from wardlake.sources.table import READ_OPTIONS, Table

# Primary keys of the tables that support upserts.
TABLE_KEYS = {
    "silver.patient": ("patient_id",),
    "silver.encounter": ("encounter_id",),
    "gold.patient_summary": ("patient_id",),
    "live.patient": ("patient_id",),
    "live.encounter_volume": ("year_month", "class_code"),
    "live.latest_labs": ("patient_id",),
    "live.stays": ("patient_id", "start_datetime"),
    "live.readmission_alerts": ("patient_id", "admitted_at"),
    "live.sensitive_access_hourly": ("hour_start", "user_name"),
}

# Sort columns of the tables that are queried by time range.
TABLE_SORT_COLUMNS = {
    "live.stays": "start_datetime",
    "live.readmission_alerts": "admitted_at",
}

# Pseudo resource type for bronze rows that record the ingestion status of each landing file.
RECEIPTS = "_receipts"


class Store:
    """Provides access to the tables under `root` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Return a new, empty store in the shared checkpoint directory."""
        return cls(spark, get_checkpoint_folder(spark).fresh("store_").path)

    def table(self, layer: str, name: str) -> Table:
        key_cols = TABLE_KEYS.get(f"{layer}.{name}", ())
        sort_col = TABLE_SORT_COLUMNS.get(f"{layer}.{name}")
        return Table(self.root / layer / name, key_cols, sort_col)

    def silver(self, entity: str, as_stored: bool = False) -> DataFrame:
        """Read a silver table with its declared schema, or its file schema if `as_stored`."""
        return self.table("silver", entity).read(
            None if as_stored else schemas.SILVER[entity]
        )

    def gold(self, name: str) -> DataFrame:
        return self.table("gold", name).read()

    def bronze_folder(self, resource_type: str) -> Folder:
        return self.root / "bronze" / f"type={resource_type}"

    def append_bronze(self, df: DataFrame, load_id: str) -> None:
        """Append rows to the bronze table for their resource type in a single pass.

        Earlier loads are unchanged, even if this load adds columns. No table is created for a
        type with no rows. Reusing a load ID overwrites its partitions, so retries are idempotent.
        """
        (
            df.withColumns({"type": F.col("resource_type"), "load": F.lit(load_id)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("type", "load")
            .parquet((self.root / "bronze").path)
        )

    def bronze(self, *resource_types: str, as_stored: bool = False) -> DataFrame:
        """Read the union of the bronze tables for the given resource types (default: all).

        `as_stored` merges the file schemas to include columns present in only some loads, which
        requires reading every Parquet footer. Otherwise the declared bronze schema is used.
        """
        folders = [self.bronze_folder(name) for name in resource_types] or [
            folder
            for folder in (self.root / "bronze").subfolders()
            if folder.name.startswith("type=") and folder.name != f"type={RECEIPTS}"
        ]
        return self._read_bronze(folders, as_stored)

    def bronze_load(self, load_id: str, *resource_types: str) -> DataFrame:
        """Read a single load's partitions for the given resource types."""
        folders = (
            self.bronze_folder(name) / f"load={load_id}" for name in resource_types
        )
        return self._read_bronze(folders, as_stored=False)

    def bronze_since(self, resource_type: str, batch_id: str) -> DataFrame:
        """Read a resource type's rows from `batch_id` onward, inclusive.

        Earlier batch partitions are pruned before their files are listed.
        """

        def is_earlier_batch(partition: Folder) -> bool:
            match = re.fullmatch(r"load=(\d{8}_\d{6})", partition.name)
            return bool(match) and match[1] < batch_id

        partitions = filterfalse(
            is_earlier_batch, self.bronze_folder(resource_type).subfolders()
        )
        return self._read_bronze(partitions, as_stored=False).filter(
            F.col("batch_id") >= batch_id
        )

    def _read_bronze(self, folders: Iterable[Folder], as_stored: bool) -> DataFrame:
        paths = [folder.path for folder in folders if folder.has_entries()]
        if not paths:
            return create_literal_df(self.spark, [], schemas.BRONZE)
        schema = None if as_stored else schemas.BRONZE
        return self.spark.read.load(
            paths, "parquet", schema, mergeSchema=True, **READ_OPTIONS
        )
