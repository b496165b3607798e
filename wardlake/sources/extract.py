"""Reader for extracts: flat directories with one `<table>.parquet` per input table.

Each package's `queries` module runs its jobs on an extract. Jobs write all output to a scratch
store, so the extract itself stays read-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clock import Clock
from wardlake.session import map_in_parallel
from wardlake.sources import schemas
from wardlake.sources.folder import Folder
from wardlake.sources.store import Store
from wardlake.sources.streams import stream_files

# The as-of time of an extract. Ages and lookback windows are calculated relative to it.
EXTRACT_CLOCK = Clock.at("2025-01-01T00:00:00+00:00")

TABLES = {
    "bundle_files": schemas.BUNDLE_FILES,
    "bronze_resources": schemas.BRONZE,
    **{f"silver_{entity}": schema for entity, schema in schemas.SILVER.items()},
    "cohort_features": schemas.COHORT_FEATURES,
    "model_trees": schemas.MODEL_TREES,
    "access_events": schemas.ACCESS_EVENTS,
    "group_members": schemas.GROUP_MEMBERS,
}


class Extract:
    """Extract reader with the same read interface as `Store`, so jobs accept either as a source."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = Folder(spark, data_dir)

    def read(self, table_name: str, as_stored: bool = False) -> DataFrame:
        """Read a table with its declared schema, or with the file schema if `as_stored` is set."""
        schema = None if as_stored else TABLES[table_name]
        return self.spark.read.load(
            f"{self.root.path}/{table_name}.parquet", "parquet", schema
        )

    def stream(self, table_name: str) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        return stream_files(
            self.spark, f"{self.root.path}/{table_name}[.]parquet", TABLES[table_name]
        )

    def bundle_files(self) -> DataFrame:
        return self.read("bundle_files")

    def bronze(self, *resource_types: str, as_stored: bool = False) -> DataFrame:
        df = self.read("bronze_resources", as_stored)
        return (
            df.filter(F.col("resource_type").isin(*resource_types))
            if resource_types
            else df
        )

    def silver(self, entity: str, as_stored: bool = False) -> DataFrame:
        return self.read(f"silver_{entity}", as_stored)

    def copy_silver(self, *entities: str) -> Store:
        """Copy silver tables to a new scratch store, for jobs that modify them in place."""
        store = Store.scratch(self.spark)
        map_in_parallel(
            self.spark,
            lambda entity: store.table("silver", entity).overwrite(self.silver(entity)),
            entities,
        )
        return store


Source = Store | Extract
