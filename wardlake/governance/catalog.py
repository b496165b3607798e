"""Register stored tables in the session catalog so SQL and BI tools can query them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.clock import Clock
from wardlake.functions.fhir import CORE_TYPES
from wardlake.gold.patients import patient_summary
from wardlake.gold.publish import GOLD_TABLES
from wardlake.governance.grants import (
    ANALYSTS,
    HIDDEN_FROM_ANALYSTS,
    LAYERS,
    OWNERS,
    get_reader_groups,
)
from wardlake.governance.masking import mask
from wardlake.governance.tags import get_personal_columns
from wardlake.operators.projection import alias_columns, union_all
from wardlake.session import map_in_parallel
from wardlake.sources.extract import Source
from wardlake.sources.folder import Folder
from wardlake.sources.schemas import ENTITIES
from wardlake.sources.store import Store
from wardlake.sources.table import READ_OPTIONS

MODEL_TABLES = ("readmission_scores", "patient_risk_factors")

_BRONZE_TYPES = {resource_type.lower(): resource_type for resource_type in CORE_TYPES}
_TABLES = {
    "bronze": (*_BRONZE_TYPES,),
    "silver": ENTITIES,
    "gold": GOLD_TABLES + MODEL_TABLES,
}


class Catalog:
    """Registers a store's tables as `<prefix><layer>.<table>`.

    The tables are external: they point to the store's folders, and dropping one removes no data.
    A prefix lets several stores share a catalog.
    """

    def __init__(self, store: Store, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(f"a schema name cannot start with {prefix!r}")
        self.spark = store.spark
        self.store = store
        self.prefix = prefix

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.`{table}`"

    def register_all(self) -> DataFrame:
        """Register stored tables missing from the catalog and return the store's inventory."""
        for layer in LAYERS:
            self._create_schema(layer)
        stored_tables = [
            (layer, table)
            for layer, tables in _TABLES.items()
            for table in tables
            if layer == "bronze" or self.store.table(layer, table).exists()
        ]

        def register_and_describe(table_ref: tuple[str, str]) -> DataFrame:
            self.register(*table_ref)
            return self.describe(*table_ref)

        return union_all(
            map_in_parallel(self.spark, register_and_describe, stored_tables)
        )

    def register(self, layer: str, table: str) -> DataFrame:
        """Register a table if it is missing and read it back through the catalog.

        The catalog reads a table's base files directly, so upserts are compacted into them first.
        """
        if layer == "bronze":
            folder = self.store.bronze_folder(_BRONZE_TYPES[table])
            df = self.store.bronze(_BRONZE_TYPES[table], as_stored=True)
            folder.create()
        else:
            stored_table = self.store.table(layer, table)
            stored_table.compact()
            folder = stored_table.folder
            df = stored_table.read()
        self._create_table(layer, table, folder, df.schema)
        return self.spark.table(self.name(layer, table))

    def describe(self, layer: str, table: str) -> DataFrame:
        """Return one row with the catalog table's owner, analyst read access and row count."""
        name = self.name(layer, table)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        return self.spark.table(name).agg(
            *alias_columns(
                schema_name=F.lit(layer),
                table_name=F.lit(table),
                owner_group=F.lit(properties["owner_group"]),
                analysts_can_read=F.lit(
                    ANALYSTS in properties["reader_groups"].split(",")
                ),
                row_count=F.count("*"),
            )
        )

    def publish_analyst_summary(self, source: Source, clock: Clock) -> DataFrame:
        """Build the view `analysts.patient_summary` from masked patients, and return it."""
        masked_patients = mask(source.silver("patient"), "patient")
        summary = patient_summary(
            masked_patients,
            source.silver("condition"),
            source.silver("encounter"),
            clock.today,
        )
        table = "analyst_patient_summary"
        self.store.table("gold", table).overwrite(summary.drop(*HIDDEN_FROM_ANALYSTS))
        self.register("gold", table)

        view_name = self.name(ANALYSTS, "patient_summary")
        self._create_schema(ANALYSTS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} {_format_table_properties([ANALYSTS], [])}"
            f" AS SELECT * FROM {self.name('gold', table)}"
        )
        return self.spark.table(view_name)

    def _create_schema(self, layer: str) -> None:
        location = (self.store.root / layer).uri
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION {{location}}",
            location=location,
        )

    def _create_table(
        self, layer: str, table: str, folder: Folder, schema: StructType
    ) -> None:
        name = self.name(layer, table)
        catalog = self.spark.catalog
        self._create_schema(layer)
        if catalog.tableExists(name):
            if self._location(name) != folder.uri:
                raise ValueError(
                    f"the name {name} is taken by a table outside this store"
                )
            # An overwrite may have changed the schema. Dropping an external table keeps its files.
            if self.spark.table(name).schema != schema:
                self.spark.sql(f"DROP TABLE {name}")
        if not catalog.tableExists(name):
            catalog.createTable(name, folder.uri, "parquet", schema, **READ_OPTIONS)
        properties = _format_table_properties(
            get_reader_groups(layer, table), get_personal_columns(schema)
        )
        self.spark.sql(f"ALTER TABLE {name} SET {properties}")
        catalog.refreshTable(name)

    def _location(self, name: str) -> str | None:
        """Return the table's location URI, or None if it is not an external table."""
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        metadata = {key: value for key, value, _ in metadata_rows}
        is_external = metadata.get("Type") == "EXTERNAL"
        return Folder(self.spark, metadata["Location"]).uri if is_external else None


def _format_table_properties(reader_groups: list[str], pii_columns: list[str]) -> str:
    properties = {
        "owner_group": [OWNERS],
        "reader_groups": reader_groups,
        "pii_columns": pii_columns,
    }
    pairs = (f"'{name}' = '{','.join(values)}'" for name, values in properties.items())
    return f"TBLPROPERTIES ({', '.join(pairs)})"
