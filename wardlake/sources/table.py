"""Parquet-backed tables whose writes can be safely interrupted and retried.

    <table>/part-*.parquet     base files from `overwrite` and `rewrite`
    <table>/load=<name>/       load partitions from `append`
    <table>/_changes/<n>-*/    change sets from `upsert`, until merged by `compact`
    <table>.staged/*/          staged data for an in-progress `rewrite`

Only `append` supports concurrent writers. All other writes require a single writer.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.operators.latest import latest_per_key
from wardlake.sources.folder import Folder
from wardlake.sources.literal import create_literal_df

log = logging.getLogger(__name__)

MAX_CHANGE_SETS = 32
READ_OPTIONS = {"recursiveFileLookup": "true"}

_COMPLETE = "_COMPLETE"
_APPLIED_MARKER = "_APPLIED"


class Table:
    """A Parquet table stored in `folder`. Upserts require a `key`.

    Compaction sorts rows by `sorted_by`, so filters on that column can skip most files.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str] = (), sorted_by: str | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.key = list(key)
        self.sorted_by = sorted_by
        self._changes = folder / "_changes"
        self._staging = Folder(self.spark, f"{folder.path}.staged")

    def exists(self) -> bool:
        return self.folder.exists() or self._staged() is not None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows, merging in any uncompacted upserts.

        Pass `schema` to avoid a schema inference job.
        """
        if staging_dir := self._staged():
            return self._scan([staging_dir], schema)
        change_sets = self._change_sets()
        if not change_sets:
            return self._scan([self.folder], schema)

        changes_df = self._scan(change_sets)
        data_fields = [
            field for field in changes_df.schema if not field.name.startswith("_")
        ]
        base_df = self._scan([self.folder], schema or StructType(data_fields))
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        unchanged_df = base_df.join(changes_df, join_condition, "left_anti")
        if len(change_sets) > 1:
            changes_df = latest_per_key(changes_df, self.key, ["_sequence"])
        return unchanged_df.unionByName(
            changes_df.filter(~F.col("_deleted")).select(base_df.columns)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return (
            self.read() if self.exists() else create_literal_df(self.spark, [], schema)
        )

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the rows appended under the given load IDs."""
        return self._scan([self.folder / f"load={load_id}" for load_id in load_ids])

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return the written rows.

        Rerun the job if it is interrupted. Use `rewrite` if `df` is derived from this table.
        """
        self._finish_stopped_rewrite()
        return self._write(df, self.folder)

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append `df` and return the written rows. Idempotent when `load_id` is given."""
        self._finish_stopped_rewrite()
        target_dir = (
            self.folder / f"load={load_id}" if load_id else self.folder.fresh("load=")
        )
        return self._write(df, target_dir)

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> DataFrame:
        """Atomically upsert or delete rows by key, and return the change set.

        Keys must be unique in `df`. Only these rows are written, so cost scales with the size of
        the change, not the table. Underscore-prefixed columns are kept only in the change set.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        self._finish_stopped_rewrite()
        sequence = len(self._change_sets()) + 1
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        change_set = self._changes.fresh(f"{sequence:06d}-")
        written_df = self._write(
            df.withColumns({"_sequence": F.lit(sequence), "_deleted": is_deleted}),
            change_set,
        )
        change_set.write_note(_COMPLETE)
        return written_df

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Replace the table with a DataFrame derived from it, and return the written rows.

        The data is staged first. `read` returns the old version until staging completes and the
        new version afterward, even if the job is interrupted.
        """
        self._finish_stopped_rewrite()
        with self._staging.workspace() as staging_dir:
            self._write(df, staging_dir)
            staging_dir.write_note(_COMPLETE)
            return self._apply(staging_dir, df.schema)

    def compact(self) -> None:
        """Merge any pending change sets into the base files."""
        self._finish_stopped_rewrite()
        if self._change_sets():
            self.rewrite(
                self.read().orderBy(self.sorted_by) if self.sorted_by else self.read()
            )

    def compact_if_due(self) -> None:
        """Compact once the table reaches `MAX_CHANGE_SETS`, to keep reads fast.

        This may replace files, so call it before reading the table to prepare an upsert.
        """
        self._finish_stopped_rewrite()
        if len(self._change_sets()) >= MAX_CHANGE_SETS:
            self.compact()

    def _scan(
        self, folders: Sequence[Folder], schema: StructType | None = None
    ) -> DataFrame:
        paths = [folder.path for folder in folders]
        return self.spark.read.load(paths, "parquet", schema, **READ_OPTIONS)

    def _write(self, df: DataFrame, folder: Folder) -> DataFrame:
        df.write.mode("overwrite").parquet(folder.path)
        return self._scan([folder], df.schema)

    def _change_sets(self) -> list[Folder]:
        return [
            folder
            for folder in self._changes.subfolders()
            if folder.has_note(_COMPLETE)
        ]

    def _staged(self) -> Folder | None:
        for folder in self._staging.subfolders():
            if folder.has_note(_COMPLETE) and not folder.has_note(_APPLIED_MARKER):
                return folder
        return None

    def _apply(
        self, staging_dir: Folder, schema: StructType | None = None
    ) -> DataFrame:
        written_df = self._write(self._scan([staging_dir], schema), self.folder)
        staging_dir.write_note(_APPLIED_MARKER)
        return written_df

    def _finish_stopped_rewrite(self) -> None:
        if staging_dir := self._staged():
            self._apply(staging_dir)
            log.warning(
                "finished a stopped rewrite; its copy in %s can be removed",
                staging_dir.path,
            )
