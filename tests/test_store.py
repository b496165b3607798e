"""Check that tables and run records stay consistent across job retries and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import Stop, bronze, make_resource, stopped_before_note, values
from wardlake.session import map_in_parallel
from wardlake.sources.literal import create_literal_df
from wardlake.sources.progress import ProgressTracker
from wardlake.sources.scratch import (
    CHECKPOINT_SETTING,
    get_checkpoint_folder,
    materialize,
)
from wardlake.sources.table import Table

INITIAL_ROWS = [(None, 0), ("a", 1), ("b", 2)]
DOUBLED_ROWS = [(None, 0), ("a", 2), ("b", 4)]


def rows(spark, pairs):
    records = ({"key": key, "value": value} for key, value in pairs)
    return create_literal_df(spark, records, "key string, value int")


def double_values(table: Table):
    return table.read().withColumn("value", F.col("value") * 2)


@pytest.fixture
def table(spark, store) -> Table:
    table = Table(store.root / "things", ["key"])
    table.overwrite(rows(spark, INITIAL_ROWS))
    return table


def test_overwrite_replaces_schema(spark, table):
    table.overwrite(spark.range(1))
    assert table.read().columns == ["id"]


def test_append_with_load_id_is_idempotent(spark, table):
    for load_id in ("monday", "monday", None, None):
        table.append(rows(spark, [("c", 3)]), load_id)
    assert values(table.read()) == INITIAL_ROWS + [("c", 3)] * 3


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, table):
    table.upsert(rows(spark, [("a", 10), ("c", 30), (None, 5)]))
    table.upsert(rows(spark, [("c", 3), ("b", None)]), delete_where=F.isnull("value"))
    expected = [(None, 5), ("a", 10), ("c", 3)]
    assert values(table.read()) == expected
    table.compact()
    assert values(spark.read.parquet(table.folder.path)) == expected


def test_upsert_raises_without_table_key(spark, store):
    with pytest.raises(ValueError, match="no key"):
        store.table("gold", "keyless").upsert(rows(spark, INITIAL_ROWS))


def test_interrupted_upsert_leaves_table_unchanged(spark, table):
    with stopped_before_note("_COMPLETE"):
        table.upsert(rows(spark, [("a", 10)]))
    table.upsert(rows(spark, [("c", 3)]))
    assert values(table.read()) == [*INITIAL_ROWS, ("c", 3)]


def test_rewrite_interrupted_during_staging_preserves_old_rows(table):
    with stopped_before_note("_COMPLETE"):
        table.rewrite(double_values(table))
    assert values(table.read()) == INITIAL_ROWS


def test_rewrite_interrupted_during_file_replacement_recovers_new_rows(
    spark, table, monkeypatch
):
    def fail_after_partial_write(self, *_):
        rows(spark, [("half", 0)]).write.mode("overwrite").parquet(self.folder.path)
        raise Stop

    with monkeypatch.context() as patcher, pytest.raises(Stop):
        patcher.setattr(Table, "_apply", fail_after_partial_write)
        table.rewrite(double_values(table))
    assert values(table.read()) == DOUBLED_ROWS
    table.append(rows(spark, [("c", 3)]))
    assert values(table.read()) == [*DOUBLED_ROWS, ("c", 3)]


def test_completed_rewrite_removes_staged_files(table):
    assert values(table.rewrite(double_values(table))) == DOUBLED_ROWS
    assert not list(Path(f"{table.folder.path}.staged").rglob("*.parquet"))


def test_bronze_schema_evolution_adds_column_without_rewriting_files(spark, store):
    store.append_bronze(bronze(spark, make_resource("Patient", "old")), "first")
    old_files = set(store.bronze().inputFiles())
    incoming_df = bronze(
        spark, make_resource("Patient", "new"), make_resource("Condition")
    )
    store.append_bronze(incoming_df.withColumn("sender", F.lit("lab")), "second")
    assert old_files < set(store.bronze().inputFiles())
    patients_df = store.bronze("Patient", as_stored=True)
    assert values(patients_df, "resource_id", "sender") == [
        ("new", "lab"),
        ("old", None),
    ]
    assert not store.bronze_folder("Encounter").exists()
    assert store.bronze("Encounter").isEmpty()


def test_completed_step_is_not_rerun(store):
    assert ProgressTracker(store, "job", "1").once("step", lambda: {"rows": 3}) == {
        "rows": 3
    }
    assert ProgressTracker(store, "job", "1").once("step", pytest.fail) == {"rows": 3}
    assert ProgressTracker(store, "job", "2").once("step", lambda: None) is None
    assert [run.run_id for run in ProgressTracker.history(store, "job")] == ["1", "2"]


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(get_checkpoint_folder(spark).name in path for path in files)


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_map_in_parallel_waits_for_all_jobs_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark, lambda n: row_counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(row_counts) == [3, 6]
