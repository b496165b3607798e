"""Test data builders and DataFrame assertion helpers.

All patients, names, record numbers and users built by the tests are synthetic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.clock import Clock, parse_instant
from wardlake.sources import schemas
from wardlake.sources.extract import TABLES
from wardlake.sources.folder import Folder
from wardlake.sources.literal import create_literal_df

CLOCK = Clock.at("2025-01-01")
LINEAGE = {
    "ingestion_timestamp": "2024-06-01T00:00:00+00:00",
    "batch_id": "20240601_000000",
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def at(text: str | None) -> datetime | None:
    return parse_instant(text) if text else None


def silver(spark: SparkSession, entity: str, rows: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, ({**LINEAGE, **row} for row in rows), schemas.SILVER[entity]
    )


def make_stay(patient: str, start: str | None, end: str | None, **fields) -> dict:
    period = {"start_datetime": at(start), "end_datetime": at(end)}
    return {"patient_id": patient, "class_code": "IMP", **period, **fields}


def make_resource(resource_type: str, patient: str = "p1", **fields) -> dict:
    if resource_type == "Patient":
        return {"resourceType": resource_type, "id": patient, **fields}
    subject = {"reference": f"urn:uuid:{patient}"}
    return {"resourceType": resource_type, "id": "r1", "subject": subject, **fields}


def make_bronze_row(document: dict | str, **columns) -> dict:
    """Build a bronze row from a FHIR resource, or from raw text and an explicit `resource_type`."""
    if isinstance(document, str):
        return {**LINEAGE, "source_file": "a.json", "raw_json": document, **columns}
    defaults = {
        "resource_type": document["resourceType"],
        "resource_id": document.get("id"),
    }
    return make_bronze_row(json.dumps(document), **{**defaults, **columns})


def bronze(spark: SparkSession, *items: dict) -> DataFrame:
    """Build a bronze DataFrame from FHIR resources or `make_bronze_row` results."""
    rows = (item if "raw_json" in item else make_bronze_row(item) for item in items)
    return create_literal_df(spark, rows, schemas.BRONZE)


def make_bundle(*resources: dict) -> str:
    entries = [{"resource": resource} for resource in resources]
    return json.dumps({"resourceType": "Bundle", "entry": entries})


def make_bundle_files(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    rows = (
        {"file_path": path, "content": content, "modified_at": at("2024-12-01")}
        for path, content in contents.items()
    )
    return create_literal_df(spark, rows, schemas.BUNDLE_FILES)


def write_rows(path: Path, rows: Iterable[Mapping], schema: str) -> None:
    """Write rows to one Parquet file. Omitted columns are null unless defaulted by `LINEAGE`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(
        pa.Table.from_pylist([{**LINEAGE, **row} for row in rows], arrow_schema), path
    )


def write_extract(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an extract with the given rows and return its path. Unspecified tables are empty."""
    for name, schema in TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_landing_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files to a landing folder and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def stopped_before_note(name: str, after: int = 0):
    """Inject and expect a crash just before the metadata file `name` is written.

    The first `after` writes of that file succeed.
    """
    original_write_note = Folder.write_note
    write_counter = count()

    def write_or_raise(folder: Folder, file_name: str, text: str = "") -> None:
        if file_name == name and next(write_counter) >= after:
            raise Stop(file_name)
        original_write_note(folder, file_name, text)

    with patch.object(Folder, "write_note", write_or_raise), pytest.raises(Stop):
        yield


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_sort_key
    )


def index_by_key(df: DataFrame, key: str) -> dict:
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records), f"{key} is not unique"
    return {row[key]: row for row in records}


def _sort_key(row: Iterable) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (0,) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.astimezone(timezone.utc) == right.astimezone(timezone.utc)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with each extract table registered as a view of the same name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes there are none.
        connection.sql(
            f"FROM read_parquet('{files}', can_have_nan = true)"
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(values(df), expected.fetchall())


def rank_based_roc_auc(labels: Iterable, scores: Iterable) -> float:
    is_positive = np.array(list(labels), bool)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    return float(
        (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~is_positive).sum()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
