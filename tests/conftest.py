"""Shared fixtures: a local Spark session, a per-test store and the sample extract paths."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from wardlake.session import build_session
from wardlake.sources.store import Store

pytest.register_assert_rewrite("tests.support")

# Thousands of tiny jobs run fastest with small buffers and a small JVM young generation.
SMALL_JOBS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.broadcast.blockSize": "128k",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SMALL_JOBS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def tiny_extract() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def extract() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
