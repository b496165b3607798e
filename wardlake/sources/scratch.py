"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from wardlake.session import is_local
from wardlake.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory.

    If none is configured, only local sessions fall back to a temporary directory. It is deleted
    on process exit because it contains copies of patient data.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="wardlake-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`, and also gives the planner accurate size
    statistics and enables column pruning downstream.
    """
    spark = rows.sparkSession
    path = get_checkpoint_folder(spark).fresh("rows-").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
