"""Scratch space for intermediate results, in storage that survives executor loss."""

import tempfile
import uuid
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from venuepulse.runtime import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage without creating it. It is cleaned up when the application exits."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _app_scratch_folders:
        _app_scratch_folders[shared_folder] = filesystem.create_temporary_folder(
            spark, shared_folder
        )
    return f"{_app_scratch_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, so recovering from a lost executor takes only a re-read, and it gives downstream
    joins accurate size statistics.
    """
    spark = table.sparkSession
    path = new_scratch_folder(spark, "table")
    table.write.parquet(path)
    materialized_df = spark.read.schema(table.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files behind ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
