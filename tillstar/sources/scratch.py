"""Intermediate tables on the cluster's shared storage, where they survive executor loss.

All data goes to one folder under ``spark.checkpoint.dir``, created on first use and deleted when the
application exits. In local mode the setting is optional and defaults to the system temp directory.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_APP_FOLDER_NAME = f"tillstar-{uuid4().hex}"
_created_folders: set[str] = set()
_SETUP_LOCK = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and deleted when the application exits."""
    with _SETUP_LOCK:
        folder = f"{_get_shared_folder(spark).rstrip('/')}/{_APP_FOLDER_NAME}"
        if folder not in _created_folders:
            file_system, hadoop_path = files.get_filesystem_and_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _created_folders.add(folder)
    return f"{folder}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so its rows are stable and its size is known."""
    return _write_and_read(df, scratch_path(df.sparkSession, "table"), df.sparkSession)


@contextmanager
def temporary_table(
    df: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Use for jobs that run repeatedly in one application.

    A micro-batch's session has adaptive query execution disabled; pass another session as ``reader``.
    """
    path = scratch_path(df.sparkSession, "table")
    try:
        yield _write_and_read(df, path, reader or df.sparkSession)
    finally:
        file_system, hadoop_path = files.get_filesystem_and_path(df.sparkSession, path)
        file_system.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return reader.read.schema(df.schema).parquet(path)
