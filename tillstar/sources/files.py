"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
# A local rename overwrites its target, so serialize the check-and-rename across this application's threads.
_RENAME_LOCK = threading.Lock()


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob_paths`` match, if any, without fetching the others from the JVM."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_temp_path(path: str) -> str:
    """Return a unique sibling path, prefixed with an underscore so that Spark's readers skip it."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"


def rename_if_absent(spark: SparkSession, source_path: str, target_path: str) -> bool:
    """Atomically rename a file or folder. Return False without changing anything if the target exists."""
    file_system, source = get_filesystem_and_path(spark, source_path)
    _, target = get_filesystem_and_path(spark, target_path)
    with _RENAME_LOCK:
        return not file_system.exists(target) and file_system.rename(source, target)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write a small text file. Return False without overwriting if the path exists."""
    temp_path = make_temp_path(path)
    file_system, hadoop_path = get_filesystem_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return rename_if_absent(spark, temp_path, path)
