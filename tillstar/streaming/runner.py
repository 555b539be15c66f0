"""Helpers to read folders as streams and to configure and start streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillstar.session import changed_settings
from tillstar.sources.csv import read_csv_lines

HOURLY = "1 hour"
# By default Spark skips files more than a week older than the newest one, which could drop late deliveries.
MAX_FILE_AGE = "36500d"

# Per-customer or per-sale state outgrows the heap, so keep it in RocksDB with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger (fixed interval or ``availableNow``) for a streaming query.

    The shuffle partition count is fixed on the query's first run. ``partitions`` overrides the session's value.
    """

    checkpoint: str
    interval: str = HOURLY
    until_caught_up: bool = False
    partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, as a failure replays the last batch."""
        trigger = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.interval}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
        )
        # The query copies the session's settings on start, so they can be restored immediately afterwards.
        with _QUERY_START_LOCK, changed_settings(
            df.sparkSession, self._settings(df.sparkSession)
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        return settings


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under a folder, using the given schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from existing and new CSV files under a folder."""
    return read_csv_lines(_create_stream_reader(spark, files_per_batch), folder)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit_options)
