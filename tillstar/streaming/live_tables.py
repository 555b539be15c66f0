"""Stored tables that are incrementally updated from a streaming aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tillstar.sources.store import Snapshot, TableStore
from tillstar.streaming.runner import Schedule

MAX_VERSIONS = 24

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per key, updated through upserts.

    An upsert appends only the changed rows, and reads select the latest row per key. The table is compacted
    every ``MAX_VERSIONS`` upserts, which also bounds the number of stored rows per key.
    """

    name: str
    keys: Sequence[str]

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key. The table exists only after its stream's first micro-batch."""
        return self._newest(store.snapshot()).drop(_VERSION_COLUMN)

    def upsert(self, store: TableStore, updates_df: DataFrame) -> None:
        """Insert or update rows using null-safe key matching. This operation is idempotent."""
        with store.transaction() as txn:
            txn.relies_on(self.name)
            txn.append(
                self.name, updates_df.withColumn(_VERSION_COLUMN, lit(txn.number))
            )
            if len(txn.preview().folders[self.name]) > MAX_VERSIONS:
                txn.replace(self.name, self._newest(txn.preview()))

    def follow(
        self, totals: DataFrame, store: TableStore, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation on each micro-batch."""
        return schedule.start(
            totals, lambda batch_df, _: self.upsert(store, batch_df), mode="update"
        )

    def _newest(self, snapshot: Snapshot) -> DataFrame:
        df = snapshot.read(self.name)
        if len(snapshot.folders[self.name]) == 1:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
