"""The six warehouse tables, and consistent snapshots of them.

Staging history can be much larger than the backlog, so staging is split into a queue and an archive. A load reads
only the queue, and either archives or requeues each pending row. A queue folder that also contains non-pending
rows is added to the archive without being rewritten, so reads of the archive ignore rows flagged as pending.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.schemas import FACTS, STAGING, TABLES, check_table_name, table_schema
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.store import Snapshot, TableStore, Transaction, written_by

STAGING_ARCHIVE = "staging_archive"
LAST_LOAD_NO = "last_load_no"


def is_pending() -> Column:
    """Return a predicate for staged rows awaiting a load. Rows with a null ``processed`` flag are not pending."""
    return col("processed").eqNullSafe(False)


class WarehouseSnapshot(Mapping[str, DataFrame]):
    """A mapping of the six table names to DataFrames, all pinned to the same commit."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        # Memoize reads so that each table's files are listed only once.
        self._read = cache(snapshot.read)

    def __getitem__(self, table: str) -> DataFrame:
        columns = TABLES[table].names
        return self.with_lineage(table).select(*columns)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def with_lineage(self, table: str) -> DataFrame:
        """Return a table including its lineage columns."""
        df = self._read(table)
        if table == STAGING and self.snapshot.folders[STAGING_ARCHIVE]:
            return df.unionByName(self._read(STAGING_ARCHIVE).filter(~is_pending()))
        return df

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, so that ``spark.sql`` can query this snapshot."""
        for table, df in self.items():
            df.createOrReplaceTempView(table)

    def pending(self) -> DataFrame:
        """Return the pending staged rows with lineage columns. The archive is not read."""
        return self._read(STAGING).filter(is_pending())

    @property
    def last_load_no(self) -> int:
        """The latest load number, or 0. Load numbers increase monotonically but are not consecutive."""
        return self.snapshot.marks.get(LAST_LOAD_NO, 0)

    def facts_loaded_after(self, load_no: int) -> DataFrame:
        """Return the facts loaded after ``load_no``, with lineage columns. Older folders are not read."""
        recent_folders = [
            folder
            for folder in self.snapshot.folders[FACTS]
            if written_by(folder) > load_no
        ]
        return self.snapshot.read(FACTS, recent_folders).filter(
            col("load_no") > load_no
        )


class Warehouse:
    """A sales star schema, with its staging table and job log, stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def initialise(self, external_paths: Mapping[str, str] | None = None) -> Warehouse:
        """Create any of the six tables that are missing. Existing tables are left unchanged.

        A new table is empty unless ``external_paths`` maps it to a Parquet dataset with its initial data.
        External files are read in place. The warehouse never modifies them, and they must remain immutable.
        """
        external_paths = external_paths or {}
        for table, path in external_paths.items():
            check_table_name(table)
            if not files.glob_paths(self.spark, path):
                raise FileNotFoundError(
                    f"there is nothing at {path} to start {table} from"
                )
        with self.store.transaction() as changes:
            for table in create_missing_tables(changes):
                if table in external_paths:
                    changes.add(
                        table, [files.qualify_path(self.spark, external_paths[table])]
                    )
        return self

    def exists(self) -> bool:
        """Return whether the warehouse has been initialised."""
        return STAGING in self.store.snapshot()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        with self.store.transaction() as changes:
            if STAGING not in changes.base:
                raise ValueError(
                    f"there is no warehouse at {self.store.root}; initialise it first"
                )
            yield changes

    def state(self) -> WarehouseSnapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return WarehouseSnapshot(self.store.snapshot())

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of one of the six tables. Any other name raises ``ValueError``."""
        check_table_name(table)
        return self.state()[table]


def create_missing_tables(changes: Transaction) -> list[str]:
    """Create any missing warehouse tables as empty tables, and return their names."""
    missing_tables = [table for table in TABLES if table not in changes.base]
    for table in missing_tables:
        changes.create(table, table_schema(table, lineage=True))
        changes.relies_on(table)
    changes.create(STAGING_ARCHIVE, table_schema(STAGING, lineage=True))
    return missing_tables


def remove_pending_rows(changes: Transaction, folders: Sequence[str]) -> None:
    """Remove the pending rows in the given queue folders from staging. Their other rows are kept in the archive."""
    changes.drop(STAGING, folders)
    changes.add(
        STAGING_ARCHIVE,
        changes.base.folders_with(
            STAGING, lambda df: df.filter(~is_pending()), folders
        ),
    )


def replace_pending(changes: Transaction, rows: DataFrame) -> None:
    """Replace the rows that were pending at the start of the transaction with ``rows``."""
    queue_folders = changes.base.folders[STAGING]
    run_concurrently(
        changes.store.spark,
        lambda: remove_pending_rows(changes, queue_folders),
        lambda: changes.append(STAGING, rows),
    )
