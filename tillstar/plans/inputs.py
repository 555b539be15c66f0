"""Load input tables and create sandbox warehouses for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import CALENDAR
from tillstar.sources.parquet import read_table, table_path
from tillstar.sources.scratch import scratch_path
from tillstar.warehouse.calendar import build_calendar
from tillstar.warehouse.tables import Warehouse


def load_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Load the named tables from a single warehouse snapshot.

    If the folder is not a warehouse, read its ``<table>.parquet`` files and use the default calendar.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        snapshot = warehouse.state()
        return {name: snapshot[name] for name in names}
    return {
        name: (
            build_calendar(spark)
            if name == CALENDAR
            else read_table(spark, folder, name)
        )
        for name in names
    }


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Return the tables from ``load_tables`` as a list, in the requested order."""
    return list(load_tables(spark, folder, *names).values())


def create_sandbox_warehouse(
    spark: SparkSession, folder: str, *names: str
) -> Warehouse:
    """Create a warehouse in scratch space from an existing warehouse or the named ``<table>.parquet`` files.

    No files are copied, and changes to the sandbox do not affect the source folder.
    """
    root = scratch_path(spark, "warehouse")
    source = Warehouse(spark, folder)
    if source.exists():
        source.store.branch(root)
        return Warehouse(spark, root)
    return Warehouse(spark, root).initialise(
        {name: table_path(folder, name) for name in names}
    )
