"""Read tables from a folder of Parquet files or datasets named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import DELIVERIES, DELIVERY, TABLES

_DECLARED_SCHEMAS = {**TABLES, DELIVERIES: DELIVERY}


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in the folder."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from the folder using its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[table])
        if table in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, table))
