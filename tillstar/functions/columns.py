"""Helpers for columns and DataFrames whose names or values are only known at run time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, nanvl, split, struct
from pyspark.sql.types import ArrayType, DataType, StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of columns with the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def nan_to_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null so that both count as missing."""
    return nanvl(column(name).cast("double"), lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND, using a balanced tree to avoid deeply nested expressions on wide tables."""
    mid = len(conditions) // 2
    if mid:
        return all_of(conditions[:mid]) & all_of(conditions[mid:])
    return conditions[0] if conditions else lit(True)


def record(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any part is null."""
    return concat(*map(lit, parts))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return inline(array(*structs))


def array_literal(numbers: Iterable[Any], element_type: DataType) -> Column:
    """Build a constant array, sending the values to the JVM in one call regardless of length."""
    text = ",".join(map(str, numbers))
    return (split(lit(text), ",") if text else array()).cast(ArrayType(element_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return (df.withColumns(missing_columns) if missing_columns else df).to(schema)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so no Python worker is needed and Spark knows its size."""
    columns = [pa.array([row[index] for row in rows]) for index in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending a ``label_column`` that holds each one's mapping key."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
