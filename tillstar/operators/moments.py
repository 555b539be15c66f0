"""Sums of cross products of numeric columns, used for correlation and least squares.

The first scan computes each column's mean and range. The second multiplies the centred and scaled values,
which avoids overflow and preserves precision when a column's values are large relative to their spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    floor,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tillstar.functions.columns import column, record

# Maximum number of columns for which one aggregate per column pair fits whole-stage code generation.
MAX_COLUMNS_FOR_SUMS = 12

Number = int | float | Decimal


@dataclass(frozen=True)
class ColumnStats:
    """A column's minimum, mean and maximum. The bounds keep the column's type. All are None for an empty table."""

    low: Number | None
    mean: float | None
    high: Number | None

    @property
    def varies(self) -> bool:
        """Whether the column is finite and not constant."""
        return (
            self.low is not None and self.low < self.high and math.isfinite(self.span)
        )

    @property
    def span(self) -> float:
        """The column's range (maximum minus minimum)."""
        return float(self.high - self.low)

    def normalise(self, value: Column) -> Column:
        """Centre on the approximate mean and divide by the range. Return 0 for a constant or non-finite column."""
        if not self.varies:
            return lit(0.0)
        # Shift large integers and decimals towards zero before casting to double to avoid losing precision.
        offset = self.low if abs(self.low) > self.span else 0
        shifted_mean = min(
            max(self.mean - float(offset), float(self.low - offset)),
            float(self.high - offset),
        )
        return ((value - lit(offset)).cast("double") - shifted_mean) / self.span


def compute_column_stats(df: DataFrame) -> tuple[int, list[ColumnStats]]:
    """Return the row count and per-column statistics. Columns must be numeric and have no missing values."""
    agg_exprs = [
        record(low=F.min(value), mean=avg(value.cast("double")), high=F.max(value))
        for value in map(column, df.columns)
    ]
    row_count, *stats_rows = df.agg(count("*"), *agg_exprs).first()
    return row_count, [ColumnStats(*row) for row in stats_rows]


def compute_cross_products(df: DataFrame, column_stats: list[ColumnStats]) -> DataFrame:
    """Return one row whose ``products`` array holds a k x k matrix in row-major order.

    Entry (i, j) is the sum of products of columns i and j, each centred on its mean and scaled by its range.
    """
    num_cols = len(column_stats)
    normalised_df = df.select(
        *[
            stats.normalise(column(name)).alias(f"v{index}")
            for index, (name, stats) in enumerate(zip(df.columns, column_stats))
        ],
        lit(1.0).alias(f"v{num_cols}"),
    )
    gram_df = (
        _gram_by_sums(normalised_df)
        if num_cols <= MAX_COLUMNS_FOR_SUMS
        else _gram_by_blocks(normalised_df)
    )

    def get_entry(i: Column | int, j: Column | int) -> Column:
        return get("gram", lit(i * (num_cols + 1) + j).cast("int"))

    def centre_entry(flat_index: Column) -> Column:
        # The column of ones provides each column's sum, which corrects for the error in the approximate mean.
        i = floor(flat_index / num_cols)
        j = flat_index % num_cols
        return get_entry(i, j) - try_divide(
            get_entry(i, num_cols) * get_entry(j, num_cols),
            get_entry(num_cols, num_cols),
        )

    return gram_df.select(
        transform(sequence(lit(0), lit(num_cols * num_cols - 1)), centre_entry).alias(
            "products"
        )
    )


def _gram_by_sums(df: DataFrame) -> DataFrame:
    # Symmetric entries use the same expression, so Spark computes them once.
    indexes = range(len(df.columns))
    entries_sql = ", ".join(
        f"sum(v{min(i, j)} * v{max(i, j)})" for i in indexes for j in indexes
    )
    return df.agg(expr(f"array({entries_sql})").alias("gram"))


def _gram_by_blocks(df: DataFrame) -> DataFrame:
    num_cols = len(df.columns)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            block = np.column_stack([values.to_numpy() for values in batch.columns])
            gram += block.T @ block
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_sums_df = df.mapInArrow(compute_partial_gram, "cell bigint, part double")
    totals_df = partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total"))
    return totals_df.agg(
        sort_array(collect_list(struct("cell", "total")))["total"].alias("gram")
    )
