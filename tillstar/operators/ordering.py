"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and materialized, which keeps partition assignments stable across later failures.
Each partition is then processed independently, offset by the total of the preceding partitions. Only those
totals, one row per shuffle partition, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Context, localcontext
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillstar.functions.columns import array_literal
from tillstar.sources.scratch import materialize, temporary_table

PARTITION_ID = "_slice"

_POSITION = "_position"
_ORIGIN = "_origin"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with a 1-based rank in ``place``. The limit is applied before the window."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Materialize roughly equal range partitions, adding a ``PARTITION_ID`` that is non-decreasing in sort order."""
    return materialize(
        df.repartitionByRange(*order).withColumn(PARTITION_ID, spark_partition_id())
    )


@contextmanager
def numbered(
    df: DataFrame, order: SortOrder, name: str, first: int = 1
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the DataFrame with consecutive row numbers in column ``name``, along with its row count.

    Tied rows get adjacent numbers in arbitrary order. The source partition ID is added to the range key, so even
    a large set of duplicates is split across partitions. The result is only valid inside the ``with`` block.
    """
    indexed_df = (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*order, _ORIGIN)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                PARTITION_ID: spark_partition_id(),
                _POSITION: monotonically_increasing_id(),
            }
        )
        .drop(_ORIGIN)
    )
    with temporary_table(indexed_df) as materialized_df:
        offsets, totals = _compute_partition_offsets(
            materialized_df, {name: count("*")}
        )
        row_number = offsets[name] + col(_POSITION).bitwiseAND(_POSITION_MASK) + first
        yield materialized_df.withColumn(name, row_number).drop(
            PARTITION_ID, _POSITION
        ), totals[name]


def compute_running_totals(
    df: DataFrame, order: SortOrder, **amounts: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the DataFrame with an inclusive running total for each amount, and the grand totals by name.

    Amounts must not be null. Rows with equal sort keys are summed in arbitrary order.
    """
    partitioned_df = partition_by_range(df, order)
    agg_exprs = {name: F.sum(amount) for name, amount in amounts.items()}
    offsets, totals = _compute_partition_offsets(partitioned_df, agg_exprs)
    window = (
        Window.partitionBy(PARTITION_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: offsets[name] + expr.over(window) for name, expr in agg_exprs.items()
    }
    return partitioned_df.withColumns(running_totals).drop(PARTITION_ID), totals


def _compute_partition_offsets(
    partitioned_df: DataFrame, agg_exprs: Mapping[str, Column]
) -> tuple[dict[str, Column], dict[str, Any]]:
    """Return each aggregate's offset (its total over the partitions preceding a row's own) and its grand total."""
    subtotals_df = partitioned_df.groupBy(PARTITION_ID).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    subtotals = {row[PARTITION_ID]: row for row in subtotals_df.collect()}
    partition_ids = range(max(subtotals, default=-1) + 1)
    offsets, totals = {}, {}
    for name in agg_exprs:
        with localcontext(Context(prec=38)):
            prefix_sums = list(
                accumulate(
                    (
                        subtotals[index][name] if index in subtotals else 0
                        for index in partition_ids
                    ),
                    initial=0,
                )
            )
        offsets[name] = array_literal(prefix_sums, subtotals_df.schema[name].dataType)[
            col(PARTITION_ID)
        ]
        totals[name] = prefix_sums[-1]
    return offsets, totals
