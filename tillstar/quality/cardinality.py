"""Estimate column cardinality and frequent values, using sketches to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from tillstar.functions.columns import column, explode_structs, record, union_all
from tillstar.operators.sketches import (
    group_by_task_group,
    distinct_sketch,
    approximate_top_k,
)

# The sketch's count error is at most 3.5 n / counters, so this many counters per frequent value keep the
# error under a tenth of the frequency threshold. Reporting from slightly below the threshold avoids false negatives.
_COUNTERS_PER_FREQUENT_VALUE = 40
_REPORT_THRESHOLD_RATIO = 0.8


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count (about 1% relative error)."""
    # Hash values to support every data type and to count empty strings, which the sketch would skip.
    hashes = {
        name: when(column(name).isNotNull(), xxhash64(column(name)))
        for name in df.columns
    }
    partial_aggs = [
        record(size=count(value), sketch=distinct_sketch(value)).alias(name)
        for name, value in hashes.items()
    ]
    column_stats = (
        record(
            column_name=name,
            value_count=coalesce(F.sum(column(name)["size"]), lit(0)),
            approx_distinct=hll_sketch_estimate(hll_union_agg(column(name)["sketch"])),
        )
        for name in df.columns
    )
    return group_by_task_group(df).agg(*partial_aggs).agg(explode_structs(column_stats))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a column's non-null values, with approximate counts.

    There are no false negatives, but values above two thirds of ``min_share`` may also be returned.
    """
    return union_all(_find_frequent_in_column(df, name, min_share) for name in columns)


def _find_frequent_in_column(df: DataFrame, name: str, min_share: float) -> DataFrame:
    values = df.select(column(name).cast("string").alias("value")).filter(
        col("value").isNotNull()
    )
    return (
        approximate_top_k(
            values,
            math.ceil(2 / min_share),
            math.ceil(_COUNTERS_PER_FREQUENT_VALUE / min_share),
        )
        .select(
            col("row_count").alias("value_count"),
            inline("top_0").alias("key_value", "approx_count"),
        )
        .filter(
            col("approx_count")
            >= _REPORT_THRESHOLD_RATIO * min_share * col("value_count")
        )
        .select(
            lit(name).alias("column_name"), "key_value", "value_count", "approx_count"
        )
    )
