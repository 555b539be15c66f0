"""Fixed-size sketches for approximate aggregation over a whole table.

Each scan task builds a sketch. Sketches are merged in two stages, first within task groups and then across them,
so even with a million tasks no merge handles more than about a thousand sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    lit,
    percentile,
    percentile_approx,
    spark_partition_id,
)

from tillstar.functions.columns import (
    column,
    array_literal,
    explode_structs,
    record,
    union_all,
)
from tillstar.schemas import DOUBLE

TASKS_PER_MERGE = 1024
# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_TASK_GROUP = "_task_group"


def group_by_task_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for the first merge stage. A task's rows share one task group, so only its sketches are shuffled."""
    return df.withColumn(
        _TASK_GROUP, floor(spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy(_TASK_GROUP, *keys)


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values of a bigint column."""
    return hll_sketch_agg(value, DISTINCT_SKETCH_BITS)


def approximate_top_k(df: DataFrame, most: int, max_items_tracked: int) -> DataFrame:
    """Return ``row_count`` and, per column, a ``top_<position>`` array of up to ``most`` items with approximate counts.

    The result has one row, or none if the input is empty.
    """
    names = [f"top_{position}" for position in range(len(df.columns))]
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
        for name in names
    ]
    partial_df = group_by_task_group(df.toDF(*names)).agg(
        count("*").alias("row_count"), *sketches
    )
    estimates = [
        expr(f"approx_top_k_estimate(approx_top_k_combine({name}), {most}) AS {name}")
        for name in names
    ]
    global_group = partial_df.withColumn(_TASK_GROUP, lit(0)).groupBy(_TASK_GROUP)
    return global_group.agg(F.sum("row_count").alias("row_count"), *estimates).drop(
        _TASK_GROUP
    )


def approximate_quantiles(
    df: DataFrame, levels: Iterable[float], rank_error: float
) -> DataFrame:
    """Return approximate ``quantiles`` and exact ``value_count``, ``min_value`` and ``max_value`` per double column.

    Columns are identified by ``position``. Each task group is summarised by evenly spaced quantiles, weighted by
    its size. The ``rank_error`` budget is split equally between the sketch and the spacing of those quantiles.
    For a column with no values, every statistic except the count is null.
    """
    num_steps = math.ceil(1 / rank_error)
    midpoints = array_literal(
        ((step + 0.5) / num_steps for step in range(num_steps)), DOUBLE
    )
    sketches = (
        record(
            position=position,
            size=count(value),
            low=F.min(value),
            high=F.max(value),
            steps=percentile_approx(value, midpoints, 2 * num_steps),
        )
        for position, value in enumerate(map(column, df.columns))
    )
    # Append an all-null row so that an empty table still produces a group.
    padded_df = union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
    partial_df = (
        group_by_task_group(padded_df)
        .agg(explode_structs(sketches))
        .withColumn("step", explode_outer("steps"))
    )
    return partial_df.groupBy("position").agg(
        call_function("div", F.sum("size"), lit(num_steps)).alias("value_count"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        percentile("step", array_literal(levels, DOUBLE), col("size")).alias(
            "quantiles"
        ),
    )
