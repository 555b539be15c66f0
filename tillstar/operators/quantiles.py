"""Exact quantiles for datasets of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead counts
the values, ranks them by cumulative count and selects the two on either side of each target position.
Quantiles are linearly interpolated at the zero-based position (n - 1) * p.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    floor,
    get,
    pmod,
    posexplode,
    try_divide,
    when,
)

from tillstar.functions.columns import (
    all_of,
    nan_to_null,
    column,
    array_literal,
    create_small_df,
)
from tillstar.operators.joins import equi_join
from tillstar.operators.ordering import PARTITION_ID, partition_by_range
from tillstar.operators.sketches import approximate_quantiles
from tillstar.schemas import BIGINT, DOUBLE, TEXT, schema_of

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = (
    "value_count",
    "missing_count",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
)

# The sketch's maximum relative rank error, and the number of evenly spaced steps at which it is queried.
SKETCH_ERROR, SKETCH_STEPS = 0.002, 1000
MIN_SKETCHED_ROWS = 100_000
MIN_SAMPLE_FRACTION = 0.01
# Margin of the quantile bounds, in standard errors. At five, about one interval in two million misses its quantile.
BRACKET_ERRORS = 5
# Maximum number of distinct values per column to rank in a single task.
MAX_VALUES_PER_TASK = 1_000_000

_ANY_BIGINT = "decimal(19, 0)"
_SHARE = "decimal(10, 9)"


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    whole: bool = False,
) -> DataFrame:
    """Return one row per numeric column with its counts, minimum, mean, maximum and requested quantiles.

    Null and NaN count as missing. A sketch of a sample gives bounds for each quantile. A full scan then groups
    by value only within those bounds and aggregates the rest into ranges, so only a few percent are shuffled.
    Sampling affects the cost but never the result: if a quantile is out of bounds, the scan is retried with wider ones.

    If ``whole`` is set, statistics are computed exactly, without casting to double, and rounded down to a bigint.
    """
    values = [
        column(name).cast(BIGINT) if whole else nan_to_null(name) for name in columns
    ]
    numeric_df = df.select(
        *[value.alias(f"v{position}") for position, value in enumerate(values)]
    )
    row_count = numeric_df.count() if columns else 0
    stats_by_position = (
        _compute_exact_stats(numeric_df, row_count, levels) if row_count else {}
    )
    stat_types = dict.fromkeys(
        ["min_value", "mean", "max_value", *levels], BIGINT if whole else DOUBLE
    )
    rows = []
    for position, name in enumerate(columns):
        stats = stats_by_position.get(position, {"value_count": 0})
        rows.append(
            (
                name,
                stats["value_count"],
                row_count - stats["value_count"],
                *map(stats.get, stat_types),
            )
        )
    schema = schema_of(
        column_name=TEXT, value_count=BIGINT, missing_count=BIGINT, **stat_types
    )
    return create_small_df(df.sparkSession, rows, schema)


def compute_group_quantiles(
    counts: DataFrame, group: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the statistics of ``compute_column_quantiles`` per group, for any number of groups of any size.

    ``counts`` has one row per group and ``value``, with its frequency in ``weight``. A null ``value``
    represents missing values.
    """
    value, weight = col("value"), col("weight")
    return (
        _rank_across_partitions(counts, group)
        .groupBy(*group)
        .agg(
            F.max("value_count").alias("value_count"),
            (F.sum(weight) - F.max("value_count")).alias("missing_count"),
            F.min(value).cast("double").alias("min_value"),
            try_divide(
                F.sum(value * weight).cast("double"), F.max("value_count")
            ).alias("mean"),
            F.max(value).cast("double").alias("max_value"),
            *_interpolate_quantiles(levels),
        )
    )


def _compute_exact_stats(
    numeric_df: DataFrame, row_count: int, levels: Mapping[str, float]
) -> dict[int, dict[str, Any]]:
    """Return the statistics of each column with non-null values, keyed by column position."""
    sample_fraction = min(max(MIN_SKETCHED_ROWS / row_count, MIN_SAMPLE_FRACTION), 1.0)
    sketch_levels = (step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    sketches = sorted(
        approximate_quantiles(
            numeric_df.sample(sample_fraction, seed=0), sketch_levels, SKETCH_ERROR
        ).collect()
    )
    errors = BRACKET_ERRORS
    while True:
        bounds = [
            bound
            for sketch in sketches
            for p in sorted(levels.values())
            for bound in _estimate_quantile_bounds(sketch, p, errors)
        ]
        estimated_candidates = (
            row_count
            * len(levels)
            * 2
            * _rank_error_margin(row_count * sample_fraction, errors)
        )
        rank_fn = (
            _rank_within_groups
            if estimated_candidates <= MAX_VALUES_PER_TASK
            else _rank_across_partitions
        )
        stats_rows = _summarise_runs(
            rank_fn(_build_value_runs(numeric_df, bounds, len(levels)), ["position"]),
            levels,
        ).collect()
        if not any(row.missed for row in stats_rows):
            return {row.position: row.asDict() for row in stats_rows}
        errors *= 4


def _rank_error_margin(sample_size: float, errors: float) -> float:
    """Return the relative rank error margin: the sketch error plus ``errors`` standard errors of the sample."""
    return SKETCH_ERROR + errors / (2 * math.sqrt(sample_size))


def _estimate_quantile_bounds(
    sketch: Row, level: float, errors: float
) -> tuple[float, float]:
    if not sketch.value_count:
        return -math.inf, math.inf
    margin = _rank_error_margin(sketch.value_count, errors)
    quantiles = sketch.quantiles
    low = math.floor((level - margin) * SKETCH_STEPS)
    high = math.ceil((level + margin) * SKETCH_STEPS)
    return quantiles[low] if low > 0 else -math.inf, (
        quantiles[high] if high < SKETCH_STEPS else math.inf
    )


def _build_value_runs(
    numeric_df: DataFrame, bounds: Sequence[float], num_intervals: int
) -> DataFrame:
    """Group each column's values into runs from ``value`` to ``highest``, with their count and ``total``.

    Within a quantile's bounding interval, each distinct value is a run. All values between two intervals form one run.
    """
    number = col("number")
    bounds_array = array_literal(bounds, DOUBLE)
    column_bounds = [
        get(bounds_array, col("position") * (2 * num_intervals) + index)
        for index in range(2 * num_intervals)
    ]
    lower_bounds = column_bounds[::2]
    upper_bounds = column_bounds[1::2]
    intervals_below = sum((number > high).cast("int") for high in upper_bounds)
    candidate_value = coalesce(
        *[
            when(number.between(low, high), number)
            for low, high in zip(lower_bounds, upper_bounds)
        ]
    )
    return (
        numeric_df.select(
            posexplode(array(*numeric_df.columns)).alias("position", "number")
        )
        .filter(number.isNotNull())
        .groupBy(
            "position",
            intervals_below.alias("brackets_below"),
            candidate_value.alias("if_inside"),
        )
        .agg(
            F.min(number).alias("value"),
            F.max(number).alias("highest"),
            F.count("*").alias("weight"),
            F.sum(
                number.cast(_ANY_BIGINT)
                if numeric_df.schema[0].dataType == BIGINT
                else number
            ).alias("total"),
        )
    )


def _summarise_runs(ranked_df: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    """Aggregate runs into per-column statistics, setting ``missed`` if a target rank is in a run of unequal values."""
    cumulative_count = col("up_to")
    has_multiple_values = col("value") < col("highest")
    target_ranks = [(col("value_count") - 1) * level for level in levels.values()]
    is_unused = all_of(
        [
            (cumulative_count <= floor(rank))
            | (cumulative_count - col("weight") > ceil(rank))
            for rank in target_ranks
        ]
    )
    total = F.sum("total")
    count = F.sum("weight")
    is_integral = ranked_df.schema["value"].dataType == BIGINT
    return ranked_df.groupBy("position").agg(
        count.alias("value_count"),
        F.min("value").alias("min_value"),
        (
            call_function("div", total - pmod(total, count), count)
            if is_integral
            else total / count
        ).alias("mean"),
        F.max("highest").alias("max_value"),
        *_interpolate_quantiles(levels, is_integral),
        bool_or(has_multiple_values & ~is_unused).alias("missed"),
    )


def _non_null_weight() -> Column:
    return F.sum(when(col("value").isNotNull(), col("weight")).otherwise(0))


def _rank_within_groups(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``up_to``, the inclusive cumulative count of values within the group, and the group's ``value_count``."""
    group_window = Window.partitionBy(*group)
    return counts.withColumns(
        {
            "up_to": _non_null_weight().over(group_window.orderBy("value")),
            "value_count": _non_null_weight().over(group_window),
        }
    )


def _rank_across_partitions(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rank values like ``_rank_within_groups``, but distribute large groups across partitions."""
    partitioned_df = partition_by_range(counts, [*group, "value"])
    group_window = Window.partitionBy(*group)
    offsets_df = (
        partitioned_df.groupBy(*group, PARTITION_ID)
        .agg(_non_null_weight().alias("inside"))
        .select(
            *group,
            PARTITION_ID,
            (
                F.sum("inside").over(group_window.orderBy(PARTITION_ID)) - col("inside")
            ).alias("before"),
            F.sum("inside").over(group_window).alias("value_count"),
        )
    )
    local_cumulative_count = _non_null_weight().over(
        Window.partitionBy(*group, PARTITION_ID).orderBy("value")
    )
    joined_df = equi_join(
        partitioned_df, offsets_df, [*group, PARTITION_ID], "inner", nulls_match=True
    )
    return joined_df.withColumn("up_to", col("before") + local_cumulative_count)


def _interpolate_quantiles(
    levels: Mapping[str, float], whole: bool = False
) -> list[Column]:
    """Build one aggregate expression per quantile that interpolates between ranked values."""
    value = col("value").cast(_ANY_BIGINT if whole else DOUBLE)
    cumulative_count = col("up_to")
    quantiles = []
    for name, level in levels.items():
        position = (col("value_count") - 1) * level
        lower = F.min(when(cumulative_count > floor(position), value))
        upper = F.min(when(cumulative_count > ceil(position), value))
        fraction = F.max(position - floor(position)).cast(_SHARE if whole else DOUBLE)
        interpolated = when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )
        quantiles.append(
            (floor(interpolated).cast(BIGINT) if whole else interpolated).alias(name)
        )
    return quantiles
