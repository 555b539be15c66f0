"""Count the events in each of many time intervals without a range join.

An interval's count is the number of events up to its end minus the number before its start. Both come from
one running count over time, so the cost does not depend on how long the intervals are or how they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros, when

from tillstar.functions.columns import explode_structs, record, union_all
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.operators.ordering import compute_running_totals

MICROS_PER_BUCKET = 100_000

# On equal timestamps, starts sort before events and ends sort after them, making both bounds inclusive.
_START, _EVENT, _END = -1, 0, 1


def count_events_in_intervals(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``event_count`` for each ``interval_id``, with both bounds inclusive.

    ``intervals`` has a unique ``interval_id`` and the timestamps ``start`` and ``end``. Intervals with a null bound
    or with ``end`` before ``start`` are dropped. ``events`` has a unique ``event_id`` and the timestamp ``at``.
    """
    bounds = intervals.filter(col("start") <= col("end")).select(
        "interval_id",
        explode_structs(
            [
                record(at=unix_micros("start"), side=_START),
                record(at=unix_micros("end"), side=_END),
            ]
        ),
    )
    timeline = union_all(
        [bounds.withColumn("size", lit(0)), _count_events(events, bounds)]
    )
    running_counts, _ = compute_running_totals(
        timeline, ["at", "side", "interval_id"], seen=col("size")
    )
    return (
        running_counts.filter(col("side") != _EVENT)
        .groupBy("interval_id")
        .agg(F.sum(col("side") * col("seen")).alias("event_count"))
    )


def _floor_to_bucket(micros: Column) -> Column:
    return micros - pmod(micros, lit(MICROS_PER_BUCKET))


def _count_events(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count events per timestamp, or per bucket if the bucket has no interval bound and event order is irrelevant."""
    micros = unix_micros("at")
    bucketed = events.filter(micros.isNotNull()).select(
        "event_id", micros.alias("at"), _floor_to_bucket(micros).alias("tick")
    )
    boundary_buckets = bounds.select(
        _floor_to_bucket(col("at")).alias("tick"), lit(True).alias("is_cut")
    ).distinct()
    return (
        join_lookups(
            bucketed, Lookup(boundary_buckets, ["tick"]), spread_by=["event_id"]
        )
        .groupBy(when(col("is_cut"), col("at")).otherwise(col("tick")).alias("at"))
        .agg(lit(_EVENT).alias("side"), count("*").alias("size"))
    )
