"""Tests that sketches stay within their error bounds when merged across task groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import plan_of, rows
from tillstar.analysis.summary import approximate_quartiles, numeric_summary
from tillstar.operators import sketches
from tillstar.quality.cardinality import (
    estimate_column_cardinality,
    find_frequent_values,
)


@pytest.fixture
def uneven(spark, monkeypatch):
    """Return sorted values skewed across four task groups. The first holds most values and the last only nulls."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    value_expr = "double(CASE WHEN id < 30000 OR id < 90000 AND id % 7 = 0 THEN id * id END) AS value"
    key_expr = "CASE WHEN id % 3 = 0 THEN 'everywhere' WHEN id >= 117000 THEN 'late' ELSE string(id) END AS key"
    return spark.range(120_000, numPartitions=12).selectExpr(value_expr, key_expr)


def test_preserves_scan_parallelism_and_limits_tasks_per_merge(uneven):
    task_groups = sketches.group_by_task_group(
        uneven.withColumn("task", spark_partition_id())
    )
    assert (
        rows(task_groups.agg(count_distinct("task").alias("tasks")), "tasks")
        == [(3,)] * 4
    )
    for summary_df in (
        approximate_quartiles(uneven),
        estimate_column_cardinality(uneven),
        find_frequent_values(uneven, ["key"]),
    ):
        assert ") Coalesce" not in plan_of(summary_df)


def test_quantiles_are_weighted_by_task_group_size(uneven):
    values = uneven.toArrow()["value"].drop_null().to_numpy()
    probabilities = np.linspace(0, 1, 41)
    actual = sketches.approximate_quantiles(
        uneven.select("value"), probabilities.tolist(), 0.002
    ).first()
    assert (actual.value_count, actual.min_value, actual.max_value) == (
        len(values),
        values[0],
        values[-1],
    )
    assert np.searchsorted(values, actual.quantiles) / len(values) == pytest.approx(
        probabilities, abs=0.002
    )
    assert rows(numeric_summary(uneven), "q1", "median", "q3") == [
        tuple(np.quantile(values, [0.25, 0.5, 0.75]))
    ]


def test_quartiles_are_exact_for_positive_and_negative_infinity(spark):
    df = spark.range(10_001).selectExpr("double(IF(id < 4730, '-inf', 'inf')) AS value")
    assert rows(numeric_summary(df), "value_count", "q1", "median", "q3") == [
        (10_001, -np.inf, np.inf, np.inf)
    ]


def test_cardinality_and_frequency_estimates_cover_all_task_groups(uneven):
    assert rows(estimate_column_cardinality(uneven)) == [
        ("key", 120_000, pytest.approx(78_002, rel=0.03)),
        ("value", 38_572, pytest.approx(38_572, rel=0.03)),
    ]
    assert rows(find_frequent_values(uneven, ["key"])) == [
        ("key", "everywhere", 120_000, pytest.approx(40_000, abs=120)),
        ("key", "late", 120_000, pytest.approx(2000, abs=120)),
    ]


def test_sketches_handle_empty_input(uneven):
    empty_df = uneven.filter("key = 'absent'")
    assert rows(approximate_quartiles(empty_df)) == [
        ("value", 0, None, None, None, None, None)
    ]
    assert rows(estimate_column_cardinality(empty_df)) == [
        ("key", 0, 0),
        ("value", 0, 0),
    ]
    assert rows(find_frequent_values(empty_df, ["key"])) == []
