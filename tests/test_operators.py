"""Tests comparing distributed operators with brute-force results, covering hot keys and large-input code paths."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_rows_equal, rows
from tillstar.functions.columns import create_small_df
from tillstar.operators import quantiles
from tillstar.operators.components import connected_components
from tillstar.operators.intervals import count_events_in_intervals
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.operators.naive_bayes import SMOOTHING, classify
from tillstar.operators.ordering import numbered, compute_running_totals
from tillstar.operators.sampling import uniform_sample
from tillstar.operators.series import correlate_series
from tillstar.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, schema_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(7)


def largest_partition_fraction(df):
    sizes = [
        size for (size,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, chance, how, nulls_match):
    keys = [chance.choice([None, 3, chance.randrange(900)]) for _ in range(3000)]
    names = {key: f"name {key}" for key in [None, *range(0, 900, 3)]}
    lookup_df = create_small_df(
        spark, list(names.items()), schema_of(key=BIGINT, name=TEXT)
    )
    int_lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    left_df = create_small_df(
        spark, list(enumerate(keys)), schema_of(id=BIGINT, key=BIGINT)
    )

    joined_df = join_lookups(
        left_df, Lookup(int_lookup_df, ["key"], how, nulls_match), spread_by=["id"]
    )
    matches = names if nulls_match else names | {None: None}
    expected = [(index, key, matches.get(key)) for index, key in enumerate(keys)]
    assert rows(joined_df) == [row for row in expected if how == "left" or row[2]]


@pytest.mark.parametrize("hot_key", [5, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(40_000).withColumn(
        "key", when(col("id") < 20_000, hot_key).otherwise(col("id"))
    )
    lookup_df = spark.range(40_000).toDF("key").withColumn("value", col("key"))
    assert (
        largest_partition_fraction(
            join_lookups(skewed_df, Lookup(lookup_df, ["key"]), spread_by=["id"])
        )
        < 0.25
    )


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, chance):
    values = [chance.choice([50, chance.randrange(-100, 2**40)]) for _ in range(2000)]
    df = create_small_df(spark, [(value,) for value in values], schema_of(value=BIGINT))
    for num_partitions in (1, 13):
        with numbered(
            df.repartition(num_partitions), ["value"], "number", first=2**33
        ) as (result_df, count):
            assert count == len(values)
            assert rows(result_df, "number", "value") == list(
                enumerate(sorted(values), start=2**33)
            )


def test_row_numbering_spreads_duplicate_sort_keys_across_partitions(spark):
    skewed_df = spark.range(40_000, numPartitions=32).select(
        least("id", lit(10_000)).alias("value")
    )
    with numbered(skewed_df, ["value"], "number") as (result_df, _):
        assert largest_partition_fraction(result_df) < 0.25


def test_running_totals_respect_sort_order(spark, chance):
    amounts = [chance.randrange(-50, 100) for _ in range(1500)]
    df = create_small_df(
        spark, list(enumerate(amounts)), schema_of(id=BIGINT, amount=BIGINT)
    )
    result_df, totals = compute_running_totals(df, [desc("id")], total=col("amount"))
    assert rows(result_df, "id", "total") == list(
        enumerate(reversed(list(accumulate(reversed(amounts)))))
    )
    assert totals == {"total": sum(amounts)}


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="all_rows_sketched"),
        pytest.param({"MAX_VALUES_PER_TASK": 0}, id="ranked_in_slices"),
        pytest.param({"MIN_SKETCHED_ROWS": 3000}, id="sample_sketched"),
        pytest.param(
            {"MIN_SKETCHED_ROWS": 1, "BRACKET_ERRORS": 0.1}, id="brackets_that_miss"
        ),
    ],
)
def test_column_quantiles_are_exact_for_any_distribution(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(quantiles, name, limit)
    rng, size = np.random.default_rng(3), 30_002
    columns = {
        "long_tail": rng.lognormal(0, 4, size),
        "two_values": np.repeat([-1.0, 1e9], size // 2),
        "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.4),
        "rising": np.arange(size) / 7,
        "sparse": np.where(np.arange(size) < 4, 2.0 ** (np.arange(size) % 4), np.nan),
    }
    df = spark.createDataFrame(pa.table(columns))
    levels = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "near_median": 0.501,
        "p99": 0.99,
        "most": 1.0,
    }
    assert_rows_equal(
        rows(
            quantiles.compute_column_quantiles(df, list(columns), levels),
            "column_name",
            *levels,
        ),
        [
            (name, *np.nanquantile(values, list(levels.values())))
            for name, values in columns.items()
        ],
        tolerance=1e-12,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(-(2**40), 2**40), 400)
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[9], node) for node in star),
        pair,
        pair[::-1],
        (None, chain[0]),
        (1, 1),
    ]
    labels = dict(
        rows(
            connected_components(
                create_small_df(spark, edges, schema_of(a=BIGINT, b=BIGINT))
            )
        )
    )
    assert set(labels) == set(nodes)
    for component in (chain, star, pair):
        [label] = {labels[node] for node in component}
        assert label in component


def test_events_are_counted_in_every_containing_interval(spark, chance):
    def random_timestamp():
        micros = chance.choice(
            [0, chance.randrange(-3, 3), chance.randrange(-5_000_000, 5_000_000)]
        )
        return (
            None
            if chance.random() < 0.05
            else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
        )

    intervals = [
        (interval_id, random_timestamp(), random_timestamp())
        for interval_id in range(80)
    ]
    events = [(event_id, random_timestamp()) for event_id in range(2000)]
    counts_df = count_events_in_intervals(
        create_small_df(
            spark,
            intervals,
            schema_of(interval_id=BIGINT, start=TIMESTAMP, end=TIMESTAMP),
        ),
        create_small_df(spark, events, schema_of(event_id=BIGINT, at=TIMESTAMP)),
    )
    assert rows(counts_df) == [
        (interval_id, sum(start <= ts <= end for _, ts in events if ts))
        for interval_id, start, end in intervals
        if start and end and start <= end
    ]


def test_uniform_sample_has_exact_size_and_depends_only_on_rows_and_seed(spark):
    df = spark.range(9000).select(greatest("id", lit(2999)).alias("value"))
    sample = rows(uniform_sample(df, 1200, seed=1))
    assert sample == rows(uniform_sample(df.repartition(5), 1200, seed=1))
    assert sample != rows(uniform_sample(df, 1200, seed=2))
    value_counts = Counter(value for (value,) in sample)
    assert value_counts.total() == 1200
    assert value_counts.pop(2999) == pytest.approx(400, abs=60)
    assert set(value_counts.values()) == {1}
    assert sum(value >= 6000 for value in value_counts) == pytest.approx(400, abs=60)


def test_uniform_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    df = create_small_df(spark, [(1,), (1,), (None,), (2,)], schema_of(value=BIGINT))
    assert rows(uniform_sample(df, 10, seed=0)) == rows(df)


@pytest.mark.parametrize("series_per_block", [500, 3])
def test_each_pair_of_series_is_correlated_once(spark, chance, series_per_block):
    names = [
        "",
        "Z",
        "a",
        "\U0001f6d2",
        "Ａ",
        *(f"series {index}" for index in range(9)),
    ]
    series = {
        name: [chance.choice([0.0, chance.gauss(0, 9)]) for _ in range(20)]
        for name in names
    }
    series["flat"] = [0.1] * 20
    points = [
        (name, step, value)
        for name, values in series.items()
        for step, value in enumerate(values)
        if value
    ]
    df = create_small_df(spark, points, schema_of(name=TEXT, step=BIGINT, value=DOUBLE))
    result_df = correlate_series(df, series_per_block)
    expected = [
        (
            a,
            b,
            20,
            None if "flat" in (a, b) else np.corrcoef(series[a], series[b])[0, 1],
        )
        for a, b in combinations(sorted(series), 2)
    ]
    assert_rows_equal(rows(result_df), expected)


def test_sparse_naive_bayes_matches_dense_reference(spark, chance):
    vocab = [f"w{index}" for index in range(40)]
    examples = [
        (chance.sample(vocab, 2), chance.choice("aaaabbbccd")) for _ in range(90)
    ]
    docs = [
        [],
        ["unseen"],
        *(chance.sample(vocab, chance.randint(1, 3)) for _ in range(60)),
    ]
    priors = {
        label: size / len(examples)
        for label, size in sorted(Counter(label for _, label in examples).items())
    }

    def predict_dense(tokens):
        scores = {}
        for label, prior in priors.items():
            counts = [
                sum(word in doc and label == doc_label for doc, doc_label in examples)
                for word in tokens
            ]
            scores[label] = prior * math.prod(
                (count + SMOOTHING * prior) / prior for count in counts
            )
        best_label = max(scores, key=scores.get)
        return best_label, scores[best_label] / sum(scores.values())

    input_rows = [(index, ", ".join(doc).upper()) for index, doc in enumerate(docs)]
    result_df = classify(
        create_small_df(
            spark,
            [(" ".join(doc), label) for doc, label in examples],
            schema_of(text=TEXT, label=TEXT),
        ),
        create_small_df(spark, input_rows, schema_of(id=BIGINT, text=TEXT)),
    )
    assert_rows_equal(
        rows(result_df),
        [(index, *predict_dense(doc)) for index, doc in enumerate(docs)],
        tolerance=1e-7,
    )
