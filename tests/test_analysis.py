"""Test statistics against NumPy reference results and on degenerate inputs where they are undefined."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, rows
from tillstar import analyse
from tillstar.analysis.correlation import complete_cases, correlation_matrix
from tillstar.analysis.regression import fit_least_squares
from tillstar.analysis.robust import fit_huber_regression
from tillstar.analysis.scatter import compute_residuals, point_density
from tillstar.analysis.summary import (
    approximate_quartiles,
    date_summary,
    value_counts,
    numeric_summary,
)
from tillstar.analysis.trend import fit_linear_trend, trend_band
from tillstar.functions.columns import create_small_df
from tillstar.functions.student_t import exact_critical_value
from tillstar.plans.analysis import queries
from tillstar.plans.inputs import tables
from tillstar.schemas import DATE, DOUBLE, TABLES, schema_of

NAN, INF = float("nan"), float("inf")


def make_double_df(spark, values, names="xy"):
    return create_small_df(
        spark, [list(row) for row in values], schema_of(**dict.fromkeys(names, DOUBLE))
    )


def read_finite_metrics(folder, *names):
    values = pd.read_parquet(
        f"{folder}/store_metrics.parquet", columns=list(names)
    ).to_numpy(float)
    return values[np.isfinite(values).all(axis=1)].T


def reference_huber_fit(x, y):
    coeffs = np.polyfit(x, y, 1)
    threshold = 1.345 / 0.6745 * np.median(np.abs(y - np.polyval(coeffs, x)))
    for _ in range(3000):
        coeffs = np.polyfit(
            x,
            y,
            1,
            w=np.sqrt(
                threshold / np.maximum(np.abs(y - np.polyval(coeffs, x)), threshold)
            ),
        )
    return len(x), threshold, *coeffs


def test_quartiles_interpolate_and_nan_counts_as_missing(spark):
    df = make_double_df(spark, [(1, NAN), (2, None), (4, None), (8, None), (NAN, None)])
    assert rows(numeric_summary(df)) == [
        ("x", 4, 1, 1, 1.75, 3, 3.75, 5, 8),
        ("y", 0, 5, *[None] * 6),
    ]


def test_infinities_are_included_in_summary_but_excluded_from_fit(spark):
    df = make_double_df(spark, [(-INF, 0), (1, 1), (2, 3), (3, 5), (INF, 9)])
    assert rows(numeric_summary(df), "min_value", "median", "max_value")[0] == (
        -INF,
        2,
        INF,
    )
    assert complete_cases(df).count() == 5
    assert [row[2:] for row in rows(correlation_matrix(df))] == [
        (5, 1),
        (5, None),
        (5, None),
        (5, 1),
    ]
    assert_rows_equal(rows(fit_linear_trend(df)), [(3, 2, -1, 1)])


def test_correlation_is_invariant_to_offsets_beyond_double_precision(spark):
    df = spark.range(50).select(
        (col("id") % 7).alias("x"), (col("id") % 7 + col("id") % 3).alias("y")
    )
    shifted = df.select(
        (col("x") + 2**62).alias("x"), (col("y") - lit(Decimal("1e25"))).alias("y")
    )
    assert_rows_equal(rows(correlation_matrix(shifted)), rows(correlation_matrix(df)))


def test_wide_table_correlation_matches_numpy(spark):
    values = np.random.default_rng(1).normal(size=(300, 30)).cumsum(axis=1)
    names = [f"c{index}" for index in range(30)]
    expected = [
        (names[a], names[b], 300, value)
        for (a, b), value in np.ndenumerate(np.corrcoef(values.T))
    ]
    assert_rows_equal(
        rows(correlation_matrix(make_double_df(spark, values * 1e200, names))), expected
    )


def test_correlation_is_null_for_one_complete_row_and_empty_for_one_column(spark):
    df = make_double_df(spark, [(1, 2), (None, 3)])
    assert (
        rows(correlation_matrix(df), "complete_rows", "correlation") == [(1, None)] * 4
    )
    assert correlation_matrix(df.select("x")).isEmpty()


def test_fit_is_null_for_constant_x(spark):
    df = make_double_df(spark, [(0.1, 1), (0.1, 2), (0.1, 4)])
    assert (
        rows(fit_linear_trend(df))
        == rows(fit_huber_regression(df))
        == [(3, None, None, None)]
    )
    assert rows(compute_residuals(df), "fitted", "residual") == [(None, None)] * 3
    assert rows(point_density(df)) == [(0, 0, 1), (0, 26, 1), (0, 79, 1)]
    assert trend_band(df).isEmpty()


def test_confidence_band_is_null_for_two_points_and_r_squared_is_null_for_constant_y(
    spark,
):
    df = make_double_df(spark, [(0, 3), (2, 3)])
    assert rows(fit_linear_trend(df)) == [(2, 0, 3, None)]
    assert rows(fit_huber_regression(df)) == [(2, 0, 0, 3)]
    assert rows(trend_band(df, steps=3)) == [
        (step, step, 3, None, None, None) for step in range(3)
    ]


def test_sections_are_empty_without_numeric_or_string_columns(spark):
    strings_df = spark.sql("SELECT 'a' AS first, 'b' AS second")
    assert rows(analyse(strings_df).figures(with_shape=True)) == [
        ("columns", "", "", 2),
        ("rows", "", "", 1),
    ]
    assert approximate_quartiles(strings_df).isEmpty()
    assert value_counts(spark.range(3)).isEmpty()


def test_trend_requires_first_two_columns_to_be_numeric(spark):
    df = spark.range(5).select(
        "id", lit("a").alias("label"), (col("id") * 2).alias("double")
    )
    assert rows(fit_linear_trend(df)) == [(0, None, None, None)]
    assert "slope" not in {
        statistic for (statistic,) in rows(analyse(df).figures(), "statistic")
    }


def test_confidence_band_matches_closed_form(spark, folder):
    x, y = read_finite_metrics(folder, "visitors", "revenue")
    coeffs, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.vander(np.linspace(x.min(), x.max(), 80), 2)
    fitted = grid @ coeffs
    std_error = np.sqrt(np.diag(grid @ covariance @ grid.T))
    margin = exact_critical_value(0.95, len(x) - 2) * std_error
    expected = zip(
        range(80), grid[:, 0], fitted, std_error, fitted - margin, fitted + margin
    )
    assert_rows_equal(rows(queries.trend_band(spark, folder)), expected)


def test_huber_fit_matches_reference_irls(spark, folder):
    expected = reference_huber_fit(*read_finite_metrics(folder, "visitors", "revenue"))
    assert_rows_equal(
        rows(queries.robust_trend_fit(spark, folder)), [expected], tolerance=1e-6
    )


@pytest.mark.parametrize(
    "kind", ["mostly_closed_days", "far_outlier", "heavy_tails", "nearly_exact"]
)
def test_huber_fit_converges_on_edge_cases(spark, kind):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 100, 300)
    y = 3 * x + (rng.standard_cauchy(300) * 50 if kind != "nearly_exact" else 0.1)
    if kind == "mostly_closed_days":
        x[:200] = y[:200] = 0
    if kind == "far_outlier":
        x[0], y[0] = 5000, -1e7
    assert_rows_equal(
        rows(fit_huber_regression(make_double_df(spark, zip(x, y)))),
        [reference_huber_fit(x, y)],
        tolerance=1e-5,
    )


def test_regression_matches_numpy_lstsq(spark, folder):
    *predictors, target = read_finite_metrics(
        folder, *queries.REVENUE_PREDICTORS, "revenue"
    )
    design = np.column_stack([np.ones_like(target), *predictors])
    n = len(target)
    coeffs, [rss], *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(rss / (n - 6) * np.diag(np.linalg.inv(design.T @ design)))
    expected = zip(
        ["intercept", *queries.REVENUE_PREDICTORS], [n] * 6, coeffs, std_errors
    )
    assert_rows_equal(
        rows(queries.revenue_regression(spark, folder)), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    "values",
    [
        [(a, 0.1 * a + 7, a * a) for a in range(9)],
        [(a, 0.3, a * a) for a in range(9)],
        [(0, 1, 2), (1, 0, 5), (2, 2, 1)],
    ],
    ids=["dependent", "constant", "no_freedom"],
)
def test_degenerate_regression_returns_nulls(spark, values):
    fit = fit_least_squares(make_double_df(spark, values, "aby"), "y", ["a", "b"])
    assert rows(fit) == [
        (term, len(values), None, None) for term in ("a", "b", "intercept")
    ]


def test_constant_target_gives_intercept_only_fit(spark):
    fit = fit_least_squares(
        make_double_df(spark, [(a, 4) for a in range(5)]), "y", ["x"]
    )
    assert rows(fit) == [("intercept", 5, 4, 0), ("x", 5, 0, 0)]


def test_approximate_quartiles_are_within_rank_error_bound(spark, folder):
    actual = rows(queries.approx_numeric_quartiles(spark, folder))
    assert len(actual) == 9
    for name, count, min_value, *quartiles, max_value in actual:
        [values] = read_finite_metrics(folder, name)
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_scatter_sample_is_representative(spark, folder):
    points = read_finite_metrics(folder, "visitors", "revenue")
    *sample, counts = np.array(rows(queries.scatter_sample(spark, folder))).T
    assert len(counts) == min(2000, points.shape[1]) and set(counts) == {
        points.shape[1]
    }
    assert Counter(zip(*sample)) <= Counter(zip(*points))
    for sampled, population in zip(sample, points):
        assert (
            max(
                abs((sampled <= value).mean() - (population <= value).mean())
                for value in population
            )
            < 0.06
        )


@pytest.mark.parametrize("largest", [5000, 1_000_000])
def test_standard_errors_are_numerically_stable_for_near_perfect_fit(spark, largest):
    x = np.random.default_rng(0).integers(0, largest, 20_000).astype(float)
    y = np.round(19.987654 * x, 2)
    sxx = np.sum((x - x.mean()) ** 2)
    residuals = (
        y - y.mean() - np.sum((x - x.mean()) * (y - y.mean())) / sxx * (x - x.mean())
    )
    variance = np.sum(residuals**2) / (len(x) - 2)
    points = make_double_df(spark, zip(x, y))

    def std_error_at(x0):
        return np.sqrt(variance * (1 / len(x) + (x0 - x.mean()) ** 2 / sxx))

    grid, std_errors = np.transpose(rows(trend_band(points), "x", "std_error"))
    assert std_errors == pytest.approx(std_error_at(grid), rel=1e-6, abs=0)
    terms = dict(rows(fit_least_squares(points, "y", ["x"]), "term", "std_error"))
    assert terms == pytest.approx(
        {"intercept": std_error_at(0), "x": np.sqrt(variance / sxx)}, rel=1e-6, abs=0
    )


def test_date_and_timestamp_statistics_are_rounded_down(spark):
    dates_df = create_small_df(
        spark,
        [(day and date(1960, 3, day),) for day in (8, 1, None, 4, 2)],
        schema_of(day=DATE),
    )
    assert rows(date_summary(dates_df)) == [
        ("day", "date", 4, 1, *(datetime(1960, 3, day) for day in (1, 1, 3, 3, 5, 8)))
    ]

    # A double cannot represent these microseconds exactly and would round up to the next second.
    ts = datetime(9000, 1, 1, 0, 0, 0, 999_999)
    truncated_ts = datetime(9000, 1, 1)
    timestamps_df = spark.range(50).selectExpr(
        f"timestamp'{ts}Z' AS `a.b`", f"timestamp_ntz'{ts}' AS local", "id"
    )
    expected_stats = "timestamp", 50, 0, ts, *[truncated_ts] * 4, ts
    assert rows(date_summary(timestamps_df)) == [
        ("a.b", *expected_stats),
        ("local", *expected_stats),
    ]


def test_analysis_covers_every_column_of_every_table(spark, sample_folder):
    nested_df = spark.sql("SELECT array(1) AS list, binary('x') AS bytes")
    for df in (*tables(spark, sample_folder, *TABLES), nested_df):
        analysis = analyse(df)
        summaries = (
            analysis.numeric_summary,
            analysis.date_summary,
            analysis.non_numeric_summary,
        )
        assert sorted(
            name for summary in summaries for (name,) in rows(summary, "column_name")
        ) == sorted(df.columns)
