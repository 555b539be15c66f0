"""Multiple linear regression by ordinary least squares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, count, lit, var_pop, zip_with

from tillstar.functions.columns import (
    all_of,
    column,
    is_finite,
    array_literal,
    create_small_df,
)
from tillstar.operators.moments import (
    ColumnStats,
    compute_cross_products,
    compute_column_stats,
)
from tillstar.schemas import BIGINT, DOUBLE, TEXT, schema_of

# Predictors are treated as collinear when an eigenvalue of their correlation matrix is within rounding error of zero.
MIN_EIGENVALUE = 1e-12

_COEFFICIENTS_SCHEMA = schema_of(
    term=TEXT, n=BIGINT, coefficient=DOUBLE, std_error=DOUBLE
)


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Estimate the ``coefficient`` and ``std_error`` of the intercept and each predictor.

    Only rows where the target and all predictors are finite are used. Estimates are null if the solution is not
    unique or has no residual degrees of freedom. Two scans reduce the data to a cross-product matrix, and only
    that matrix is solved on the driver. A third scan computes the residual sum of squares.
    """
    columns = [column(name) for name in (*predictors, target)]
    finite_df = df.select(*columns).filter(
        all_of([is_finite(col.cast("double")) for col in columns])
    )
    n, column_stats = compute_column_stats(finite_df)
    terms = ["intercept", *predictors]
    estimates = None
    if n > len(terms) and all(stats.varies for stats in column_stats[:-1]):
        estimates = _solve_normal_equations(finite_df, column_stats, n)
    estimates = estimates or [(None, None)] * len(terms)
    return create_small_df(
        df.sparkSession,
        [(term, n, *pair) for term, pair in zip(terms, estimates)],
        _COEFFICIENTS_SCHEMA,
    )


def _solve_normal_equations(
    df: DataFrame, column_stats: Sequence[ColumnStats], n: int
) -> list[tuple[float, float]] | None:
    """Solve the normal equations on centred columns. The target must be the last column."""
    products = np.reshape(
        compute_cross_products(df, column_stats).first().products,
        (len(column_stats), -1),
    )
    gram = products[:-1, :-1]
    target_products = products[:-1, -1]
    norm_products = np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    if np.any(np.linalg.eigvalsh(gram / norm_products) < MIN_EIGENVALUE):
        return None
    gram_inverse = np.linalg.inv(gram / norm_products) / norm_products
    slopes = gram_inverse @ target_products
    residual_variance = _residual_sum_of_squares(df, column_stats, slopes) / (
        n - len(column_stats)
    )

    *predictor_stats, target_stats = column_stats
    spans, means = (
        np.array([(stats.span, stats.mean) for stats in predictor_stats])
        .reshape(-1, 2)
        .T
    )
    scaled_means = means / spans
    coefficients = [
        target_stats.mean - target_stats.span * (scaled_means @ slopes),
        *(slopes * target_stats.span / spans),
    ]
    variance_factors = np.array(
        [
            1 / n + scaled_means @ gram_inverse @ scaled_means,
            *(np.diag(gram_inverse) / spans**2),
        ]
    )
    std_errors = target_stats.span * np.sqrt(residual_variance * variance_factors)
    return [
        (float(coefficient), float(std_error))
        for coefficient, std_error in zip(coefficients, std_errors)
    ]


def _residual_sum_of_squares(
    df: DataFrame, column_stats: Sequence[ColumnStats], slopes: np.ndarray
) -> float:
    """Compute the residual sum of squares from per-row residuals.

    Deriving it from the cross-product matrix would suffer catastrophic cancellation for a near-perfect fit.
    """
    values = array(
        *[
            stats.normalise(column(name))
            for name, stats in zip(df.columns, column_stats)
        ]
    )
    terms = zip_with(
        values,
        array_literal([*-slopes, 1.0], DOUBLE),
        lambda value, factor: value * factor,
    )
    residual = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        df.select(residual.alias("residual"))
        .agg(var_pop("residual") * count("*"))
        .first()[0]
    )
