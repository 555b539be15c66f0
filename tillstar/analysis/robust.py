"""Outlier-robust linear regression using the Huber loss, which is quadratic up to a threshold and linear beyond it.

Each iteration runs one aggregation over the points. The loss is piecewise quadratic, so Newton's method reaches
the minimum once the outliers are correctly identified. A Newton step that would overshoot is damped towards the
iteratively reweighted least squares (IRLS) step, which converges more slowly but never increases the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, when

from tillstar.analysis.trend import regression_statistics, select_trend_points
from tillstar.functions.columns import create_small_df
from tillstar.operators.quantiles import compute_column_quantiles
from tillstar.schemas import BIGINT, DOUBLE, schema_of

# The standard Huber threshold of 1.345 sigma, with sigma estimated as the median absolute residual / 0.6745.
HUBER_MAD_MULTIPLIER = 1.345 / 0.6745
MAX_ITERATIONS = 200
# Stop when the next step would reduce the loss by less than this fraction, which is within rounding error.
CONVERGENCE_TOLERANCE = 1e-15

_MIN_DAMPING = 1e-9
_FIT_SCHEMA = schema_of(n=BIGINT, threshold=DOUBLE, slope=DOUBLE, intercept=DOUBLE)


@dataclass(frozen=True)
class _HuberLoss:
    """The Huber loss evaluated at one intercept and slope.

    ``downhill`` is the negative gradient, ``curvature`` is the Hessian (to which only inliers contribute), and
    ``outlier_weights`` is the IRLS-weighted Gram matrix of the outliers.
    """

    value: float
    downhill: np.ndarray
    curvature: np.ndarray
    outlier_weights: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute the parameter update: a Newton step when ``damping`` is 0 and an IRLS step when it is 1."""
        return np.linalg.lstsq(
            self.curvature + damping * self.outlier_weights, self.downhill, rcond=0
        )[0]


def fit_huber_regression(df: DataFrame) -> DataFrame:
    """Fit a Huber regression to ``select_trend_points`` and return one row with the count, threshold and coefficients.

    The threshold and coefficients are null with fewer than two distinct x values. The threshold is derived from
    the exact median absolute least-squares residual and then held fixed. Both columns are scanned once per
    iteration, so materialise the input first if it is expensive to compute.
    """
    points_df = select_trend_points(df)
    ols = regression_statistics(points_df).first()
    if ols.slope is None:
        return create_small_df(
            df.sparkSession, [(ols.n, None, None, None)], _FIT_SCHEMA
        )
    x_range = ols.x_max - ols.x_min
    x_centred = col("x") - ols.x_mean
    residuals_df = points_df.select(
        x_centred / x_range, col("y") - ols.y_mean - ols.slope * x_centred
    ).toDF("x", "y")
    abs_residuals_df = residuals_df.select(F.abs("y").alias("size"))
    threshold = (
        HUBER_MAD_MULTIPLIER
        * compute_column_quantiles(abs_residuals_df, ["size"], {"median": 0.5})
        .first()
        .median
    )

    intercept_delta, slope_delta = (
        _minimise_loss(residuals_df, threshold).tolist() if threshold else (0.0, 0.0)
    )
    slope = ols.slope + slope_delta / x_range
    return create_small_df(
        df.sparkSession,
        [(ols.n, threshold, slope, ols.y_mean + intercept_delta - slope * ols.x_mean)],
        _FIT_SCHEMA,
    )


def _minimise_loss(points_df: DataFrame, threshold: float) -> np.ndarray:
    """Find the intercept and slope that minimise the Huber loss, starting from y = 0."""
    params, damping = np.zeros(2), _MIN_DAMPING
    loss = _evaluate_loss(points_df, params, threshold)
    for _ in range(MAX_ITERATIONS):
        step = loss.step(damping)
        if loss.downhill @ step <= CONVERGENCE_TOLERANCE * max(
            loss.value, threshold**2
        ):
            return params + step
        trial_loss = _evaluate_loss(points_df, params + step, threshold)
        # The loss is convex, so a step whose directional derivative is still non-positive at its endpoint has
        # reduced the loss, even if rounding hides the decrease.
        if (
            trial_loss.value < loss.value
            or trial_loss.downhill @ step >= 0
            or damping == 1
        ):
            params = params + step
            loss = trial_loss
            damping = max(damping / 4, _MIN_DAMPING)
        else:
            damping = min(max(damping * 10, damping**0.5), 1)
    raise RuntimeError(f"the line did not settle in {MAX_ITERATIONS} steps")


def _evaluate_loss(
    points_df: DataFrame, params: np.ndarray, threshold: float
) -> _HuberLoss:
    intercept, slope = params.tolist()
    x = col("x")
    residual = col("residual")
    clipped_residual = col("pull")
    residuals_df = points_df.withColumn(
        "residual", col("y") - intercept - slope * x
    ).withColumn("pull", greatest(least(residual, lit(threshold)), lit(-threshold)))

    def build_gram_matrix(weight: Column) -> Column:
        cross_term = F.sum(weight * x)
        return array(
            array(F.sum(weight), cross_term), array(cross_term, F.sum(weight * x * x))
        )

    value, *arrays = residuals_df.agg(
        F.sum(clipped_residual * (residual - clipped_residual / 2)),
        array(F.sum(clipped_residual), F.sum(clipped_residual * x)),
        build_gram_matrix((clipped_residual == residual).cast("double")),
        build_gram_matrix(
            when(clipped_residual != residual, clipped_residual / residual).otherwise(
                0.0
            )
        ),
    ).first()
    return _HuberLoss(value, *map(np.array, arrays))
