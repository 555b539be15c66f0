"""Least-squares regression of a table's second column on its first, with a confidence band.

To use other columns, select them first: ``fit_linear_trend(df.select("ad_spend", "revenue"))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tillstar.analysis.summary import numeric_columns
from tillstar.functions.columns import column, is_finite, create_small_df
from tillstar.functions.student_t import critical_value
from tillstar.schemas import DOUBLE, schema_of

FIT_STATISTICS = ("n", "slope", "intercept", "r_squared")
BAND_STEPS = 80
BAND_CONFIDENCE = 0.95


def trend_axes(df: DataFrame) -> list[str]:
    """Return the first two column names if both exist and are numeric, otherwise an empty list."""
    axes = df.columns[:2]
    return axes if numeric_columns(df)[:2] == axes and len(axes) == 2 else []


def select_trend_points(df: DataFrame) -> DataFrame:
    """Select the ``trend_axes`` as double columns ``x`` and ``y``, keeping rows where both are finite."""
    axes = trend_axes(df)
    if not axes:
        return create_small_df(df.sparkSession, [], schema_of(x=DOUBLE, y=DOUBLE))
    points_df = df.select(*[column(name).cast("double") for name in axes]).toDF(
        "x", "y"
    )
    return points_df.filter(is_finite(col("x")) & is_finite(col("y")))


def regression_statistics(points_df: DataFrame) -> DataFrame:
    """Compute the least-squares fit and its underlying moments in one scan, returning a single row.

    The slope, intercept and ``r_squared`` are null with fewer than two distinct x values.
    """
    x, y = col("x"), col("y")
    moments_df = points_df.agg(
        count("*").alias("n"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        avg(x).alias("x_mean"),
        avg(y).alias("y_mean"),
        (F.min(y) < F.max(y)).alias("y_varies"),
        regr_sxx(y, x).alias("sxx"),
        regr_sxy(y, x).alias("sxy"),
        regr_syy(y, x).alias("syy"),
    )
    slope = when(col("x_min") < col("x_max"), try_divide("sxy", "sxx"))
    explained_sum_of_squares = least(
        slope * col("sxy"), when(slope.isNotNull(), col("syy"))
    )
    return moments_df.withColumns(
        {
            "slope": slope,
            "intercept": col("y_mean") - slope * col("x_mean"),
            "r_squared": when(
                col("y_varies"), try_divide(explained_sum_of_squares, "syy")
            ),
        }
    )


def fit_linear_trend(df: DataFrame) -> DataFrame:
    """Fit a line to ``select_trend_points`` and return one row with the count, slope, intercept and ``r_squared``."""
    return regression_statistics(select_trend_points(df)).select(*FIT_STATISTICS)


def trend_band(
    df: DataFrame, steps: int = BAND_STEPS, confidence: float = BAND_CONFIDENCE
) -> DataFrame:
    """Return fitted values and the confidence band of the mean at evenly spaced points over the range of x.

    With exactly two input points the band is null. With fewer, the result is empty.
    """
    return compute_confidence_band(
        regression_statistics_with_rss(select_trend_points(df)), steps, confidence
    )


def regression_statistics_with_rss(points_df: DataFrame) -> DataFrame:
    """Return ``regression_statistics`` plus the residual sum of squares in ``residual_squares``.

    This takes a second scan, because deriving the sum from the moments would suffer catastrophic cancellation
    for a near-perfect fit.
    """
    fit_df = regression_statistics(points_df)
    fit = fit_df.first()
    residual = (
        col("y") - lit(fit.y_mean) - lit(fit.slope) * (col("x") - lit(fit.x_mean))
    )
    rss = points_df.agg(F.sum(residual * residual)).first()[0]
    schema = StructType([*fit_df.schema, *schema_of(residual_squares=DOUBLE)])
    return create_small_df(points_df.sparkSession, [(*fit, rss)], schema)


def compute_confidence_band(
    fit_df: DataFrame, steps: int = BAND_STEPS, confidence: float = BAND_CONFIDENCE
) -> DataFrame:
    """Compute the ``trend_band`` result from the single-row output of ``regression_statistics_with_rss``."""
    if steps < 2:
        raise ValueError(f"a band needs at least two steps, not {steps}")
    degrees_of_freedom = col("n") - 2
    x = col("x_min") + col("step") * (col("x_max") - col("x_min")) / (steps - 1)
    offset = col("x") - col("x_mean")
    variance = try_divide("residual_squares", degrees_of_freedom) * (
        1 / col("n") + offset * offset / col("sxx")
    )
    margin = col("std_error") * col("t")
    return (
        fit_df.filter(col("slope").isNotNull())
        .withColumn("t", critical_value(confidence, degrees_of_freedom))
        .withColumn("step", explode(sequence(lit(0), lit(steps - 1))))
        .withColumn("x", x)
        .withColumns(
            {
                "fitted": col("y_mean") + col("slope") * offset,
                "std_error": sqrt(variance),
            }
        )
        .withColumns(
            {"band_low": col("fitted") - margin, "band_high": col("fitted") + margin}
        )
        .select("step", "x", "fitted", "std_error", "band_low", "band_high")
    )
