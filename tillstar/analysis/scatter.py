"""Scatter plot data for a table's first two columns: all points, binned density, or a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit

from tillstar.analysis.trend import regression_statistics, select_trend_points
from tillstar.operators.sampling import uniform_sample

GRID_CELLS = 80
SAMPLE_SIZE = 2000


def compute_residuals(df: DataFrame) -> DataFrame:
    """Return each point with its fitted value and residual. Both are null if no trend line can be fitted."""
    points_df = select_trend_points(df)
    fit = regression_statistics(points_df).first()
    fitted = lit(fit.y_mean) + lit(fit.slope) * (col("x") - lit(fit.x_mean))
    return points_df.withColumns({"fitted": fitted, "residual": col("y") - fitted})


def point_density(df: DataFrame, num_bins: int = GRID_CELLS) -> DataFrame:
    """Compute a 2D histogram over the points' range with ``num_bins`` bins per axis, omitting empty cells."""
    points_df = select_trend_points(df)
    x_min, x_max, y_min, y_max = points_df.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    bin_columns = [
        _bin_index("x", x_min, x_max, num_bins),
        _bin_index("y", y_min, y_max, num_bins),
    ]
    return points_df.groupBy(*bin_columns).agg(count("*").alias("point_count"))


def sample_points(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Return a reproducible uniform sample of the points, with the total before sampling in ``point_count``."""
    points_df = select_trend_points(df)
    return uniform_sample(points_df, size, seed).withColumn(
        "point_count", points_df.agg(count("*")).scalar()
    )


def _bin_index(
    axis: str, low: float | None, high: float | None, num_bins: int
) -> Column:
    index = (
        floor(num_bins * (col(axis) - low) / (high - low)) if low != high else lit(0)
    )
    return least(index, lit(num_bins - 1)).cast("int").alias(f"{axis}_cell")
