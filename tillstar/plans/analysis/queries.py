"""Statistical queries on the fact table and the daily store metrics, whose first two columns are visitors and revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.analysis import (
    correlation,
    dataset,
    regression,
    robust,
    scatter,
    summary,
    trend,
)
from tillstar.functions.columns import union_with_label
from tillstar.plans.inputs import tables
from tillstar.schemas import FACTS, STORED_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.parquet import read_table

STORE_METRICS = "store_metrics"
REVENUE_PREDICTORS = ("visitors", "receipts", "ad_spend", "staff_hours", "temperature")
# Quantity and amount come first because the trend is fitted on the first two columns.
FACT_MEASURES = ("quantity", "total_amount", "unit_price", "discount", "profit")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact range, quartiles and mean of each numeric metric."""
    return summary.numeric_summary(read_table(spark, folder, STORE_METRICS))


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and approximate quartiles of each numeric metric in a single scan."""
    return summary.approximate_quartiles(read_table(spark, folder, STORE_METRICS))


def non_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary counts for each string and boolean metric."""
    return summary.non_numeric_summary(read_table(spark, folder, STORE_METRICS))


def date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact range, quartiles and mean of each date and timestamp column in the warehouse."""
    jobs = [
        partial(summary.date_summary, df)
        for df in tables(spark, folder, *STORED_TABLES)
    ]
    return union_with_label(
        "table_name", dict(zip(STORED_TABLES, run_concurrently(spark, *jobs)))
    )


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for each string metric."""
    return summary.value_counts(read_table(spark, folder, STORE_METRICS))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric metrics, dropping rows where any of them is missing."""
    return correlation.complete_cases(read_table(spark, folder, STORE_METRICS))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise correlations between all numeric metrics."""
    return correlation.correlation_matrix(read_table(spark, folder, STORE_METRICS))


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of revenue on visitors."""
    return trend.fit_linear_trend(read_table(spark, folder, STORE_METRICS))


def trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the regression of revenue on visitors at 80 points, with its 95% confidence band."""
    return trend.trend_band(read_table(spark, folder, STORE_METRICS))


def robust_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Huber regression of revenue on visitors, which is robust to outliers such as data entry errors."""
    return robust.fit_huber_regression(read_table(spark, folder, STORE_METRICS))


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (visitors, revenue) point with its regression residual."""
    return scatter.compute_residuals(read_table(spark, folder, STORE_METRICS))


def scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count the (visitors, revenue) points per cell of an 80 x 80 grid."""
    return scatter.point_density(read_table(spark, folder, STORE_METRICS))


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 2,000 (visitors, revenue) points."""
    return scatter.sample_points(read_table(spark, folder, STORE_METRICS))


def revenue_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model of daily store revenue, with standard errors."""
    return regression.fit_least_squares(
        read_table(spark, folder, STORE_METRICS), "revenue", REVENUE_PREDICTORS
    )


def dataset_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape, summary, correlations and trend of the store metrics as a single table of statistics."""
    return dataset.analyse(read_table(spark, folder, STORE_METRICS)).figures(
        with_shape=True
    )


def fact_measure_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape, summary, correlations and trend of the five fact table measures."""
    (facts_df,) = tables(spark, folder, FACTS)
    return dataset.analyse(facts_df.select(*FACT_MEASURES)).figures(with_shape=True)
