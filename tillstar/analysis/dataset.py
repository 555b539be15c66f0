"""Entry points for running the full analysis of a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit

from tillstar.analysis.correlation import correlation_matrix
from tillstar.analysis.summary import (
    date_summary,
    non_numeric_summary,
    numeric_columns,
    numeric_summary,
    shape,
)
from tillstar.analysis.trend import (
    FIT_STATISTICS,
    compute_confidence_band,
    regression_statistics_with_rss,
    trend_axes,
    select_trend_points,
)
from tillstar.functions.columns import explode_structs, record, union_all
from tillstar.quality.checks import profile_nulls
from tillstar.session import run_concurrently
from tillstar.sources.csv import read_csv
from tillstar.sources.scratch import materialize
from tillstar.sources.store import TableStore

RESULT_NAMES = (
    "shape",
    "numeric_summary",
    "date_summary",
    "non_numeric_summary",
    "correlations",
    "trend",
    "band",
)


@dataclass(frozen=True)
class Analysis:
    """Analysis results for one table. Results that do not apply to its columns are empty."""

    numeric_columns: Sequence[str]
    trend_axes: Sequence[str]
    shape: DataFrame
    numeric_summary: DataFrame
    date_summary: DataFrame
    non_numeric_summary: DataFrame
    correlations: DataFrame
    trend: DataFrame
    band: DataFrame

    def save(self, store: TableStore) -> Analysis:
        """Write or overwrite a table for each of ``RESULT_NAMES`` and return an analysis backed by those tables."""
        with store.transaction() as txn:
            run_concurrently(
                store.spark,
                *[
                    partial(txn.replace, name, getattr(self, name))
                    for name in RESULT_NAMES
                ],
            )
        return replace(self, **{name: txn.added(name) for name in RESULT_NAMES})

    def figures(self, with_shape: bool = False) -> DataFrame:
        """Unpivot the numeric results into rows of ``statistic``, ``column_a``, ``column_b`` and ``result``.

        Single-column statistics have the same name in ``column_a`` and ``column_b``. Each correlation appears
        once, with its columns in schema order.
        """
        name = col("column_name")
        a = col("column_a")
        b = col("column_b")
        column_order = lit(list(self.numeric_columns)).cast("array<string>")
        pairs_df = self.correlations.filter(
            array_position(column_order, a) < array_position(column_order, b)
        )
        summary_columns = dict(
            min="min_value",
            q1="q1",
            median="median",
            mean="mean",
            q3="q3",
            max="max_value",
        )
        result_dfs = [
            _unpivot_statistics(
                self.numeric_summary,
                name,
                name,
                missing="missing_count",
                **summary_columns,
            ),
            _unpivot_statistics(pairs_df, a, b, correlation="correlation"),
        ]
        if self.trend_axes:
            result_dfs.append(
                _unpivot_statistics(
                    self.trend, *self.trend_axes, slope="slope", intercept="intercept"
                )
            )
        if with_shape:
            result_dfs.append(
                _unpivot_statistics(
                    self.shape, "", "", rows="row_count", columns="column_count"
                )
            )
        return union_all(result_dfs)


def analyse(df: DataFrame) -> Analysis:
    """Summarise all columns, correlate the numeric ones, and fit a trend if the first two are numeric."""
    numeric_summary_df, date_summary_df, correlations_df, fit_df = run_concurrently(
        df.sparkSession,
        lambda: numeric_summary(df),
        lambda: date_summary(df),
        lambda: correlation_matrix(df),
        lambda: regression_statistics_with_rss(select_trend_points(df)),
    )
    return Analysis(
        numeric_columns=numeric_columns(df),
        trend_axes=trend_axes(df),
        shape=shape(df),
        numeric_summary=numeric_summary_df,
        date_summary=date_summary_df,
        non_numeric_summary=non_numeric_summary(df),
        correlations=correlations_df,
        trend=fit_df.select(*FIT_STATISTICS),
        band=compute_confidence_band(fit_df),
    )


def analyse_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> Analysis:
    """Run ``analyse`` on a CSV file or directory, inferring its schema.

    The data is materialised once so that later scans read a columnar format.
    """
    return analyse(materialize(read_csv(spark, path, multi_line=multi_line).table))


def import_csv(
    path: str, store: TableStore, table_name: str, *, multi_line: bool = False
) -> DataFrame:
    """Save a CSV file or directory as a table with an inferred schema, and return one profile row per column."""
    dataset = read_csv(store.spark, path, multi_line=multi_line)
    with store.transaction() as txn:
        txn.replace(table_name, dataset.table)
    return profile_nulls(txn.added(table_name)).select(
        "ordinal",
        element_at(lit(list(dataset.header)), col("ordinal")).alias("column_name"),
        col("data_type").alias("inferred_type"),
        col("null_count").alias("missing_count"),
        col("total_records").alias("row_count"),
        lit(len(dataset.header)).alias("column_count"),
    )


def _unpivot_statistics(
    df: DataFrame, a: Column | str, b: Column | str, /, **statistics: str
) -> DataFrame:
    return df.select(
        explode_structs(
            record(
                statistic=statistic,
                column_a=a,
                column_b=b,
                result=col(source_column).cast("double"),
            )
            for statistic, source_column in statistics.items()
        )
    )
