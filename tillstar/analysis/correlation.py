"""Pairwise correlations between numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from tillstar.analysis.summary import numeric_columns
from tillstar.functions.columns import all_of, nan_to_null, column, create_small_df
from tillstar.operators.moments import compute_cross_products, compute_column_stats
from tillstar.schemas import BIGINT, DOUBLE, TEXT, schema_of

_CORRELATION_SCHEMA = schema_of(
    column_a=TEXT, column_b=TEXT, complete_rows=BIGINT, correlation=DOUBLE
)


def complete_cases(df: DataFrame) -> DataFrame:
    """Select the numeric columns and drop rows where any of them is null or NaN."""
    names = numeric_columns(df)
    return df.select(*map(column, names)).filter(
        all_of([nan_to_null(name).isNotNull() for name in names])
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric columns over the same ``complete_cases``.

    Correlations are null with fewer than two complete rows, as are off-diagonal entries for columns that are
    constant or contain infinities. The result is empty if there are fewer than two numeric columns.
    """
    complete_df = complete_cases(df)
    num_columns = len(complete_df.columns)
    if num_columns < 2:
        return create_small_df(df.sparkSession, [], _CORRELATION_SCHEMA)
    row_count, column_stats = compute_column_stats(complete_df)
    names = lit(complete_df.columns)
    products = col("products")

    def build_entry(product: Column, flat_index: Column) -> Column:
        a = floor(flat_index / num_columns).cast("int")
        b = flat_index % num_columns
        norm_product = sqrt(products[a * (num_columns + 1)]) * sqrt(
            products[b * (num_columns + 1)]
        )
        pearson = when(
            norm_product > 0,
            greatest(least(product / norm_product, lit(1.0)), lit(-1.0)),
        )
        correlation = (
            when(a == b, 1.0).otherwise(pearson) if row_count > 1 else lit(None)
        )
        return struct(names[a], names[b], lit(row_count), correlation).cast(
            _CORRELATION_SCHEMA
        )

    return compute_cross_products(complete_df, column_stats).select(
        inline(transform(products, build_entry))
    )
