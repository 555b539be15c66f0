"""Per-column summary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillstar.functions.columns import (
    nan_to_null,
    column,
    columns_of_type,
    explode_structs,
    record,
    create_small_df,
)
from tillstar.operators.quantiles import (
    QUARTILES,
    SUMMARY_STATS,
    compute_column_quantiles,
)
from tillstar.operators.sketches import approximate_quantiles
from tillstar.schemas import BIGINT, DOUBLE, TEXT, schema_of

_APPROX_QUARTILES_SCHEMA = schema_of(
    column_name=TEXT,
    value_count=BIGINT,
    min_value=DOUBLE,
    q1=DOUBLE,
    median=DOUBLE,
    q3=DOUBLE,
    max_value=DOUBLE,
)
_NON_NUMERIC_SUMMARY_SCHEMA = schema_of(
    column_name=TEXT,
    column_kind=TEXT,
    row_count=BIGINT,
    false_count=BIGINT,
    true_count=BIGINT,
    missing_count=BIGINT,
)
_VALUE_COUNTS_SCHEMA = schema_of(column_name=TEXT, level_text=TEXT, row_count=BIGINT)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Booleans are not considered numeric."""
    return columns_of_type(df, NumericType)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute the exact counts, minimum, quartiles, mean and maximum of each numeric column in two scans."""
    return compute_column_quantiles(df, numeric_columns(df)).select(
        "column_name", *SUMMARY_STATS
    )


def approximate_quartiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each numeric column's quartiles within ``rank_error`` in one scan. Counts and ranges are exact."""
    names = numeric_columns(df)
    if not names:
        return create_small_df(df.sparkSession, [], _APPROX_QUARTILES_SCHEMA)
    numeric_df = df.select(
        *[
            nan_to_null(name).alias(f"v{position}")
            for position, name in enumerate(names)
        ]
    )
    quartiles = {name: col("quantiles")[index] for index, name in enumerate(QUARTILES)}
    quantiles_df = approximate_quantiles(numeric_df, QUARTILES.values(), rank_error)
    return quantiles_df.withColumns(
        {"column_name": lit(names)[col("position")], **quartiles}
    ).select(*_APPROX_QUARTILES_SCHEMA.names)


def date_summary(df: DataFrame) -> DataFrame:
    """Compute the exact counts, range, quartiles and mean of each date and timestamp column.

    Statistics other than counts are returned as timestamps. Dates are treated as midnight UTC, and timestamps
    without a time zone as UTC. Quartiles and means are floored to the day for dates and the second for timestamps.
    """
    names = columns_of_type(df, *_TEMPORAL_TYPES)
    date_columns = columns_of_type(df, DateType)
    epoch_df = df.select(
        *[_to_epoch_units(df.schema[name]).alias(name) for name in names]
    )
    is_date = col("column_name").isin(date_columns)

    def convert_to_timestamp(stat: str) -> Column:
        value = col(stat)
        micros = (
            value
            if stat in ("min_value", "max_value")
            else value - pmod(value, lit(_MICROS_PER_SECOND))
        )
        return timestamp_micros(
            when(is_date, value * _MICROS_PER_DAY).otherwise(micros)
        ).alias(stat)

    return compute_column_quantiles(epoch_df, names, whole=True).select(
        "column_name",
        when(is_date, "date").otherwise("timestamp").alias("data_type"),
        *[
            stat if stat.endswith("_count") else convert_to_timestamp(stat)
            for stat in SUMMARY_STATS
        ],
    )


def non_numeric_summary(df: DataFrame) -> DataFrame:
    """Count rows and nulls for each non-numeric, non-temporal column, plus true and false values for booleans.

    ``column_kind`` is ``logical`` for booleans, ``character`` for strings, and ``other`` for the remaining types,
    such as arrays and binary.
    """
    boolean_columns = columns_of_type(df, BooleanType)
    string_columns = columns_of_type(df, StringType)
    excluded_columns = columns_of_type(df, NumericType, *_TEMPORAL_TYPES)
    null_bigint = lit(None).cast(BIGINT)
    summaries = [
        record(
            column_name=name,
            column_kind=(
                "logical"
                if name in boolean_columns
                else "character" if name in string_columns else "other"
            ),
            row_count=count("*"),
            false_count=(
                count_if(~column(name)) if name in boolean_columns else null_bigint
            ),
            true_count=(
                count_if(column(name)) if name in boolean_columns else null_bigint
            ),
            missing_count=count("*") - count(column(name)),
        )
        for name in df.columns
        if name not in excluded_columns
    ]
    return (
        df.agg(explode_structs(summaries))
        if summaries
        else create_small_df(df.sparkSession, [], _NON_NUMERIC_SUMMARY_SCHEMA)
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each value, including null, in every string column using one scan and one shuffle."""
    structs = [
        record(column_name=name, level_text=column(name))
        for name in columns_of_type(df, StringType)
    ]
    if not structs:
        return create_small_df(df.sparkSession, [], _VALUE_COUNTS_SCHEMA)
    return (
        df.select(explode_structs(structs))
        .groupBy("column_name", "level_text")
        .agg(count("*").alias("row_count"))
    )


def _to_epoch_units(field: StructField) -> Column:
    """Convert a date to days, or a timestamp to microseconds, since the Unix epoch."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast(field.dataType), value
        )
    return (
        unix_date(value) if isinstance(field.dataType, DateType) else unix_micros(value)
    )
