"""Routine data quality checks: row count, null counts per column and potential duplicates in staging."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    posexplode,
    when,
)

from tillstar.functions.columns import column, create_small_df, union_with_label
from tillstar.quality.duplicates import DEDUP_KEY
from tillstar.schemas import (
    BIGINT,
    CUSTOMERS,
    FACTS,
    INT,
    PRODUCTS,
    STAGING,
    TEXT,
    check_table_name,
    schema_of,
)

CHECKED_TABLES = (STAGING, CUSTOMERS, PRODUCTS, FACTS)

# Issue message templates.
NULL_ISSUE = "Column %s has %d null values"
DUPLICATE_ISSUE = "Found %d potential duplicate records"

_ISSUE_SUMMARY_SCHEMA = schema_of(
    table_name=TEXT, total_records=BIGINT, issue_count=INT, issues=TEXT
)

log = logging.getLogger(__name__)


def null_count(name: str) -> Column:
    """Count the nulls in a column. Empty strings do not count as null."""
    return count("*") - count(column(name))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and null count, in a single scan."""
    counts = df.agg(
        count("*").alias("total_records"),
        array(*map(null_count, df.columns)).alias("null_counts"),
    )
    index = col("index")
    return counts.select(
        "*", posexplode(lit(df.columns)).alias("index", "column_name")
    ).select(
        (index + 1).alias("ordinal"),
        "column_name",
        lit([data_type for _, data_type in df.dtypes])[index].alias("data_type"),
        "total_records",
        col("null_counts")[index].alias("null_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_nulls`` on each table and union the results, labelled by ``table_name``."""
    return union_with_label(
        "table_name", {name: profile_nulls(df) for name, df in tables.items()}
    )


def build_quality_report(df: DataFrame, dedup_key: Sequence[str] = ()) -> DataFrame:
    """Return one row per quality check, with its count in ``found`` and an ``issue`` message if it fails.

    The checks cover the row count, each column's null count and, if ``dedup_key`` is given, the number of
    duplicate groups for that key.
    """
    ordinal = col("ordinal")
    found = col("found")
    column_count = len(df.columns)
    counts = df.agg(
        posexplode(array(count("*"), *map(null_count, df.columns))).alias(
            "ordinal", "found"
        )
    )
    if dedup_key:
        group_sizes = df.groupBy(*map(column, dedup_key)).agg(count("*").alias("_size"))
        counts = counts.union(
            group_sizes.agg(lit(column_count + 1), count_if(col("_size") > 1))
        )
    check = (
        when(ordinal == 0, "total_records")
        .when(ordinal > column_count, "potential_duplicates")
        .otherwise("null_checks")
    )
    name = get(lit(df.columns), ordinal - 1)
    issue = (
        when((ordinal == 0) | (found == 0), None)
        .when(ordinal > column_count, format_string(DUPLICATE_ISSUE, found))
        .otherwise(format_string(NULL_ISSUE, name, found))
    )
    return counts.select(
        ordinal,
        check.alias("check_name"),
        name.alias("column_name"),
        found,
        issue.alias("issue"),
    )


def check_table(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Run ``build_quality_report`` on a warehouse table. Raise ``ValueError`` for an unknown table name."""
    check_table_name(table)
    return build_quality_report(tables[table], DEDUP_KEY if table == STAGING else ())


def check_tables(
    tables: Mapping[str, DataFrame], names: Sequence[str] = CHECKED_TABLES
) -> DataFrame:
    """Run ``check_table`` on each named table and union the results, labelled by ``table_name``."""
    return union_with_label(
        "table_name", {name: check_table(tables, name) for name in names}
    )


def quality_sweep(
    tables: Mapping[str, DataFrame], names: Sequence[str] = CHECKED_TABLES
) -> DataFrame:
    """Check multiple tables in one job, log the results, and return one row per table with its issues."""
    return log_issues(check_tables(tables, names), names)


def log_issues(reports: DataFrame, names: Sequence[str]) -> DataFrame:
    """Log the issues that ``check_tables`` found in the named tables, and return one summary row per table."""
    # Safe to collect: the result size depends on the number of columns, not rows.
    results = sorted(reports.collect(), key=lambda result: result.ordinal)
    rows = []
    for name in names:
        total, *checks = (result for result in results if result.table_name == name)
        issues = [check.issue for check in checks if check.issue]
        log.info("%s has %d quality issues", name, len(issues))
        for issue in issues:
            log.warning("%s: %s", name, issue)
        rows.append((name, total.found, len(issues), "; ".join(issues)))
    return create_small_df(reports.sparkSession, rows, _ISSUE_SUMMARY_SCHEMA)
