"""Test helpers for comparing results, inspecting query plans and running reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

# Disable auto-broadcast joins and AQE partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_DEFAULT_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the query and return ``metric`` for each physical plan node of class ``operator``."""

    def iter_metrics(node: Any) -> Iterator[int]:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from iter_metrics(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from iter_metrics(node.plan())
        elif class_name == operator:
            yield node.metrics().apply(metric).value()
        for index in range(node.children().size()):
            yield from iter_metrics(node.children().apply(index))

    df.collect()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan()))


def max_shuffle_records(df: DataFrame) -> int:
    """Execute the query and return the number of records written by its largest shuffle."""
    return max(
        collect_plan_metrics(df, "ShuffleExchangeExec", "shuffleRecordsWritten"),
        default=0,
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows read by its file scans."""
    return sum(collect_plan_metrics(df, "FileSourceScanExec", "numOutputRows"))


@contextmanager
def recorded_writes() -> Iterator[list[tuple[int, str]]]:
    """Yield a list that records the row count and physical plan of each Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options: Any) -> None:
        original_write(writer, path, **options)
        written_df = writer._df.sparkSession.read.schema(writer._df.schema).parquet(
            path
        )
        writes.append(
            (
                written_df.count(),
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
        )

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the ``<table>.parquet`` files in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first. Timestamps are returned as naive UTC datetimes."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    values = [
        [_plain(value) for value in arrow[name].to_pylist()]
        for name in columns or arrow.column_names
    ]
    return sort_rows(zip(*values))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with floats rounded in the sort key, so floating-point error does not change the order."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, _round_if_float(value) if value is not None else 0)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows_equal(
    actual: Sequence[tuple], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order: doubles within the tolerance, all other values exactly."""
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, folder: str, tolerance: float = 1e-9
) -> None:
    """Assert that the column names and rows match the result of the SQL query."""
    expected = run_sql(sql, folder)
    assert actual.schema.names == expected.column_names
    assert_rows_equal(rows(actual), rows(expected), tolerance)


def _plain(value: Any) -> Any:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _round_if_float(value: Any) -> Any:
    return float(f"{value:.10g}") if isinstance(value, float) else value


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
