"""Read CSV files with a header row, using an explicit or inferred schema.

Fields are comma-separated and may be double-quoted, with embedded quotes escaped by doubling. By default each
record is one line, so files of any size can be split across tasks. ``NA`` is read as null.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    coalesce,
    col,
    from_csv,
    lit,
    nullif,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructType

from tillstar.functions.columns import explode_structs
from tillstar.functions.numerals import (
    is_numeric_string,
    parse_double,
    parse_flag,
    parse_money,
    parse_whole_number,
)
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.schemas import BIGINT, BOOLEAN, DOUBLE, MONEY, TEXT
from tillstar.sources.scratch import temporary_table

NULL_MARKER = "NA"

_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    BOOLEAN: parse_flag,
    BIGINT: parse_whole_number,
    DOUBLE: parse_double,
    MONEY: parse_money,
}
# One bit per inferable type. A column gets the first type that is compatible with all its values.
_TYPE_BITS = {BOOLEAN: 1, BIGINT: 2, DOUBLE: 4}
_SPLIT_KEY = ("file_path", "split")
_MULTI_LINE_OPTIONS = {"multiLine": True, "escape": '"', "recursiveFileLookup": True}


@dataclass(frozen=True)
class CsvDataset:
    """A typed table and its raw ``header``. Columns with empty or duplicate names are renamed in the table."""

    header: Sequence[str]
    table: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> CsvDataset:
    """Read a CSV file or a folder of CSV files. Empty fields become null, except in string columns.

    Without a schema, column names come from the first file's header. A column is inferred as boolean, bigint or
    double if all its values parse as that type, and as string otherwise; dates remain strings. With a schema,
    values that fail to parse also become null. Nothing is materialized: every action re-reads the files.

    With ``multi_line``, quoted fields may contain line breaks. Files are then not splittable and each is read
    by a single task, so a large dataset should be spread over many files.
    """
    if multi_line:
        header = schema.names if schema else _read_multi_line_header(spark, path)
        records = spark.read.csv(
            path, _string_schema_ddl(len(header)), header=True, **_MULTI_LINE_OPTIONS
        )
    else:
        lines = read_csv_lines(spark.read, path)
        header = schema.names if schema else _read_header(lines, path)
        records = with_parsed_fields(
            with_record_flag(lines).filter("is_record"), len(header)
        )
    types = (
        [struct_field.dataType for struct_field in schema]
        if schema
        else _infer_column_types(records, len(header))
    )
    typed_columns = [
        cast_field(index, types[index]).alias(name)
        for index, name in enumerate(deduplicate_column_names(header))
    ]
    return CsvDataset(header, records.select(*typed_columns))


def read_csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read raw lines with their file path and ``split`` offset, in batch or streaming mode."""
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def with_record_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_record`` (false for empty lines and headers) to ``read_csv_lines`` output or a micro-batch of it.

    The header is the first line of the split at offset 0, so the input must not have been filtered or shuffled.
    """
    is_header = (col("split") == 0) & (col("line_in_split") == 1)
    numbered_df = lines.withColumn("line_in_split", _running_count_in_split(lit(True)))
    return numbered_df.withColumn("is_record", ~is_header & (col("line_text") != ""))


@contextmanager
def numbered_lines(
    spark: SparkSession, lines: DataFrame, chosen: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``with_record_flag`` output with ``line_no`` and ``number`` added, and the count of ``chosen`` lines.

    ``number`` counts ``chosen`` lines from 1 in file and line order. The lines are materialized once to keep the
    splits stable. Adding each split's offset to its local counts avoids sorting or shuffling the lines.
    """
    with temporary_table(
        lines.withColumn("number_in_split", _running_count_in_split(chosen)), spark
    ) as materialized_df:
        split_counts = F.max("line_in_split").alias("lines"), F.max(
            "number_in_split"
        ).alias("numbers")
        # The unpartitioned window is safe: it sees one row per split, and Spark already holds a list of all splits.
        lines_before = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("split")
        ) - col("lines")
        numbers_before = F.sum("numbers").over(Window.orderBy(*_SPLIT_KEY)) - col(
            "numbers"
        )
        offsets = {"lines_before": lines_before, "numbers_before": numbers_before}
        with temporary_table(
            materialized_df.groupBy(*_SPLIT_KEY).agg(*split_counts).withColumns(offsets)
        ) as offsets_df:
            numbered_df = join_lookups(
                materialized_df,
                Lookup(offsets_df, _SPLIT_KEY),
                spread_by=["line_in_split"],
            ).select(
                *lines.columns,
                (col("lines_before") + col("line_in_split")).alias("line_no"),
                (col("numbers_before") + col("number_in_split")).alias("number"),
            )
            yield numbered_df, offsets_df.agg(F.sum("numbers")).first()[0] or 0


def with_parsed_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse each line into ``num_fields`` string columns, accessible through ``field``.

    Short records are padded with empty fields and extra fields are dropped. ``misfit`` is true in both cases.
    """
    options = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    parsed = from_csv(
        "line_text", f"{_string_schema_ddl(num_fields)}, misfit string", options
    )
    # Use a generator so each line is parsed once; the optimizer would inline a plain expression into later filters.
    return lines.select("*", explode_structs([parsed])).withColumn(
        "misfit", col("misfit").isNotNull()
    )


def field(index: int) -> Column:
    """Return the ``with_parsed_fields`` field at a zero-based index as a string, or null if it is ``NULL_MARKER``."""
    return nullif(coalesce(f"field_{index}", lit("")), lit(NULL_MARKER))


def cast_field(index: int, data_type: DataType) -> Column:
    """Cast a ``field`` to ``data_type``, returning null if it cannot be parsed."""
    text = field(index)
    return (
        _PARSERS[data_type](text) if data_type in _PARSERS else text.try_cast(data_type)
    )


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique, ignoring case. Empty or duplicate names get their position as a suffix."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(header, start=1):
        name = raw_name or f"column_{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _string_schema_ddl(num_fields: int) -> str:
    return ", ".join(f"field_{index} string" for index in range(num_fields))


def _running_count_in_split(condition: Column) -> Column:
    """Return the inclusive running count of matching lines per split, without the shuffle a window would need.

    Only the split's hash and the condition flag are sent to Python, never the line text.
    """

    def running_count(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split, running_total = None, 0
        for splits, flags in batches:
            splits = splits.to_numpy()
            counts = flags.to_numpy(zero_copy_only=False).astype(np.int64)
            split_starts = np.flatnonzero(np.diff(splits, prepend=~splits[:1]))
            for split, segment in zip(
                splits[split_starts], np.split(counts, split_starts[1:])
            ):
                segment[:] = segment.cumsum() + (
                    running_total if split == current_split else 0
                )
                current_split, running_total = split, segment[-1]
            yield pa.array(counts)

    return arrow_udf(running_count, BIGINT).asNondeterministic()(
        xxhash64(*_SPLIT_KEY), condition
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _read_multi_line_header(spark: SparkSession, path: str) -> list[str]:
    first_file = _list_files(spark, path).agg(F.min("path")).first()[0]
    names = first_file and spark.read.csv(first_file, **_MULTI_LINE_OPTIONS).first()
    if not names:
        raise ValueError(f"{path} holds no header line")
    return [name or "" for name in names]


def _read_header(lines: DataFrame, path: str) -> list[str]:
    """Read column names from the first line of the first non-empty file, without opening any other file."""
    files_df = _list_files(lines.sparkSession, path).select("_metadata.file_path")
    current_path = ""
    while (
        current_path := files_df.filter(col("file_path") > current_path)
        .agg(F.min("file_path"))
        .first()[0]
    ):
        if line := lines.filter(
            (col("file_path") == current_path) & (col("split") == 0)
        ).first():
            return next(csv.reader([line.line_text])) or [""]
    raise ValueError(f"{path} holds no header line")


def _infer_column_types(records: DataFrame, num_fields: int) -> list[DataType]:
    text = col("text")
    values = records.select(
        posexplode(array(*map(field, range(num_fields)))).alias("index", "text")
    ).filter(text != "")
    type_mask = (
        when(parse_flag(text).isNotNull(), _TYPE_BITS[BOOLEAN])
        .when(
            parse_whole_number(text).isNotNull(),
            _TYPE_BITS[BIGINT] | _TYPE_BITS[DOUBLE],
        )
        .when(is_numeric_string(text), _TYPE_BITS[DOUBLE])
        .otherwise(0)
    )
    column_masks = dict(values.groupBy("index").agg(bit_and(type_mask)).collect())

    def resolve_type(index: int) -> DataType:
        return next(
            (
                data_type
                for data_type, bit in _TYPE_BITS.items()
                if column_masks.get(index, bit) & bit
            ),
            TEXT,
        )

    return [resolve_type(index) for index in range(num_fields)]
