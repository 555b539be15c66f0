"""Helpers for running NumPy and Python code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tillstar.sources import files
from tillstar.sources.scratch import scratch_path

PARTITION_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_PACKAGE_ROOT = Path(__file__).parents[1]
_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(PARTITION_BYTES * 7 // 8))
    context = spark.sparkContext
    if context.applicationId in _prepared_app_ids or not _PACKAGE_ROOT.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_ROOT.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_ROOT.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, "library") + ".zip"
    file_system, hadoop_path = files.get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(files.qualify_path(spark, path))
    _prepared_app_ids.add(context.applicationId)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` takes a batch of values per input and returns one tuple per row."""
    prepare_workers(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.array(
                list(compute(*map(_to_python_values, batch.columns))), arrow_type
            )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on its result.
    compute_udf = arrow_udf(compute_batches, output_schema).asNondeterministic()
    result_name = f"_{uuid4().hex}"
    arguments = struct(
        *[value.alias(f"input_{index}") for index, value in enumerate(inputs)]
    )
    output_columns = {name: col(result_name)[name] for name in output_schema.names}
    return (
        rows.withColumn(result_name, compute_udf(arguments))
        .withColumns(output_columns)
        .drop(result_name)
    )


def map_batches(
    rows: DataFrame,
    convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``convert`` to each size-bounded, non-empty batch using ``mapInArrow``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            result for batch in split_batches(batches) for result in convert(batch)
        ),
        schema,
    )


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``convert`` as tuples. Input and output are serialized as Arrow batches."""
    prepare_workers(rows.sparkSession)
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = convert(
            row
            for batch in split_batches(batches)
            for row in zip(*map(_to_python_values, batch.columns))
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(row_batch, arrow_type))
            for row_batch in _batch_rows(output_rows)
        )

    return rows.mapInArrow(convert_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    convert: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``convert`` to the rows of each key. Groups must be bounded in size; small groups share an Arrow batch."""
    key_index = rows.columns.index(key)

    def convert_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, lambda row: row[key_index]):
            yield from convert(list(group))

    return map_rows(
        rows.repartition(key).sortWithinPartitions(key), convert_groups, schema
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of at most ``PARTITION_BYTES``. An oversized row gets its own batch."""
    for batch in batches:
        midpoint = batch.num_rows // 2
        if midpoint and batch.nbytes > PARTITION_BYTES:
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def _to_python_values(array: pa.Array) -> Sequence:
    """Convert an Arrow array to Python values, with list values as NumPy arrays."""
    return (
        array.to_numpy(zero_copy_only=False)
        if pa.types.is_list(array.type)
        else array.to_pylist()
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if batch_bytes >= PARTITION_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
