"""Read ZIP-packaged web archives (WACZ) without extracting them.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes under ``indexes/``,
which list each record's file, offset and length. ``read_index`` loads the indexes as a DataFrame of byte ranges within
the packages. Filter it as needed; ``read_records`` then fetches only those ranges, splitting a large package across
many tasks. Executors open the packages with PyArrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import json
import posixpath
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from tillstar.llm import warc
from tillstar.llm.tasks import map_rows
from tillstar.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    iter_members,
    read_range,
)

INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, timestamp string, mime string"
RECORD_SCHEMA = (
    "package string, offset bigint, record_id string, record_type string, url string, refers_to string, "
    "headers map<string, string>, payload binary, payload_digest string"
)
# Records starting in the same block of this size go to one task, which coalesces nearby records into a single read.
BYTES_PER_READ = 1 << 20
INDEX_BYTES_PER_SPLIT = 32 << 20

_SPLIT_SCHEMA = "package string, name string, start bigint, stop bigint"
_MAX_GAP_BYTES = 64 << 10
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records from the ``.wacz`` packages at ``path``. See ``read_records``."""
    return read_records(read_index(spark, path))


def read_index(
    spark: SparkSession, path: str, split_bytes: int = INDEX_BYTES_PER_SPLIT
) -> DataFrame:
    """Return one row per indexed record: ``package``, ``offset``, ``length``, ``url``, ``timestamp`` and ``mime``.

    An uncompressed index is split across tasks like any text file. An empty directory yields no rows. A package that
    is corrupt, has WARC files but no index, or has ZIP-compressed WARC files raises an ``ArchiveError`` with its path.
    """
    packages = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.wacz")
        .load(path)
        .select("path")
    )
    splits = map_rows(packages, partial(_plan_index_splits, split_bytes), _SPLIT_SCHEMA)
    return map_rows(
        _repartition_pointers(splits, "package", "name", "start"),
        _read_index_entries,
        INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record referenced by each index row, as ``RECORD_SCHEMA``. Rows with a null range are skipped.

    ``headers`` has lowercase keys, and ``payload_digest`` is computed from the fetched payload. A revisit record has
    an empty payload, and its ``refers_to`` is the ID of the record that stores the payload.
    """
    ranges = index.select("package", "offset", "length").dropna()
    ranges = ranges.withColumn("stretch", floor(col("offset") / BYTES_PER_READ))
    sorted_ranges = _repartition_pointers(
        ranges, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return map_rows(sorted_ranges, _fetch_records, RECORD_SCHEMA)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    authority, _, relative_path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{relative_path}"


def _repartition_pointers(pointers: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce these tiny rows, which reference much larger data."""
    return pointers.repartition(
        int(pointers.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ArchiveError, zlib.error) as error:
            raise ArchiveError(f"{package}: {error}") from error


def _plan_index_splits(split_bytes: int, packages: Iterator[tuple]) -> Iterator[tuple]:
    for (package,) in packages:
        with _open_package(package) as file:
            _, indexes = _list_members(file)
        for name, index in indexes.items():
            step = (
                split_bytes
                if index.method == STORED and not name.endswith(".gz")
                else sys.maxsize
            )
            yield from (
                (package, name, start, start + step)
                for start in range(0, index.size, step)
            )


def _read_index_entries(splits: Iterator[tuple]) -> Iterator[tuple]:
    for package, *split in splits:
        with _open_package(package) as file:
            yield from (
                (package, *entry) for entry in _read_split_entries(file, *split)
            )


def _read_split_entries(
    file: pa.NativeFile, index_name: str, start: int, stop: int
) -> Iterator[tuple]:
    """Yield entries for the index lines that begin in ``(start, stop]``. The first split also reads the first line."""
    warcs, indexes = _list_members(file)
    locate_warc = cache(
        lambda warc_name: (warcs[warc_name].data_offset(file), warcs[warc_name].size)
    )
    position = start
    for line in _iter_lines(_read_member(file, indexes[index_name], start)):
        if position > stop:
            break
        if (
            (position > start or not start)
            and line.strip()
            and not line.startswith(b"!")
        ):
            yield _parse_index_entry(line, locate_warc)
        position += len(line) + 1


def _list_members(file: pa.NativeFile) -> tuple[dict[str, Member], dict[str, Member]]:
    """Return the WARC files keyed by base name, and the indexes keyed by full path."""
    members = [member for member in iter_members(file) if not member.name.endswith("/")]
    warcs = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.startswith("archive/")
    }
    indexes = {
        member.name: member
        for member in members
        if _INDEX_NAME_PATTERN.fullmatch(member.name)
    }
    if warcs and not indexes:
        raise ArchiveError("there is no index")
    if any(member.method != STORED for member in warcs.values()):
        raise ArchiveError(
            "a WARC file has ZIP compression, so its records cannot be read by range"
        )
    return warcs, indexes


def _parse_index_entry(
    line: bytes, locate_warc: Callable[[str], tuple[int, int]]
) -> tuple:
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        offset = int(fields["offset"])
        length = int(fields["length"])
        warc_start, warc_size = locate_warc(posixpath.basename(fields["filename"]))
    except (ValueError, KeyError, TypeError) as error:
        raise ArchiveError(
            f"an index line names no record of the package: {line[:200]!r}"
        ) from error
    if offset < 0 or offset + length > warc_size:
        raise ArchiveError(
            f"an index line points outside its WARC file: {line[:200]!r}"
        )
    return warc_start + offset, length, fields.get("url"), timestamp, fields.get("mime")


def _read_member(
    file: pa.NativeFile, member: Member, skip_bytes: int
) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} has an unknown compression")
    start = member.data_offset(file)
    offsets = range(skip_bytes, member.size, BYTES_PER_READ)
    chunks = (
        read_range(file, start + offset, min(BYTES_PER_READ, member.size - offset))
        for offset in offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress(chunks, _RAW_DEFLATE)
    return _decompress(chunks, _GZIP) if member.name.endswith(".gz") else chunks


def _decompress(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ArchiveError("an index is cut short")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(ranges: Iterator[tuple]) -> Iterator[tuple]:
    for package, package_ranges in groupby(ranges, lambda row: row[0]):
        with _open_package(package) as file:
            for group in _coalesce_ranges(
                (offset, offset + length) for _, offset, length, _ in package_ranges
            ):
                base_offset = group[0][0]
                data = read_range(
                    file, base_offset, max(stop for _, stop in group) - base_offset
                )
                for start, stop in group:
                    headers, payload = warc.parse_record(
                        data[start - base_offset : stop - base_offset]
                    )
                    fields = (
                        headers.get(f"warc-{name}")
                        for name in ("record-id", "type", "target-uri", "refers-to")
                    )
                    yield package, start, *fields, headers, payload, warc.payload_digest(
                        payload
                    )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group: list[tuple[int, int]] = []
    for start, stop in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES
            or start - group[0][0] > BYTES_PER_READ
        ):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group
