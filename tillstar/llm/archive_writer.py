"""Write web pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import json
import re
import string
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, unhex

from tillstar.llm import warc
from tillstar.llm.archive_reader import resolve_filesystem
from tillstar.llm.tables import bigint_id, text_bytes, whole_text, working_tables
from tillstar.llm.tasks import map_rows
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources import files

PAGE_ID_HEADER = "WARC-Page-ID"
# Each WARC file's index is sorted in memory, so a task rolls over to a new file after this many records.
RECORDS_PER_FILE = 100_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PATTERN = re.compile(r"(?:[^:/]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest ID is written as a
    response record and the others as revisit records that reference it. Each task streams one package to a temporary
    file and renames it on completion.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL becomes ``about:blank``;
    other URLs are percent-encoded as needed for a header. Duplicate rows each get a record, and a page with a null ID
    is always a response record. Empty input produces an empty directory.
    """
    spark = pages.sparkSession
    file_system, output_path = files.get_filesystem_and_path(spark, folder)
    if file_system.exists(output_path):
        raise FileExistsError(folder)
    file_system.mkdirs(output_path)
    writer = partial(
        _write_package,
        files.qualify_path(spark, folder),
        (captured or datetime.now(UTC)).astimezone(UTC),
    )

    payloads = pages.select(
        bigint_id("page_id"),
        whole_text("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    payloads = payloads.withColumn("digest", unhex(sha2("payload", 256)))
    id_aggs = F.min("page_id").alias("first"), F.max("page_id").alias("holder")
    id_bounds = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*id_aggs)
    )
    with working_tables(spark) as materialise:
        duplicate_digests = materialise(
            id_bounds.filter(col("first") < col("holder")).drop("first")
        )
        joined = join_lookups(
            payloads, Lookup(duplicate_digests, ["digest"]), spread_by=["page_id"]
        )
        counts = map_rows(
            joined.select("page_id", "url", "payload", "holder"),
            writer,
            "records bigint",
        )
        return counts.agg(F.sum("records")).first()[0] or 0


def _write_package(
    folder: str, captured: datetime, pages: Iterator[tuple]
) -> Iterator[tuple[int]]:
    """Write a partition as one package. Retries are idempotent: each moves its own temporary file to the same path."""
    page = next(pages, None)
    if page is None:
        return
    file_system, path = resolve_filesystem(folder)
    tmp_path = f"{path}/_draft-{uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        tmp_path, buffer_size=1 << 20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = []
        while page is not None:
            name, index_lines = f"data-{len(resources) // 2:05d}", []
            records = _build_and_index_records(
                chain([page], pages), captured, f"{name}.warc.gz", index_lines
            )
            resources.append(_add_member(package, f"archive/{name}.warc.gz", records))
            resources.append(
                _add_member(package, f"indexes/{name}.cdxj", sorted(index_lines))
            )
            page, record_count = next(pages, None), record_count + len(index_lines)
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    file_system.move(
        tmp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.wacz"
    )
    yield (record_count,)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_and_index_records(
    pages: Iterator[tuple], captured: datetime, name: str, index_lines: list[bytes]
) -> Iterator[bytes]:
    """Yield the records for one WARC file, appending their CDXJ entries to ``index_lines``."""
    offset = 0
    for _, (page_id, url, payload, canonical_id) in zip(range(RECORDS_PER_FILE), pages):
        url = quote(url, string.punctuation) or "about:blank"
        digest = f"sha1:{warc.payload_digest(payload)}"
        is_revisit = None not in (page_id, canonical_id) and page_id < canonical_id
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": _record_id(canonical_id, digest) if is_revisit else None,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            PAGE_ID_HEADER: page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        record = warc.format_record(
            headers,
            _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        )
        mime = "warc/revisit" if is_revisit else "text/html"
        entry = {
            "url": url,
            "mime": mime,
            "digest": digest,
            "filename": name,
            "offset": offset,
            "length": len(record),
        }
        index_lines.append(
            f"{_surt_key(url)} {captured:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
        )
        offset += len(record)
        yield record


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, e.g. ``org,example)/page``. Escape ``!``, since a leading one marks a comment."""
    host, rest = _URL_PATTERN.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}".replace("!", "%21")
