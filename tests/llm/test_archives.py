from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillstar.llm import queries
from tillstar.llm.archive_reader import read_archives, read_index, read_records
from tillstar.llm.archive_writer import write_archives
from tillstar.llm.zip_directory import ArchiveError, iter_members, read_range

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_CONTENT_TYPE = "application/http; msgtype=response"


def brute_force_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        higher_ids = [
            other_id
            for other_id in same_payload_ids
            if None not in (other_id, page_id) and other_id > page_id
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "revisit" if higher_ids else "response"
        ), max(higher_ids, default=None)


def record(url: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n {url}\r\nContent-Type: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_package(
    path, warcs, index_name="indexes/index.cdxj", warc_method=zipfile.ZIP_STORED
):
    """Write a WACZ package with a compressed index, as a third-party tool would."""
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(path, "w") as package:
        package.mkdir("archive")
        for name, records in warcs.items():
            package.writestr(f"archive/{name}", b"".join(records), warc_method)
            for i, record_bytes in enumerate(records):
                offset = sum(map(len, records[:i]))
                entry = {
                    "url": f"{name}/{i}",
                    "filename": name,
                    "offset": str(offset),
                    "length": str(len(record_bytes)),
                }
                index_lines.append(f"key 2024 {json.dumps(entry)}\n".encode())
        content = (
            map(gzip.compress, index_lines)
            if index_name.endswith(".gz")
            else index_lines
        )
        package.writestr(index_name, b"".join(content), zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    stream = io.BytesIO()
    contents = {"long": b"PK\x05\x06" * 30, "empty": b"", "näme": b"x" * 50}
    with zipfile.ZipFile(stream, "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
        package.comment = (
            b"PK\x05\x06 looks like the end of a directory, but is a comment PK\x05\x06"
        )
    assert (b"PK\x06\x06" in stream.getvalue()) == zip64
    file = pa.BufferReader(stream.getvalue())
    assert {
        member.name: read_range(file, member.data_offset(file), member.size)
        for member in iter_members(file)
    } == contents


def test_range_reads_member_beyond_4gb_offset(spark, tmp_path):
    with open(tmp_path / "sparse.wacz", "wb") as file:
        file.seek(5 << 30)
        write_package(file, {"a.warc": [record("far", "text/plain", b"away")]})
    ((offset, payload),) = rows(
        read_archives(spark, str(tmp_path)), "offset", "payload"
    )
    assert offset > 5 << 30 and payload == b"away"


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [b"", b"PK\x05\x06", b"junk" * 9, b"PK\5\6" + bytes(11) + b"\t" + bytes(6)],
)
def test_rejects_invalid_central_directory(content):
    with pytest.raises(ArchiveError):
        list(iter_members(pa.BufferReader(content)))


@pytest.mark.parametrize("index_name", ["indexes/index.cdxj", "indexes/index.cdx.gz"])
def test_reads_third_party_packages(spark, tmp_path, index_name):
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    plain_records = [
        record(
            "a",
            HTTP_CONTENT_TYPE,
            chunked_header + b"2\r\nab\r\n3;x\r\n\r\nc\r\n0\r\n\r\n",
        ),
        record("b", HTTP_CONTENT_TYPE, chunked_header + b"<p>"),
    ]
    warcs = {
        "plain.warc": plain_records,
        "packed.warc.gz": [gzip.compress(record("c", "text/plain", b"x\r\n\r\ny"))],
    }
    write_package(tmp_path / "my crawl 100%.wacz", warcs, index_name)
    actual = rows(read_archives(spark, str(tmp_path)), "url", "payload")
    assert actual == [("a", b"ab\r\nc"), ("b", b"<p>"), ("c", b"x\r\n\r\ny")]


@pytest.mark.parametrize("split_bytes", [1, 97, 5000])
def test_single_package_is_split_across_partitions(spark, tmp_path, split_bytes):
    pages = [
        (page_id, f"http://example.org/{page_id}", random_text(page_id, 9000))
        for page_id in range(60)
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path / "packages")
    )
    index_df = read_index(spark, str(tmp_path / "packages"), split_bytes)
    for df in (index_df, read_records(index_df)):
        urls, partition_ids = zip(*rows(df.select("url", spark_partition_id())))
        assert list(urls) == sorted(url for _, url, _ in pages)
        assert len(set(partition_ids)) > 1


def test_filtered_index_reads_only_matching_records(spark, tmp_path):
    # The first record is intentionally corrupt.
    write_package(
        tmp_path / "a.wacz",
        {"a.warc": [b"\x1f\x8b broken", record("b", "text/plain", b"sound")]},
    )
    index_df = read_index(spark, str(tmp_path))
    assert rows(read_records(index_df.filter("url = 'a.warc/1'")), "payload") == [
        (b"sound",)
    ]
    with pytest.raises(
        PythonException, match="a.wacz: a record cannot be decompressed"
    ):
        read_records(index_df).collect()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"warc_method": zipfile.ZIP_DEFLATED}, "read by range"),
        ({"index_name": "x"}, "no index"),
    ],
)
def test_rejects_packages_without_range_read_support(spark, tmp_path, options, message):
    write_package(
        tmp_path / "a.wacz", {"a.warc": [record("a", "text/plain", b"")]}, **options
    )
    with pytest.raises(PythonException, match=message):
        read_index(spark, str(tmp_path)).collect()


def test_written_packages_are_valid_and_round_trip(spark, tmp_path):
    pages = [
        (
            page_id,
            f"https://www.example.org/{page_id}",
            random_text(page_id % 50, page_id % 50),
        )
        for page_id in range(80)
    ]
    assert (
        write_archives(
            table(spark, pages, PAGES_SCHEMA),
            str(tmp_path / "new folder"),
            min_revisit_bytes=100,
        )
        == 80
    )
    for path in (tmp_path / "new folder").iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert gzip.decompress(
                package.read("archive/data-00000.warc.gz")
            ).startswith(b"WARC/1.1\r\n")
            assert package.read("indexes/data-00000.cdxj").startswith(b"org,example)/")
    expected = [
        (url, b"" if page_id < 30 and len(html.encode()) >= 100 else html.encode())
        for page_id, url, html in pages
    ]
    assert rows(
        read_archives(spark, str(tmp_path / "new folder")), "url", "payload"
    ) == sorted(expected)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), str(tmp_path))


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("the executor is lost")

    pages_df = table(
        spark,
        [(page_id, "http://a", random_text(page_id, 20_000)) for page_id in range(100)],
        PAGES_SCHEMA,
    )
    assert (
        write_archives(
            pages_df.coalesce(1).mapInArrow(fail_once, PAGES_SCHEMA),
            str(tmp_path / "packages"),
        )
        == 100
    )
    assert read_archives(spark, str(tmp_path / "packages")).count() == 100


def test_sample_data_matches_brute_force(spark, sample_folder):
    pages = read_parquet_rows(sample_folder, "pages", "page_id", "url", "html")
    assert rows(queries.archived_pages(spark, sample_folder)) == sort_rows(
        brute_force_records(pages)
    )


EDGE_CASE_PAGES = [
    *[
        (1, None, None),
        (2, "", ""),
        (None, "http://a", "same"),
        (3, "http://é !\r\nWARC-Type: x", "same"),
    ],
    *[(4, "!", "same")] * 2,
    *[
        (5, "http://a/" + "b" * 100_000, "語" * 2_000_000),
        (5, "x", "\r\n\r\nWARC/1.1\r\n\0"),
        (-(2**63), "y", ""),
    ],
]


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, as_if_large, pages):
    with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(queries.archived_pages(spark, str(tmp_path))) == sort_rows(
        brute_force_records(pages)
    )
