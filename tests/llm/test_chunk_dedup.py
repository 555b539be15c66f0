from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillstar.llm import queries
from tillstar.llm.chunk_dedup import GEAR_TABLE, Chunker, with_repeated_chunks_removed


def brute_force_chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    hashes = {}
    rolling_hash = 0
    result = []
    for offset, byte in enumerate(data):
        if byte >> 6 != 2:
            hashes[offset] = rolling_hash
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
    start = 0
    while start < len(data):
        candidates = [
            offset for offset in range(start + 24, start + 129) if offset in hashes
        ]
        boundaries = [offset for offset in candidates if hashes[offset] < 2**16 // 24]
        stop = (
            boundaries[0]
            if boundaries
            else (
                len(data)
                if len(data) <= start + 128
                else min(candidates, key=hashes.get)
            )
        )
        result.append(data[start:stop])
        start = stop
    return result


def chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start:stop] for start, stop in pairwise(Chunker().borders(data))]


def brute_force_dedup(docs):
    chunked_docs = [(doc_id, brute_force_chunks(text)) for doc_id, text in docs]
    min_id_by_chunk = {}
    for doc_id, doc_chunks in sorted(
        (doc for doc in chunked_docs if doc[0] is not None), reverse=True
    ):
        min_id_by_chunk.update(dict.fromkeys(doc_chunks, doc_id))
    for doc_id, doc_chunks in chunked_docs:
        deduped_bytes = duplicate_run = b""
        for chunk in [*doc_chunks, b""]:
            if chunk and doc_id is not None and min_id_by_chunk[chunk] < doc_id:
                duplicate_run += chunk
            else:
                deduped_bytes = (
                    deduped_bytes
                    + (duplicate_run if len(duplicate_run) < 50 else b"")
                    + chunk
                )
                duplicate_run = b""
        yield doc_id, deduped_bytes.decode(), len(doc_chunks)


@settings(deadline=None)
@given(st.text(max_size=300), st.integers(1, 200))
def test_chunks_match_reference_rolling_hash(text, repeats):
    assert chunks((text * repeats)[:3000]) == brute_force_chunks(
        (text * repeats)[:3000]
    )


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 5000)
    assert 42 < len(text.encode()) / len(chunks(text)) < 54
    assert (
        len(set(chunks(f"A {text[:9000]} new {text[9000:]}")) - set(chunks(text))) <= 6
    )


def test_chunking_is_shift_resistant_on_repetitive_text():
    for word in random_text(1, 50).split():
        assert set(chunks(f"{word} " * 60)[2:-2]) & set(chunks("x" + f"{word} " * 60))


def test_sample_data_matches_brute_force(spark, sample_folder):
    expected = brute_force_dedup(
        read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert rows(
        queries.repeated_chunks(spark, sample_folder), "doc_id", "text", "n_chunks"
    ) == sort_rows(expected)


def test_removes_duplicate_passages_at_any_offset_and_preserves_other_docs(spark):
    docs = [
        (
            doc_id,
            f"{random_text(doc_id, doc_id % 97)} {random_text(f'shared {doc_id % 200}', 55)}.",
        )
        for doc_id in range(400)
    ]
    changed_df = with_repeated_chunks_removed(table(spark, docs)).filter(
        "kept_text != text"
    )
    changed_ids = {doc_id for (doc_id,) in rows(changed_df, "doc_id")}
    assert min(changed_ids) >= 200
    assert len(changed_ids) >= 198


def test_handles_edge_case_rows(spark, as_if_large):
    text = random_text(1, 100)
    long_text = random_text(2, 30_000)
    docs = [
        (1, None),
        (2, ""),
        (None, text),
        (3, text),
        (3, text),
        (3, long_text),
        (4, text + "語" * 900),
        (5, "語" * 700),
    ]
    docs += [
        (6, long_text[-900:]),
        (7, random_text(7, 50) * 4),
        (8, "short"),
        (9, "short"),
        (None, None),
    ]
    deduped_df = with_repeated_chunks_removed(
        with_conflicting_columns(table(spark, docs), "n_chunks")
    )
    assert rows(deduped_df, "doc_id", "kept_text", "n_chunks") == sort_rows(
        brute_force_dedup(docs)
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert with_repeated_chunks_removed(table(spark, [])).count() == 0


def test_rejects_non_increasing_chunk_sizes():
    with pytest.raises(ValueError, match="must rise"):
        Chunker(shortest=64, mean=64)
