from __future__ import annotations

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    find_repeated_spans,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    remove_spans,
)
from tests.support import LARGE_DATA_CONF, sort_rows, recorded_writes, rows
from tillstar.llm import anchors, queries
from tillstar.llm.suffix_array import compute_plcp, suffix_array
from tillstar.llm.suffix_dedup import with_repeats_removed
from tillstar.session import changed_settings

PASSAGE = random_text("passage", 30)


def assert_matches_brute_force(spark, docs, window=50, **options):
    result = with_repeats_removed(table(spark, docs), window, **options).collect()
    expected = [
        (*doc, spans, remove_spans(doc[1], spans))
        for doc, spans in zip(docs, find_repeated_spans(docs, window))
    ]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)


def get_candidate_ranges(spark, docs):
    texts = table(spark, docs).select(
        "doc_id", lit(0).alias("variant"), col("text").cast("binary")
    )
    return anchors.find_candidate_ranges(texts, anchors.Winnowing(50, 32))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80), st.integers(1, 4))
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [b"", *(text[start:] for start in order)]
    expected = [len(commonprefix(pair)) for pair in pairwise(suffixes)]
    assert compute_plcp(data, order)[order].tolist() == expected


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, text = b"a", b"ab"
    while len(text) < 20_000:
        previous, text = text, text + previous
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert len(order) == len(text)
    assert all(text[first:] < text[second:] for first, second in pairwise(order))


def test_sample_data_matches_brute_force(spark, sample_folder):
    docs = read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(docs, find_repeated_spans(docs)):
        size = len(remove_spans(text, []))
        kept_bytes = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_passages(spark, sample_folder)) == sort_rows(expected)


def test_minimum_repeat_length_is_50_bytes(spark):
    text = PASSAGE.replace("é", "e")
    docs = [(1, text), (2, f"<{text[:49]}>"), (3, f"[{text[60:110]}]")]
    actual = rows(with_repeats_removed(table(spark, docs)), "doc_id", "kept_text")
    assert actual == [docs[0], docs[1], (3, "[]")]


def test_edge_case_rows(spark, as_if_large):
    other = random_text("other", 30)
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (None, other),
            (None, PASSAGE),
            (None, None),
        ],
        *[(-(2**63), PASSAGE), (2**63 - 1, PASSAGE + other)],
        *[(5, random_text(5, 20))] * 2,
        *[
            (6, random_text(6, 20) + PASSAGE),
            (6, PASSAGE + random_text(6, 20)),
            (7, random_text(7, 20) * 3),
        ],
        *[
            (8, random_text(8, 10)[:30]),
            (9, random_text(8, 10)[30:]),
            (10, random_text(8, 10)),
        ],
        *[(11, "a" * 30_000), (12, "b" + "a" * 50), (13, "\0" * 70), (14, "\0" * 60)],
        *[(15, "ab" * 9000), (16, "ba" * 40)],
    ]
    assert_matches_brute_force(spark, docs)


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONF], ids=["few_repeated_ids", "many_repeated_ids"]
)
def test_heavily_duplicated_row_is_searched_once(spark, session):
    docs = [
        (1, PASSAGE),
        *[(2, f"<{PASSAGE}")] * 3000,
        (2, f"{PASSAGE}>"),
        (3, PASSAGE),
    ]
    with changed_settings(spark, session), recorded_writes() as writes:
        actual = rows(with_repeats_removed(table(spark, docs)), "doc_id", "kept_text")
    assert actual == [(1, PASSAGE), *[(2, "<")] * 3000, (2, ">"), (3, "")]
    assert max(count for count, _ in writes) < 20


def test_long_text_is_searched_without_truncation(spark):
    long_text = random_text("long", 700_000)
    docs = table(
        spark,
        [
            (1, PASSAGE),
            (2, f"{long_text}#{PASSAGE}"),
            (3, long_text[-3000:]),
            (4, long_text[:2_000_000]),
        ],
    )
    assert rows(with_repeats_removed(docs), "doc_id", "kept_text") == [
        (1, PASSAGE),
        (2, f"{long_text}#"),
        (3, ""),
        (4, ""),
    ]


@pytest.mark.parametrize(("window", "anchor"), [(8, 8), (14, 8), (20, 13)])
def test_heavily_overlapping_texts_match_brute_force(spark, window, anchor):
    rng = random.Random(window)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, docs, window, anchor_bytes=anchor)


def test_kept_text_drops_partial_utf8_character(spark):
    row = (
        with_repeats_removed(table(spark, [(1, f"{PASSAGE}é"), (2, f"{PASSAGE}è!")]))
        .filter("doc_id = 2")
        .first()
    )
    assert (bytes(row.kept_bytes), row.kept_text) == ("è!".encode()[1:], "!")


@pytest.mark.parametrize("sample_share", [0.0, 0.2])
def test_hot_passage_is_split_across_buckets_and_still_deduplicated(
    spark, monkeypatch, sample_share
):
    monkeypatch.setattr(anchors, "SAMPLE_SHARE", sample_share)
    monkeypatch.setattr(anchors, "COPIES_PER_HOME", 1024)
    docs = [
        (
            doc_id,
            f"{random_text(doc_id % 2900, 4)} {PASSAGE[:70]} {random_text(-doc_id, 4)}",
        )
        for doc_id in range(5000)
    ]
    bucket_counts = (
        get_candidate_ranges(spark, docs)
        .groupBy("home")
        .agg(count_distinct("doc_id").alias("copies"))
    )
    assert bucket_counts.agg(F.max("copies")).first()[0] < 1500
    assert_matches_brute_force(spark, docs)


def test_heavily_duplicated_text_is_partitioned_by_offset_before_splitting_copies(
    spark,
):
    ranges = get_candidate_ranges(
        spark, [(doc_id, random_text("copied", 300)) for doc_id in range(5000)]
    )
    assert ranges.filter("split").isEmpty()
    assert (
        ranges.groupBy("home").sum("windows").agg(F.max("sum(windows)")).first()[0]
        < anchors.HOME_BYTES
    )


def test_candidate_ranges_exclude_unique_text(spark):
    docs = [
        (doc_id, random_text(doc_id, 500) + PASSAGE * (doc_id < 2))
        for doc_id in range(50)
    ]
    ranges = get_candidate_ranges(spark, docs).collect()
    assert {row.doc_id for row in ranges} == {0, 1}
    assert sum(row.windows for row in ranges) < 2 * len(PASSAGE.encode())


def test_empty_table_and_conflicting_columns(spark):
    assert with_repeats_removed(table(spark, [])).count() == 0
    deduped = with_repeats_removed(
        with_conflicting_columns(
            table(spark, [(1, PASSAGE), (2, PASSAGE)]), "kept_text"
        )
    )
    assert rows(deduped, "doc_id", "kept_text") == [(1, PASSAGE), (2, "")]
    assert_conflicting_columns_preserved(deduped)
