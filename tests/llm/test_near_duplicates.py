from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    shingle_set,
    find_similar_groups,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillstar.llm import comparison, near_duplicates, queries
from tillstar.llm.comparison import DocumentComparator
from tillstar.llm.minhash import MinHash
from tillstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(docs, shingle_size):
    groups = find_similar_groups(docs, shingle_size)
    return sort_rows(
        (
            doc_id,
            len(shingle_set(text, shingle_size)),
            groups.get(doc_id),
            groups.get(doc_id) == doc_id,
        )
        for doc_id, text in docs
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 60, 90])
def test_estimates_are_corrected_for_random_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for seed in range(100):
        words = random_text(seed, 200).encode().split()
        signatures = [
            minhash.sketch(b" ".join(words[start : start + 100]))[3]
            for start in (0, 100 - shared)
        ]
        estimates.append(minhash.estimate(minhash.unpack(signatures), 0)[1])
    assert len(signatures[0]) == 24 * bits
    assert np.mean(estimates) == pytest.approx(shared / (200 - shared), abs=0.02)


def test_sample_data_matches_brute_force(spark, sample_folder):
    docs = read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    assert rows(queries.near_duplicates(spark, sample_folder)) == brute_force_groups(
        docs, 2
    )


def test_pairs_match_at_threshold_but_not_below(spark):
    docs = []
    for pair_index in range(200):
        words = random_text(pair_index, 104).split()
        docs += [
            (2 * pair_index, " ".join(words)),
            (2 * pair_index + 1, " ".join(words[: 84 - pair_index % 2])),
        ]
    duplicates_df = near_duplicate_groups(table(spark, docs)).filter("not kept")
    assert rows(duplicates_df, "doc_id", "component_id") == [
        (first_id + 1, first_id) for first_id in range(0, 400, 4)
    ]


def test_transitive_matches_form_one_component(spark):
    words = random_text("chain", 700).split()
    doc_ids = random.Random(0).sample(range(60), 60)
    docs = [
        (doc_id, " ".join(words[10 * step : 10 * step + 100]))
        for step, doc_id in enumerate(doc_ids)
    ]
    assert rows(
        near_duplicate_groups(table(spark, docs)).select("component_id").distinct()
    ) == [(0,)]


def test_tiling_skewed_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_TILE", 25)
    base_text = random_text("base", 150)
    variants = [
        apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(250)
    ]
    docs = list(
        enumerate(
            [
                *variants,
                *(
                    apply_random_edits(text, -seed, 3)
                    for seed, text in enumerate(variants[::4], 1000)
                ),
            ]
        )
    )
    expected = brute_force_groups(docs, 5)
    assert 20 < len({row[2] for row in expected}) < 200
    assert rows(near_duplicate_groups(table(spark, docs))) == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of cell members passed to each ``DocumentComparator.links`` call."""
    member_counts = []
    original_links = DocumentComparator.links

    def links_spy(self, cells_df):
        member_counts.append(cells_df.count())
        return original_links(self, cells_df)

    monkeypatch.setattr(DocumentComparator, "links", links_spy)
    return member_counts


def test_comparisons_scale_linearly_for_large_duplicate_group(spark, compared):
    base_text = random_text("base", 150)
    docs = [
        (doc_id, apply_random_edits(base_text, doc_id, 2 * (doc_id != 1234)))
        for doc_id in range(3000)
    ]
    assert rows(drop_near_duplicates(table(spark, docs))) == docs[:1]
    assert sum(compared) <= 2 * len(docs)


def test_comparisons_scale_linearly_when_original_is_missing(spark, compared):
    base_text = random_text("base", 150)
    docs = [
        (doc_id, apply_random_edits(base_text, doc_id, 4 + doc_id % 2))
        for doc_id in range(4000)
    ]
    assert (
        drop_near_duplicates(table(spark, docs), MinHash(shingle_words=2)).count() == 1
    )
    assert compared[0] <= 1.05 * len(docs)


def test_pages_sharing_a_template_skip_all_pairs_tiling(spark, compared, monkeypatch):
    membership_counts = []
    original_with_activity = DocumentComparator.with_activity

    def with_activity_spy(self, members_df):
        membership_counts.append(members_df.count())
        return original_with_activity(self, members_df)

    monkeypatch.setattr(DocumentComparator, "with_activity", with_activity_spy)
    template = random_text("template", 104)
    docs = [(doc_id, f"{template} {random_text(doc_id, 17)}") for doc_id in range(6000)]
    docs += [(6000 + doc_id, f"{text} and more") for doc_id, text in docs[:10]]
    duplicates_df = near_duplicate_groups(table(spark, docs)).filter("not kept")
    assert rows(duplicates_df, "doc_id", "component_id") == [
        (6000 + doc_id, doc_id) for doc_id in range(10)
    ]
    # Tiling every page would replicate each member into about six cells per neighbourhood.
    assert compared[1] <= 1.25 * membership_counts[0]


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    member_counts = []
    original_map_groups = comparison.map_groups

    def map_groups_spy(cells_df, *args):
        member_counts.append(cells_df.count())
        return original_map_groups(cells_df, *args)

    monkeypatch.setattr(comparison, "map_groups", map_groups_spy)
    docs = [(1, f"{random_text(1, 60)} more"), *[(2, random_text(1, 60))] * 3000]
    assert rows(
        near_duplicate_groups(table(spark, docs)), "doc_id", "component_id"
    ) == [(doc_id, 1) for doc_id, _ in docs]
    assert max(member_counts) == 2


def test_handles_edge_case_rows(spark, as_if_large):
    text = random_text(1, 60)
    other_text = random_text(2, 60)
    long_text = random_text(3, 100_000)
    docs = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, ""), (None, text), (None, None)],
        *[
            (5, "One"),
            (6, "oNE\v"),
            (7, "É"),
            (8, "é"),
            (9, "a\u00a0b"),
            (10, "a b"),
            (11, "b a"),
        ],
        *[
            (-(2**63), text),
            (12, text),
            (12, text),
            (12, other_text),
            (2**63 - 1, f"{other_text} more"),
        ],
        *[
            (13, long_text),
            (14, apply_random_edits(long_text, 0, 500)),
            (15, long_text[: len(long_text) // 2] + random_text(4, 50_000)),
        ],
    ]
    input_df = with_conflicting_columns(table(spark, docs), "kept")
    assert rows(near_duplicate_groups(input_df)) == brute_force_groups(docs, 5)
    deduped_df = drop_near_duplicates(
        input_df.filter("doc_id is null or doc_id between 1 and 6")
    )
    assert rows(deduped_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
