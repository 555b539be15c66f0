from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tillstar.llm.arrays import mix64
from tillstar.llm.fingerprints import (
    estimate_similarity,
    sample_signatures,
    with_fingerprints,
)


@pytest.mark.parametrize(
    ("size", "spread"), [(1, 1.0), (5, 0.3), (300, 0.1), (300, 2.0), (5000, 0.5)]
)
def test_collision_rate_matches_generalised_jaccard_similarity(size, spread):
    rng = np.random.default_rng(size)
    terms = mix64(np.arange(size))
    weights_a = rng.lognormal(0, 1, size)
    weights_b = weights_a * rng.lognormal(0, spread, size) * (np.arange(size) % 4 != 3)
    signatures = sample_signatures(
        [terms, terms[weights_b > 0]], [weights_a, weights_b[weights_b > 0]], 4000
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.025)


def test_fingerprint_is_independent_of_row_order_and_partitioning(spark):
    docs = [(doc_id, random_text(doc_id % 7, 10 * doc_id)) for doc_id in range(60)]
    expected = rows(with_fingerprints(table(spark, docs).coalesce(1)))
    assert rows(with_fingerprints(table(spark, docs[::-1]).repartition(7))) == expected


def test_similarity_reflects_weighted_term_overlap(spark):
    text = random_text(1, 400)
    long_text = random_text(3, 200_000)
    pairs = [
        ("One, two. TWO", "two one two", 1.0),
        (None, " ... ", 1.0),
        ("", "word", 0.0),
        (text, random_text(2, 400), 0.0),
        (text, f"{text} {random_text(2, 400)}", 0.5),
        (text, f"{text} " * 7, 1 / (1 + np.log(7))),
        (
            f"{long_text} {random_text(4, 100_000)}",
            f"{long_text} {random_text(5, 100_000)}",
            0.5,
        ),
    ]
    fingerprints_df = with_fingerprints(
        table(spark, pairs, "a string, b string, expected double"), 400, x="a", y="b"
    )
    for actual, expected in fingerprints_df.select(
        estimate_similarity("x", "y"), "expected"
    ).collect():
        assert actual == pytest.approx(expected, abs=0.08 if 0 < expected < 1 else 0)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(1, None), (None, "a b"), (2, "a b"), (2, "a b")]), "fingerprint"
    )
    fingerprints_df = with_fingerprints(docs_df, 4)
    null_id_fingerprint, null_text_fingerprint, *duplicate_fingerprints = (
        fingerprint for _, fingerprint in rows(fingerprints_df, "doc_id", "fingerprint")
    )
    assert null_text_fingerprint == [0] * 4 != null_id_fingerprint
    assert duplicate_fingerprints == [null_id_fingerprint] * 2
    assert_conflicting_columns_preserved(fingerprints_df)
    assert with_fingerprints(table(spark, [])).collect() == []
