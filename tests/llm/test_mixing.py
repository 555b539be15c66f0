from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import NON_DEFAULT_CONF, plan_of, rows
from tillstar.llm import mixing, queries
from tillstar.llm.mixing import MixConfig, mix_sources
from tillstar.llm.shuffling import permute_indexes, shard_counts
from tillstar.session import changed_settings

SCHEMA = "doc_id bigint, text string, source string"
# Each word encodes its document id and its position in that document.
DOCS = [
    (
        doc_id,
        " ".join(f"{doc_id}:{position}" for position in range(doc_id % 70)),
        "aabc"[doc_id % 4],
    )
    for doc_id in range(400)
]
RECIPE = MixConfig(
    {"a": 1, "b": 2, "c": 9}, total_share=1.1, block_tokens=16, shard_blocks=50
)


def brute_force_targets(source_sizes, weights, token_budget):
    capped = {}
    while True:
        uncapped = [source for source in source_sizes if source not in capped]
        allocations = {
            source: (token_budget - sum(capped.values()))
            * weights[source]
            / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_contains_each_index_once(size):
    assert sorted(permute_indexes(np.arange(size), size, [1])) == list(range(size))


def test_permutations_are_uncorrelated_with_input_and_across_seeds():
    first, second = (
        permute_indexes(np.arange(10_000), 10_000, [seed]) for seed in (1, 2)
    )
    assert (
        np.abs(np.corrcoef([np.arange(10_000), first, second]) - np.eye(3)).max() < 0.05
    )
    assert permute_indexes(np.array([10**12]), 10**13, [1])[0] < 10**13


def test_shards_are_full_vary_in_composition_and_exhaust_quotas():
    quotas = [6000, 0, 3000, 1037]
    cumulative_counts = np.zeros(4)
    counts_by_shard = []
    for shard in range(101):
        offsets, counts = shard_counts(quotas, shard, 100, seed=3)
        assert offsets.tolist() == cumulative_counts.tolist()
        cumulative_counts = cumulative_counts + counts
        counts_by_shard = [*counts_by_shard, counts]
    assert cumulative_counts.tolist() == quotas
    assert np.sum(counts_by_shard, axis=1).tolist() == [100] * 100 + [37]
    assert 3 < np.std(counts_by_shard[:100], axis=0)[0] < 9


def test_sample_data_meets_token_targets(spark, sample_folder):
    docs = read_parquet_rows(sample_folder, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(source_sizes))}
    targets = brute_force_targets(source_sizes, weights, 1.5 * source_sizes.total())
    sampled_by_source = Counter()
    usage = queries.source_mix(spark, sample_folder).collect()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(split_words(text))) for doc_id, text, _ in docs
    ]
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.size * (row.target // row.source_size) <= row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
    assert sampled_by_source == pytest.approx(targets, abs=0.51)


def test_blocks_documents_and_usage_agree_on_tokens(spark):
    mix = mix_sources(table(spark, DOCS, SCHEMA), RECIPE)
    blocks = mix.blocks().collect()
    tokens_by_source = defaultdict(list)
    for _, text, source in DOCS:
        tokens_by_source[source] += text.split()
    for block in blocks:
        start = tokens_by_source[block.source].index(block.tokens[0])
        assert (
            start % 16 == 0
            and block.tokens
            == tokens_by_source[block.source][start : start + len(block.tokens)]
        )
        assert block.doc_ids == sorted(
            {int(token.split(":")[0]) for token in block.tokens}
        )
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * len(tokens_by_source)

    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert max(token_counts.values()) == 2
    assert (
        Counter(
            token for (text,) in rows(mix.documents(), "text") for token in text.split()
        )
        == token_counts
    )
    sampled_by_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert rows(mix.usage(), "doc_id", "taken") == [
        (doc_id, sampled_by_doc[doc_id]) for doc_id in range(400)
    ]


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def sample_blocks(docs, config):
        return rows(mix_sources(table(spark, docs, SCHEMA), config).blocks())

    baseline = sample_blocks(DOCS, RECIPE)
    with changed_settings(spark, NON_DEFAULT_CONF):
        assert sample_blocks(DOCS[::-1], RECIPE) == baseline
    assert sample_blocks(DOCS, replace(RECIPE, seed=1)) != baseline


def test_token_ids_can_be_mixed(spark):
    encoded_docs = [(1, [1, 2, 3], "a"), (2, [4, 5], "a"), (3, None, "a")]
    docs_df = table(spark, encoded_docs, "doc_id int, ids array<int>, source string")
    mix = mix_sources(docs_df, MixConfig({"a": 1}, block_tokens=2), tokens=col("ids"))
    assert rows(mix.blocks(), "tokens") == [([1, 2],), ([3, 4],), ([5],)]
    assert "Broadcast" not in plan_of(mix.pieces)


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = "word\n" * 300_000
    docs = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, " x\ty ", None),
        (4, long_text, ""),
    ]
    docs += [(3, "same", "a"), (3, "same", "a"), (3, "other", "a")]
    mix = mix_sources(
        with_conflicting_columns(table(spark, docs, SCHEMA), "epoch"),
        replace(queries.MIX_CONFIG, total_share=9),
    )
    usage = rows(mix.usage(), "doc_id", "size", "taken")
    assert usage == [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        *[(3, 1, 2)] * 3,
        (4, 300_000, 600_000),
    ]
    assert Counter(rows(mix.documents(), "doc_id", "text", "source")) == Counter(
        docs[2:] * 2
    )
    assert_conflicting_columns_preserved(mix.documents())


def test_handles_empty_input(spark):
    mix = mix_sources(table(spark, [], SCHEMA), RECIPE)
    assert [df.count() for df in (mix.usage(), mix.blocks(), mix.documents())] == [
        0,
        0,
        0,
    ]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        mix_sources(table(spark, DOCS, SCHEMA), RECIPE)


def test_duplicate_rows_each_contribute_their_tokens(spark):
    docs_df = table(
        spark,
        [(None, "a b c", "web")] * 500,
        "doc_id bigint, text string, source string",
    )
    blocks = (
        mix_sources(docs_df, MixConfig({"web": 1}, block_tokens=7)).blocks().collect()
    )
    assert sorted(token for block in blocks for token in block.tokens) == sorted(
        "abc" * 500
    )
