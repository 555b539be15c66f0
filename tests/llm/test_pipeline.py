from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    random_text,
    find_repeated_spans,
    find_similar_groups,
    table,
    with_conflicting_columns,
    remove_spans,
    split_words,
)
from tests.support import sort_rows, rows
from tillstar.llm.queries import VOCABULARY_FILE
from tillstar.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def run_stages(spark, docs, folder):
    results = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.columns == COLUMNS for result in results[1:-1])
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample_folder):
    *stage_dfs, encoded = run_stages(
        spark, spark.read.parquet(f"{sample_folder}/documents.parquet"), sample_folder
    )
    _, clean, deduped, trimmed, mixed = (rows(df, "doc_id", "text") for df in stage_dfs)

    labels = rows(
        spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id", "toxic"
    )
    outcomes = Counter((toxic, doc_id in dict(clean)) for doc_id, toxic in labels)
    assert outcomes[0, False] <= 0.01 * outcomes[0, True]
    assert outcomes[1, False] >= 3 * outcomes[1, True]

    groups = find_similar_groups(clean, 5)
    assert deduped == [doc for doc in clean if groups[doc[0]] == doc[0]] != clean

    kept = [
        (doc_id, remove_spans(text, spans))
        for (doc_id, text), spans in zip(deduped, find_repeated_spans(deduped))
    ]
    assert (
        trimmed
        == [(doc_id, text.decode(errors="ignore")) for doc_id, text in kept if text]
        != deduped
    )

    before, after = (
        Counter((doc_id, word) for doc_id, text in docs for word in split_words(text))
        for docs in (trimmed, mixed)
    )
    assert after <= before + before
    assert after.total() == pytest.approx(1.5 * before.total(), abs=20)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert rows(encoded, "doc_id", "token_ids") == sort_rows(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in mixed
    )
    assert rows(corpus_pipeline.run(spark, sample_folder)) == rows(encoded)


# The insult is synthetic test data.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (None, random_text(0, 20)),
    *[(3, random_text(3, 20))] * 2,
    (4, "you 1diot"),
    (5, random_text(3, 20)),
]
EDGE_CASE_DOCS = [
    (*doc, None, None, None) for doc in [*EDGE_CASE_TEXTS, (6, random_text(6, 50_000))]
]


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        ("toxicity", [4]),
        ("minhash_near_dedup", [3, 5]),
        ("suffix_array_dedup", [5]),
        ("bpe_encoding", []),
    ],
)
def test_stages_handle_edge_case_rows(spark, tmp_path, stage, lost):
    table(spark, [(None, 1), (1, None)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCS, corpus_pipeline.DOCUMENTS_SCHEMA),
        "toxicity",
        "removed",
        "token_ids",
    )
    result = dict(corpus_pipeline.PIPELINE_STAGES)[stage](spark, docs, str(tmp_path))
    assert Counter(doc_id for (doc_id,) in rows(result, "doc_id")) == Counter(
        doc[0] for doc in EDGE_CASE_DOCS
    ) - Counter(lost)


def test_mix_handles_edge_case_rows(spark):
    mixed = corpus_pipeline.mix(
        spark,
        with_conflicting_columns(
            table(spark, EDGE_CASE_DOCS, corpus_pipeline.DOCUMENTS_SCHEMA)
        ),
        "",
    )
    assert {doc_id for (doc_id,) in rows(mixed, "doc_id")} == {None, 3, 4, 5, 6}


def test_empty_corpus(spark, sample_folder):
    assert run_stages(
        spark, table(spark, [], corpus_pipeline.DOCUMENTS_SCHEMA), sample_folder
    )[-1].isEmpty()
