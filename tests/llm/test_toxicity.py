from __future__ import annotations

import math
import random
import re
import zlib

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tillstar.llm import queries
from tillstar.llm.folding import fold_and_tokenize
from tillstar.llm.toxicity import ENGLISH, Lexicon, learn_terms, with_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


# The insults and their obfuscated spellings in this file are synthetic test data.
@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!o7",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "i\u0336d\u0336iot",
        "id\u200biot",
    ],
)
def test_obfuscated_spellings_are_normalised(disguise):
    assert fold_and_tokenize(f"You {disguise}!") == ["you", "idiot"]
    assert ENGLISH.score(f"You {disguise}!") == ENGLISH.score("you idiot")


def test_accents_are_preserved_across_unicode_forms():
    assert fold_and_tokenize("AÑO an\u0303o ano") == ["año", "año", "ano"]


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("wipe off the soap scum", 0),
        ("wipe off the S0AP\n scum, you scum", 1),
        ("an idiot-proof oxymoron", 0),
        ("morons, worth1ess idiots", 3),
        ("go   to... hell", 1),
        ("go to hello", 0),
    ],
)
def test_whole_words_phrases_and_exceptions(text, hits):
    assert ENGLISH.score(text)[1] == hits


def test_hits_match_regex_reference():
    terms = {"ab": 1.0, "ab ba": 0.5, "*bb*": 0.25, "aa*": 2.0}
    exceptions = ["ab ab", "*abba*"]
    lexicon = Lexicon(terms, exceptions)
    rng = random.Random(0)

    def find_spans(entry, text):
        pattern = rf"(?=(\b{entry}\b))".replace(r"\b*", "").replace(r"*\b", "")
        return [match.span(1) for match in re.finditer(pattern, text)]

    for _ in range(500):
        text = " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(12)
        )
        exempt_spans = [
            span for entry in exceptions for span in find_spans(entry, text)
        ]
        hits = [
            (weight, *span)
            for term, weight in terms.items()
            for span in find_spans(term, text)
        ]
        weights = [
            weight
            for weight, start, stop in hits
            if not any(a <= start and stop <= b for a, b in exempt_spans)
        ]
        density = sum(weights) / math.sqrt(12 + 25)
        assert lexicon.score(text) == (
            pytest.approx(density / (density + 0.07)),
            len(weights),
        )


def test_score_is_normalised_by_text_length():
    assert (
        ENGLISH.score(f"{random_text(1, 20)} idiot")[0]
        > 0.5
        > ENGLISH.score(f"{random_text(1, 2000)} idiot")[0]
    )
    assert ENGLISH.score(random_text(1, 2000) + " idiot" * 10)[0] > 0.5


def test_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (3, "scum"),
        (3, "scum"),
        (4, "fine " * 1_000_000 + "moron"),
    ]
    scored = with_toxicity(with_conflicting_columns(table(spark, docs), "toxicity"))
    predictions = rows(scored.select("doc_id", col("toxicity") >= 0.5, "toxic_hits"))
    assert predictions == [
        (None, True, 1),
        (1, False, 0),
        (2, False, 0),
        (3, True, 1),
        (3, True, 1),
        (4, False, 1),
    ]
    assert rows(
        with_toxicity(table(spark, docs), Lexicon({"": 1.0}))
        .select("toxicity")
        .distinct()
    ) == [(0.0,)]
    assert_conflicting_columns_preserved(scored)


def test_learns_toxic_terms_but_not_cooccurring_words(spark):
    docs = [(i, f"the {random_text(i, 30)} {'Gr0blap' * (i < 40)}") for i in range(200)]
    docs += [
        (200 + i, f"groblap {random_text('near copies', 30)} {i}") for i in range(3)
    ]
    docs += [(300 + i, "the copied text") for i in range(50)] + [
        (400, None),
        (None, "lost"),
        (401, "odd"),
    ]
    labels = [
        (doc_id, int(doc_id is None or not 40 <= doc_id < 200))
        for doc_id, _ in docs[:-1]
    ]
    labels += [(401, None), (0, 1)]
    learned = learn_terms(
        with_conflicting_columns(table(spark, docs), "toxic"),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert learned == {"groblap": pytest.approx(1, abs=0.05)}


def test_learns_no_terms_without_both_classes(spark):
    docs = table(spark, [(doc_id, f"the word {doc_id}") for doc_id in range(9)])
    assert (
        learn_terms(
            docs, table(spark, [(doc_id, 1) for doc_id in range(9)], LABELS_SCHEMA)
        )
        == {}
    )
    assert learn_terms(table(spark, []), table(spark, [], LABELS_SCHEMA)) == {}
    assert with_toxicity(table(spark, [])).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder):
    docs, labels = (
        spark.read.parquet(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert queries.train_lexicon(docs, labels) == queries.train_lexicon(docs, flipped)


def test_held_out_precision_and_recall(spark, sample_folder):
    folder = sample_folder.removesuffix("0.01") + "0.1"
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.97
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.85
