"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

Texts and terms are normalized the same way. An Aho-Corasick automaton then matches all terms and exception phrases in
a single pass over each text, regardless of lexicon size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    split,
    sqrt,
    xxhash64,
)

from tillstar.functions.columns import union_all
from tillstar.llm.folding import fold_and_tokenize
from tillstar.llm.tables import bigint_id, whole_text, working_tables
from tillstar.llm.tasks import with_computed_columns

# Density is the sum of matched weights divided by sqrt(word count + PRIOR_WORDS), so a long text needs more hits than
# a short one without diluting them too much. The score is 0.5 when the density equals DENSITY_AT_HALF.
PRIOR_WORDS = 25
DENSITY_AT_HALF = 0.07

# Weight of a clean document relative to a toxic one when scoring a word during training.
_CLEAN_PENALTY = 2
_MIN_WEIGHT = 0.2
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive weights, plus exception phrases that suppress matches inside them.

    A typical insult has weight 1. Entries match on word boundaries; a ``*`` at either end allows a partial-word match
    on that side.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(0 < weight < math.inf for weight in self.terms.values()):
            raise ValueError("weights must be positive and finite")

    def extended(self, terms: Mapping[str, float]) -> Lexicon:
        """Return a copy with ``terms`` added, overriding the weights of any that already exist."""
        return Lexicon({**self.terms, **terms}, self.exceptions)

    def score(self, text: str) -> tuple[float, int]:
        """Return the toxicity score (0 to 1) and the number of matched terms."""
        words = fold_and_tokenize(text)
        weights = list(self._hits(f" {' '.join(words)} "))
        density = math.fsum(weights) / math.sqrt(len(words) + PRIOR_WORDS)
        return density / (density + DENSITY_AT_HALF), len(weights)

    def _hits(self, normalized_text: str) -> Iterator[float]:
        raw_matches = (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        )
        matches = sorted(
            (end - first_offset, end - last_offset, weight)
            for end, (first_offset, last_offset, weight) in raw_matches
        )
        exception_starts = [first for first, _, weight in matches if not weight]
        max_exception_ends = list(
            accumulate(
                (last for _, last, weight in matches if not weight), max, initial=-1
            )
        )
        return (
            weight
            for first, last, weight in matches
            if last > max_exception_ends[bisect_right(exception_starts, first)]
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton that maps each pattern to ``(first_offset, last_offset, weight)``.

        Offsets are measured back from the end of the pattern to its first and last letter. Exceptions have weight 0.
        If entries normalize to the same pattern, an exception takes precedence, followed by the highest weight.
        """
        automaton = ahocorasick.Automaton()
        entries = sorted(self.terms.items(), key=lambda entry: entry[1]) + [
            (entry, 0) for entry in self.exceptions
        ]
        for entry, weight in entries:
            if phrase := " ".join(fold_and_tokenize(entry)):
                prefix, suffix = (
                    "" if char == "*" else " " for char in (entry[0], entry[-1])
                )
                # The digit "1" normalizes to "i", but is also used as a substitute for "l".
                for spelling in (phrase, phrase.replace("l", "i")):
                    automaton.add_word(
                        prefix + spelling + suffix,
                        (len(phrase + suffix) - 1, len(suffix), weight),
                    )
        automaton.make_automaton()
        return automaton


# Baseline lexicon of common English insults and profanity, with exceptions for harmless phrases that contain them.
ENGLISH = Lexicon(
    terms={
        **dict.fromkeys(
            [
                "*fuck*",
                "asshole*",
                "bitch*",
                "go to hell",
                "kill yourself",
                "piece of shit",
            ],
            1.5,
        ),
        **dict.fromkeys(
            [
                "bastard*",
                "dumbass*",
                "idiot*",
                "imbecile*",
                "moron*",
                "scum",
                "scumbag*",
            ],
            1.0,
        ),
        **dict.fromkeys(
            [
                "dumb",
                "jerk",
                "loser*",
                "pathetic",
                "shit*",
                "shut up",
                "stupid*",
                "worthless",
            ],
            0.5,
        ),
    },
    exceptions=(
        "bastard file",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
    ),
)


def with_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add ``toxicity`` (0 to 1, where 0.5 or higher is toxic) and ``toxic_hits`` (the number of matched terms).

    Scores depend only on ``text``, which is never truncated. Null and empty texts score 0.
    """
    return with_computed_columns(
        docs,
        partial(map, lexicon.score),
        "toxicity double, toxic_hits bigint",
        whole_text(),
    )


def learn_terms(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> dict[str, float]:
    """Learn weighted words that separate toxic (1) from clean (0) documents in ``labels`` (``doc_id``, ``toxic``).

    Samples up to ``max_examples`` labels per class by id hash and returns at most ``max_terms`` words. Null labels and
    other label values are ignored, and duplicate texts count once. Returns an empty dict unless both classes have
    examples.

    A word's weight increases with the class purity of its documents and with its support relative to the
    highest-support word in each one. The second factor downweights rare words that merely co-occur with a real insult.
    """
    distinct_labels = (
        labels.select(bigint_id(), col("toxic").cast("int")).dropna().distinct()
    )
    sampled_labels = union_all(
        distinct_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    texts = docs.select(bigint_id(), whole_text().alias("text"))
    with working_tables(docs.sparkSession) as materialize_temp:
        examples = (
            texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
        )
        examples = with_computed_columns(
            examples, partial(map, _distinct_words), "words string", col("text")
        )
        examples = materialize_temp(
            examples.select(xxhash64("text").alias("example"), "toxic", "words")
        )
        if examples.select("toxic").distinct().count() < 2:
            return {}
        occurrences = examples.select(
            "example", "toxic", explode(split("words", " ")).alias("word")
        ).filter("word != ''")

        toxic_count = F.sum("toxic")
        penalty = _CLEAN_PENALTY * F.sum(1 - col("toxic")) + 1
        support = toxic_count - penalty
        purity = toxic_count / (toxic_count + penalty)
        word_stats = occurrences.groupBy("word").agg(
            support.alias("support"), purity.alias("purity")
        )
        candidates = materialize_temp(
            word_stats.filter(col("support") > 0)
            .orderBy(desc("support"), "word")
            .limit(max_terms)
        )

        hits = occurrences.filter(col("toxic") == 1).join(broadcast(candidates), "word")
        max_support = hits.groupBy("example").agg(F.max("support").alias("best"))
        weight = F.round(avg(col("purity") * sqrt(col("support") / col("best"))), 3)
        weights = (
            hits.join(broadcast(max_support), "example")
            .groupBy("word")
            .agg(weight.alias("weight"))
        )
        return dict(weights.filter(col("weight") >= _MIN_WEIGHT).collect())


def _distinct_words(text: str) -> tuple[str]:
    return (
        " ".join(
            {word for word in fold_and_tokenize(text) if len(word) <= _MAX_TERM_LENGTH}
        ),
    )
