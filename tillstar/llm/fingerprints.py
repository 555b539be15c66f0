"""Document fingerprinting with consistent weighted sampling.

Each sample selects one weighted term from a document, using random numbers that depend only on the term. Two documents
produce the same sample with probability equal to their generalised Jaccard similarity: the sum of per-term minimum
weights divided by the sum of per-term maximum weights (Ioffe, "Improved consistent sampling, weighted minhash and L1
sketching", 2010).
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, array_size, zip_with
from xxhash import xxh3_64_intdigest

from tillstar.llm.arrays import GOLDEN_GAMMA, mix64
from tillstar.llm.tables import whole_text
from tillstar.llm.tasks import with_computed_columns

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def with_fingerprints(
    docs_df: DataFrame, samples: int = 64, **source_columns: str
) -> DataFrame:
    """Add a ``fingerprint`` of ``text``: an array of ``samples`` integers for use with ``estimate_similarity``.

    Keyword arguments override this default by mapping output column names to text columns. Terms are lower-cased words
    split on ASCII whitespace and punctuation, and a term that occurs n times has weight 1 + ln n. Texts are never
    truncated, and identical texts have identical fingerprints. Null texts and texts without words get all zeros.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    source_columns = source_columns or {"fingerprint": "text"}

    def compute_fingerprints(*columns: Sequence[str]) -> Iterator[tuple]:
        terms, weights = zip(
            *(_compute_term_weights(text) for texts in columns for text in texts)
        )
        return zip(*np.split(sample_signatures(terms, weights, samples), len(columns)))

    schema = ", ".join(f"`{name}` array<int>" for name in source_columns)
    return with_computed_columns(
        docs_df, compute_fingerprints, schema, *map(whole_text, source_columns.values())
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of their texts' similarity."""
    matches = array_remove(
        zip_with(first, second, lambda left, right: left == right), False
    )
    return array_size(matches) / array_size(first)


def sample_signatures(
    terms: Sequence[np.ndarray], weights: Sequence[np.ndarray], samples: int
) -> np.ndarray:
    """Compute one signature row for each set of distinct 64-bit terms with positive weights."""
    sizes = np.array([len(doc_terms) for doc_terms in terms])
    signatures = np.zeros((len(sizes), samples), np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    terms, log_weights = np.concatenate(terms), np.log(np.concatenate(weights)).astype(
        np.float32
    )

    # A (term, weight) pair hashes the same in every document, so deduplicate the pairs and hash each once.
    unique_pairs, inverse_indexes = np.unique(
        terms + mix64(log_weights.view(np.uint32)), return_inverse=True
    )
    unique_indexes = np.empty(len(unique_pairs), np.int64)
    unique_indexes[inverse_indexes] = np.arange(len(inverse_indexes))
    terms, log_weights = terms[unique_indexes], log_weights[unique_indexes]
    for sample, seed in enumerate(mix64(np.arange(samples))):
        signatures[sizes > 0, sample] = np.minimum.reduceat(
            _weighted_hashes(terms ^ seed, log_weights).take(inverse_indexes), starts
        )
    return signatures.view(np.int32)


def _weighted_hashes(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each term's sampling key into the upper 32 bits and a hash of the term and its step into the lower 32.

    The term with the smallest key is the one sampled. ``step_size`` and ``scale`` follow Gamma(2, 1), as each is the
    negative logarithm of a product of two uniform variates.
    """
    bits = mix64(seeds)
    uniform = (
        bits.view(np.uint16).reshape(-1, 4).T.astype(np.float32, order="C") + 0.5
    ) * 2.0**-16
    step_size, scale = -np.log(uniform[:2] * uniform[2:])
    term_hashes = (bits * GOLDEN_GAMMA >> np.uint64(32)).astype(np.uint32)
    offset = (term_hashes >> 8).astype(np.float32) * 2.0**-24
    step = np.floor(log_weights / step_size + offset)
    sampling_key = scale * np.exp(-step_size * (step - offset + 1))
    # Positive floats sort in the same order as their bit patterns.
    return sampling_key.view(np.uint32).astype(np.uint64) << np.uint64(
        32
    ) | term_hashes + step.astype(np.int32).view(np.uint32)


def _compute_term_weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())
    terms = np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts))
    return terms, 1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))
