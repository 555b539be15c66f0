"""Seeded shuffling and sampling that each task can compute independently for its own shard."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillstar.llm.arrays import mix64

_FEISTEL_ROUNDS = 6


def permute_indexes(indexes: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map indexes through a pseudorandom permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next even power of two, with cycle walking for out-of-range values.
    """
    half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys:
            left, right = right, left ^ mix64(right ^ key) & mask
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def shard_counts(
    quotas: Sequence[int], shard: int, shard_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts for all preceding shards combined and for this shard.

    Counts are multinomial samples weighted by the quotas, and sum exactly to the quotas across all shards.
    The shard range is bisected with one sample per split, so each shard needs O(log n) samples for n shards.
    """
    counts = np.array(quotas, np.int64)
    preceding_counts = np.zeros_like(counts)
    start = 0
    stop = -(-int(counts.sum()) // shard_size)
    while stop - start > 1:
        middle = (start + stop) // 2
        left_counts = _sample_capped_multinomial(
            counts,
            (middle - start) * shard_size,
            np.random.default_rng([seed, start, stop]),
        )
        if shard < middle:
            counts, stop = left_counts, middle
        else:
            preceding_counts = preceding_counts + left_counts
            counts = counts - left_counts
            start = middle
    return preceding_counts, counts


def _sample_capped_multinomial(
    quotas: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multinomial sample, resampling any slots that exceed a quota."""
    counts = np.zeros_like(quotas)
    while remaining_slots := num_slots - counts.sum():
        remaining_quotas = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining_slots, remaining_quotas / remaining_quotas.sum()),
            remaining_quotas,
        )
    return counts
