"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

Suffix sorting uses SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009).
PLCP construction follows Kaerkkaeinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import sliding_uint64, find_run_starts

_EMPTY = -1
_LOW_32_MASK = (1 << 32) - 1
_SHORTEST_WAVE, _LONGEST_WAVE = 1 << 10, 1 << 14


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_plcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array ``suffixes``, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    preceding = np.append(np.int16(-1), data[:-1])[suffixes]
    irreducible = find_run_starts(preceding)[1:]
    starts = suffixes[irreducible]
    left = suffixes[irreducible]
    right = suffixes[irreducible - 1]
    limits = starts + size - np.maximum(left, right)
    words = sliding_uint64(data)
    ends = np.arange(size)
    while len(starts):
        diff_bits = words[left] ^ words[right]
        match_ends = left + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        ends[starts] = np.minimum(match_ends, limits)
        active = np.flatnonzero((diff_bits == 0) & (match_ends < limits))
        starts = starts[active]
        left = left[active] + 8
        right = right[active] + 8
        limits = limits[active]
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. Requires at least two symbols, ending in a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    suffixes = _induced_sort(
        symbols,
        is_s_type,
        np.sort(symbols[lms_starts].astype(np.int64) << 32 | lms_starts) & _LOW_32_MASK,
    )
    lms_order = (np.cumsum(is_lms) - 1)[suffixes[is_lms[suffixes]]]
    del suffixes
    ranks = _rank_lms_substrings(symbols, lms_starts, lms_order)
    if ranks[lms_order[-1]] + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, lms_starts[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). Suffixes in a run of equal symbols share a type."""
    run_starts = find_run_starts(symbols)
    run_is_s_type = np.append(np.diff(symbols[run_starts]) > 0, True)
    return np.repeat(run_is_s_type, np.diff(run_starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order. ``lms_order`` lists them in sorted order."""
    lengths = np.diff(lms_starts, append=lms_starts[-1])[lms_order]
    positions = lms_starts[lms_order]
    is_duplicate = np.append(False, lengths[1:] == lengths[:-1])
    pending, depth = np.flatnonzero(is_duplicate), 0
    while len(pending):
        equal = (
            symbols[positions[pending] + depth]
            == symbols[positions[pending - 1] + depth]
        )
        is_duplicate[pending] = equal
        pending = pending[equal & (lengths[pending] > depth)]
        depth = depth + 1
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[lms_order] = np.cumsum(~is_duplicate) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the seeds left to right, then S-type suffixes from those right to left."""
    forward = _induce_pass(symbols, ~is_s_type, seeds)
    backward_seeds = np.append(forward[~is_s_type[forward]][::-1], len(symbols) - 1)
    return _induce_pass(
        symbols.max() - symbols, np.append(is_s_type[:-1], False), backward_seeds
    )[::-1]


def _induce_pass(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan the buckets once, inserting each suffix's predecessor at its bucket head if ``induce_mask`` selects it.

    All entries before the first empty slot are final, so they can be processed as one vectorized batch (a wave).
    """
    alphabet_size = int(symbols.max()) + 1
    seed_symbols = symbols[seeds]
    induced_counts = np.bincount(symbols[induce_mask], minlength=alphabet_size)
    bucket_sizes = induced_counts + np.bincount(seed_symbols, minlength=alphabet_size)
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    suffixes = np.full(bucket_sizes.sum(), _EMPTY)
    suffixes[np.arange(len(seeds)) + np.cumsum(induced_counts)[seed_symbols]] = seeds
    predecessor_buckets = np.roll(np.where(induce_mask, symbols, _EMPTY), 1)

    indexes = np.arange(_LONGEST_WAVE)
    cursor = 0
    batch_size = _SHORTEST_WAVE
    while cursor < len(suffixes):
        batch = suffixes[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + _SHORTEST_WAVE, _LONGEST_WAVE)
        sort_keys = (
            predecessor_buckets[batch].astype(np.int64) << 32 | indexes[: len(batch)]
        )
        sort_keys = sort_keys[sort_keys >= 0]
        sort_keys.sort()
        buckets = sort_keys >> 32
        slots = (
            bucket_heads[buckets]
            + indexes[: len(sort_keys)]
            - buckets.searchsorted(buckets)
        )
        suffixes[slots] = batch[sort_keys & _LOW_32_MASK] - 1
        np.add.at(bucket_heads, buckets, 1)
    return suffixes
