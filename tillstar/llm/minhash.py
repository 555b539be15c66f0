"""b-bit MinHash sketches of a text's word shingles (Li and Koenig, "b-Bit minwise hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillstar.llm.arrays import mix64

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, buckets array<bigint>, signature binary"
)

# A pair is pruned without an exact comparison only if its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 6
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Defines the near-duplicate criteria and computes MinHash sketches with LSH banding.

    Words are split on ASCII whitespace, with A to Z lower-cased. Two texts with Jaccard similarity s share no bucket
    with probability (1 - s ** rows) ** bands: by default 3e-6 at 0.8, and less than 1e-12 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "shingle_words, bands and rows must be positive, and bits from 1 to 32"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Fewer than ``shingle_words`` words form one shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = mix64(hashes[:-1]) ^ word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray, bytes]:
        """Return a ``SKETCH_SCHEMA`` row: shingle count, set digest, one bucket per band, and the packed low bits."""
        shingles = self.shingles(text)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            products = (
                self._multipliers[:, None]
                * shingles[start : start + _SHINGLES_PER_BATCH]
            )
            min_hashes = np.minimum(min_hashes, products.min(axis=1))
        min_hashes >>= np.uint64(32)
        buckets = (
            mix64(min_hashes + self._multipliers)
            .reshape(self.bands, self.rows)
            .sum(axis=1)
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            buckets.view(np.int64),
            self._pack(min_hashes),
        )

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into an array of 64-bit words, indexed by (bit plane, word, signature)."""
        words = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        return words.transpose(1, 2, 0).copy()

    def estimate(self, signatures: np.ndarray, index: int) -> np.ndarray:
        """Estimate each unpacked signature's similarity to the one at ``index``, correcting for low-bit collisions."""
        mismatch_bits = np.bitwise_or.reduce(signatures ^ signatures[:, :, index, None])
        match_rate = 1 - np.bitwise_count(mismatch_bits).sum(axis=0) / len(
            self._multipliers
        )
        return (match_rate - self._chance) / (1 - self._chance)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact comparison."""
        match_rate = self._chance + (1 - self._chance) * self.threshold
        stddev = math.sqrt(match_rate * (1 - match_rate) / len(self._multipliers)) / (
            1 - self._chance
        )
        return self.threshold - _MARGIN_STDDEVS * stddev

    def confirms(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sets meets the Jaccard threshold, using integer arithmetic to avoid rounding."""
        return (
            intersection_sizes * self._ratio.denominator
            >= (size_sums - intersection_sizes) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def _chance(self) -> float:
        return 0.5**self.bits

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per multiply-shift hash function, which keeps the upper 32 bits of the product."""
        return mix64(np.arange(self.bands * self.rows)) | np.uint64(1)

    def _pack(self, min_hashes: np.ndarray) -> bytes:
        bit_planes = np.zeros(
            (self.bits, math.ceil(len(min_hashes) / 64) * 64), np.uint8
        )
        bit_planes[:, : len(min_hashes)] = min_hashes >> np.arange(
            self.bits, dtype=np.uint64
        )[:, None] & np.uint64(1)
        return np.packbits(bit_planes).tobytes()
