"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends where it falls below a threshold (Xia et al., "FastCDC",
2016). The hash depends only on the last few bytes, so an insertion affects only nearby boundaries, and a passage gives
the same chunks regardless of its position. Each chunk digest is owned by the lowest ``doc_id`` that contains it.

Unlike ``suffix_dedup``, this leaves partial chunks at the edges of a passage, but it needs only one row per chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list
from xxhash import xxh3_128_digest

from tillstar.llm import spans
from tillstar.llm.arrays import mix64
from tillstar.llm.tables import left_join_as_struct, bigint_id, text_bytes
from tillstar.llm.tasks import map_batches, with_computed_columns

# Each step shifts the hash by one bit and adds the byte's table entry, so the hash covers only the last 16 bytes.
GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)

_MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with sizes in bytes. The last chunk may be shorter; UTF-8 characters are never split."""

    shortest: int = 24
    mean: int = 48
    longest: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.shortest < self.mean <= self.longest - _MAX_UTF8_CHAR_BYTES:
            raise ValueError(
                "chunk lengths must rise from shortest over mean to longest"
            )

    def borders(self, text: bytes) -> list[int]:
        """Return the start offset of each chunk, followed by the length of the text.

        If no hash falls below the threshold within the maximum chunk size, as in repetitive text, split at the
        minimum hash so that the boundary is still content-defined.
        """
        data = np.frombuffer(text, np.uint8)
        hashes, shift = GEAR_TABLE.take(data), 1
        while shift < GEAR_BITS:
            hashes[shift:] += hashes[:-shift] << shift
            shift *= 2
        is_continuation_byte = data[1:] & 0xC0 == 0x80
        hashes = np.where(is_continuation_byte, np.int32(1 << GEAR_BITS), hashes[:-1])
        candidates = [
            *(
                np.flatnonzero(hashes < (1 << GEAR_BITS) // (self.mean - self.shortest))
                + 1
            ).tolist(),
            len(text),
        ]

        boundaries, idx = [0], 0
        while (start := boundaries[-1]) < len(text):
            min_end = start + self.shortest
            max_end = start + self.longest
            idx = bisect_left(candidates, min_end, idx, len(candidates) - 1)
            in_range = candidates[idx] <= max_end
            boundaries.append(
                candidates[idx]
                if in_range
                else min_end + int(hashes[min_end - 1 : max_end].argmin())
            )
        return boundaries


def with_repeated_chunks_removed(
    docs: DataFrame, chunker: Chunker = Chunker(), min_bytes: int = 50
) -> DataFrame:
    """Remove chunks that also occur in a document with a lower ``doc_id``, in runs of at least ``min_bytes`` bytes.

    Adds ``removed`` (the maximal half-open spans of UTF-8 bytes), ``kept_bytes`` and ``kept_text`` (the remaining
    content), and ``n_chunks``. Shorter runs are kept, because an isolated short chunk may be a common phrase.

    Null and empty texts have no chunks, and long texts are never truncated. Rows that share an ID are not deduplicated
    against each other, even if identical. A row with a null ID is left intact and does not affect other rows.
    """

    def extract_digests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        digests = [
            _hash_chunks(text, chunker.borders(text))
            for text in batch["text"].to_pylist()
        ]
        high, low = np.concatenate(digests).T.copy()
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(doc_digests) for doc_digests in digests]
        )
        yield pa.record_batch({"high": high, "low": low, "doc_id": doc_ids})

    def deduplicate(
        doc_id: int | None, text: bytes, owned_digests: np.ndarray | None
    ) -> tuple:
        boundaries = chunker.borders(text)
        owned = set(() if owned_digests is None else owned_digests.tolist())
        is_duplicate = (
            doc_id is not None and low not in owned
            for low in _hash_chunks(text, boundaries)[:, 1].tolist()
        )
        runs = spans.merge_spans(compress(pairwise(boundaries), is_duplicate))
        return (
            *spans.remove_spans(
                text,
                [(start, stop) for start, stop in runs if stop - start >= min_bytes],
            ),
            len(boundaries) - 1,
        )

    # Collect the digests each document owns, rather than those it duplicates, to avoid a join on the digest. A digest
    # that occurs in every document then shuffles only one row per task.
    texts = docs.select(bigint_id(), text_bytes().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    digests = map_batches(
        texts, extract_digests, "high bigint, low bigint, doc_id bigint"
    )
    owners = (
        digests.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")).drop("high")
    )
    owned_digests = (
        owners.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("low").alias("owned"))
    )
    joined, struct_col = left_join_as_struct(
        docs, owned_digests, {"doc_id": bigint_id()}
    )
    inputs = bigint_id(), text_bytes(), col(struct_col)["owned"]
    return with_computed_columns(
        joined,
        partial(map, deduplicate),
        f"{spans.SPAN_REMOVAL_SCHEMA}, n_chunks bigint",
        *inputs,
    ).drop(struct_col)


def _hash_chunks(text: bytes, boundaries: list[int]) -> np.ndarray:
    """Return the 128-bit digest of each chunk as a pair of int64 values."""
    digest_bytes = b"".join(
        [xxh3_128_digest(text[start:stop]) for start, stop in pairwise(boundaries)]
    )
    return np.frombuffer(digest_bytes, "<i8").reshape(-1, 2)
