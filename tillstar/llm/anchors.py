"""Candidate range selection and sharding for suffix array deduplication.

Each sliding window selects one of its substrings as its anchor, based only on content (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have identical anchors, so a window whose anchor occurs in no other document is
unique. Every other window gets a shard key (``home``) derived from its anchor's first occurrence. This co-locates
identical windows, and keeps a duplicated passage contiguous because all its anchors come from the same location.

Adjacent windows usually share an anchor. There is still about one anchor per ten bytes, too many to shuffle as rows,
so they are packed into one binary value per batch and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_binary_array,
    find_run_starts,
    mix64,
    split_bytes,
)
from tillstar.llm.tasks import map_batches
from tillstar.session import run_concurrently

TEXT_BYTES_PER_BUCKET = 6 << 20
# A shard holds the copies of up to HOME_LENGTH bytes of text. More copies shorten that span, to fit about HOME_BYTES.
HOME_LENGTH, HOME_BYTES = 1024, 1 << 20
# Above this count, copies are split across shards. A shorter span saves nothing, as each window needs all its bytes.
COPIES_PER_HOME = 1 << 14
# Documents are sampled to detect hot anchors that would skew a bucket. This affects partitioning only, never results.
SAMPLE_SHARE = 1 / 256
SAMPLED_COPIES_PER_SALT = 64
MAX_SALTED_ANCHORS = 1 << 20

_WINDOWS_PER_BATCH = 1 << 16
_PACKED_SCHEMA = "bucket int, records binary"
# A range of consecutive windows in one text, beginning at ``start``. ``key`` holds the anchor hash at first, and later
# the shard key. ``split`` is set if identical windows may have been assigned to another shard.
_RANGE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("split", "?"),
        ("key", "<i4"),
    ]
)
_RANGE_SCHEMA = (
    "doc_id bigint, variant int, start int, windows int, split boolean, key int"
)


@dataclass(frozen=True)
class Winnowing:
    """Window and anchor lengths in bytes. Longer anchors give fewer chance matches, but more anchors are selected."""

    window: int
    anchor: int

    def __post_init__(self) -> None:
        if not 8 <= self.anchor <= self.window:
            raise ValueError(
                "an anchor must have at least 8 bytes and fit into a window"
            )

    def stretches(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximal ranges of windows that share an anchor, and the 64-bit hashes of those anchors."""
        data, offsets = flatten_binary_array(batch["text"])
        batch_starts = range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH)
        if not batch_starts:
            return np.zeros(0, _RANGE_DTYPE), np.zeros(0, np.uint64)
        starts, positions, hashes = map(
            np.concatenate, zip(*(self._choose(data, start) for start in batch_starts))
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - self.window + 1
        )
        starts = np.maximum(starts, offsets[rows])
        rows, starts, stops, hashes = (
            values[starts < stops] for values in (rows, starts, stops, hashes)
        )

        run_starts = find_run_starts(rows, hashes)
        ranges = np.zeros(len(run_starts), _RANGE_DTYPE)
        for name in ("doc_id", "variant"):
            ranges[name] = batch[name].to_numpy()[rows[run_starts]]
        ranges["start"] = starts[run_starts] - offsets[rows[run_starts]]
        ranges["windows"] = np.add.reduceat(stops - starts, run_starts)
        return ranges, hashes[run_starts]

    def _choose(
        self, data: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For one batch of windows, return the offsets where the anchor changes and each anchor's position and hash."""
        words = sliding_uint64(
            data[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
        )
        ranks = words[: -self.anchor] * GOLDEN_GAMMA
        ranks &= np.uint64(0xFFFFFFFF00000000)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        covered = 1
        num_candidates = self.window - self.anchor + 1
        while covered < num_candidates:
            shift = min(covered, num_candidates - covered)
            ranks = np.minimum(ranks[:-shift], ranks[shift:])
            covered = covered + shift
        starts = find_run_starts(ranks)
        positions = ranks[starts].astype(np.uint32).astype(np.int64)
        hashes = np.zeros(len(positions), np.uint64)
        for word_offset in (*range(0, self.anchor - 8, 8), self.anchor - 8):
            hashes = mix64(hashes ^ words[positions + word_offset])
        return starts + offset, positions + offset, hashes


def find_candidate_ranges(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return ranges covering every window that may occur in another document, with a shard key in ``home``.

    ``texts`` must have non-null ``doc_id``, ``variant`` and binary ``text`` columns. Identical windows get the same
    shard key, unless all their ranges are marked ``split``. Hash collisions only add false positives.
    """
    total_bytes, hot_anchors = run_concurrently(
        texts.sparkSession,
        lambda: texts.agg(F.sum(length("text"))).first()[0] or 0,
        _find_frequent_anchors(texts, winnowing).toArrow,
    )
    num_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_anchors = hot_anchors.sort_by("anchor")
    copies_per_shard = COPIES_PER_HOME
    hot_keys = hot_anchors["anchor"].to_numpy()
    num_salts = _num_salts(hot_anchors["count"].to_numpy(), SAMPLED_COPIES_PER_SALT)

    def bucket_by_anchor(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ranges, hashes = winnowing.stretches(batch)
        if len(hot_keys):
            key_idx = np.searchsorted(hot_keys[:-1], hashes.view(np.int64))
            hot_idx = np.flatnonzero(hot_keys[key_idx] == hashes.view(np.int64))
            hashes[hot_idx] = mix64(
                hashes[hot_idx]
                + mix64(ranges["doc_id"][hot_idx]) % num_salts[key_idx[hot_idx]]
            )
            ranges["split"][hot_idx] = True
        ranges["key"] = hashes >> np.uint64(33)
        yield _pack(ranges, hashes, num_buckets)

    def bucket_by_document(bucket: pa.Table) -> pa.Table:
        sharded = _assign_shards(_unpack_ranges(bucket), copies_per_shard)
        return pa.Table.from_batches(
            [_pack(sharded, mix64(sharded["doc_id"]), num_buckets)]
        )

    anchored = map_batches(texts, bucket_by_anchor, _PACKED_SCHEMA)
    sharded = anchored.groupBy("bucket").applyInArrow(
        bucket_by_document, _PACKED_SCHEMA
    )
    return (
        sharded.groupBy("bucket")
        .applyInArrow(_merge_adjacent_ranges, _RANGE_SCHEMA)
        .withColumnRenamed("key", "home")
    )


def _find_frequent_anchors(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    def extract_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"anchor": winnowing.stretches(batch)[1].view(np.int64)})

    counts = (
        map_batches(
            texts.sample(SAMPLE_SHARE, seed=0), extract_anchors, "anchor bigint"
        )
        .groupBy("anchor")
        .count()
    )
    return (
        counts.filter(col("count") > SAMPLED_COPIES_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_ANCHORS)
    )


def _num_salts(counts: np.ndarray, max_per_salt: int) -> np.ndarray:
    """Return the number of salts per count, rounded up to a power of two so a passage's anchors usually agree on it."""
    return np.uint64(1) << np.ceil(
        np.log2(np.maximum(counts / max_per_salt, 1))
    ).astype(np.uint64)


def _assign_shards(ranges: np.ndarray, copies_per_shard: int) -> np.ndarray:
    """Filter a bucket to the ranges whose anchor may occur in another document, and assign each a shard key."""
    ranges = ranges.take(_stable_argsort(ranges["key"]))
    run_starts = find_run_starts(ranges["key"])
    run_lengths = np.diff(run_starts, append=len(ranges))

    def reduce_by_anchor(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, run_starts), run_lengths)

    doc_ids = ranges["doc_id"].copy()
    min_doc_ids = reduce_by_anchor(np.minimum, doc_ids)
    positions = reduce_by_anchor(
        np.maximum, np.where(doc_ids == min_doc_ids, ranges["start"], 0)
    )
    shared_idx = np.flatnonzero(
        (min_doc_ids < reduce_by_anchor(np.maximum, doc_ids)) | ranges["split"]
    )

    sharded = ranges.take(shared_idx)
    counts = np.repeat(run_lengths, run_lengths)[shared_idx]
    num_spans = _num_salts(
        np.minimum(counts, copies_per_shard), HOME_BYTES // HOME_LENGTH
    )
    span_ids = positions[shared_idx].astype(np.uint64) * num_spans // HOME_LENGTH
    num_salts = _num_salts(counts, copies_per_shard)
    shard_hashes = mix64(mix64(mix64(min_doc_ids[shared_idx]) + num_spans) + span_ids)
    sharded["key"] = mix64(
        shard_hashes + mix64(~sharded["doc_id"]) % num_salts
    ) >> np.uint64(33)
    sharded["split"] |= num_salts > 1
    return sharded


def _merge_adjacent_ranges(bucket: pa.Table) -> pa.Table:
    ranges = _unpack_ranges(bucket)
    ranges = ranges.take(
        np.lexsort([ranges[name] for name in ("start", "variant", "doc_id")])
    )
    gaps = ranges["start"] - (np.cumsum(ranges["windows"]) - ranges["windows"])
    run_starts = find_run_starts(
        gaps, *(ranges[name] for name in ("doc_id", "variant", "split", "key"))
    )
    merged = ranges.take(run_starts)
    merged["windows"] = np.add.reduceat(ranges["windows"], run_starts)
    return pa.table({name: merged[name].copy() for name in _RANGE_DTYPE.names})


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _pack(ranges: np.ndarray, hashes: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(np.int32)
    order = _stable_argsort(bucket_ids)
    run_starts = find_run_starts(bucket_ids[order])
    records = split_bytes(
        ranges.take(order), np.append(run_starts, len(order)) * _RANGE_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[run_starts]], "records": records}
    )


def _unpack_ranges(bucket: pa.Table) -> np.ndarray:
    return np.concatenate(
        [flatten_binary_array(chunk)[0] for chunk in bucket["records"].chunks]
    ).view(_RANGE_DTYPE)
