"""Exact substring deduplication across documents using sharded suffix arrays.

1. Partition by anchor so that all copies of a passage reach the same shard. Text that cannot repeat is skipped.
2. Build a suffix array per shard. Adjacent suffixes with a long enough common prefix start with the same window, and
   occurrences outside the earliest document are duplicates.
3. Passages with too many copies for one shard are split across several. A final pass compares the earliest
   occurrences of their windows across those shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    substring,
)

from tillstar.llm import spans
from tillstar.llm.anchors import Winnowing, find_candidate_ranges
from tillstar.llm.arrays import (
    enumerate_runs,
    flatten_binary_array,
    find_run_starts,
    split_bytes,
)
from tillstar.llm.suffix_array import compute_plcp, suffix_array
from tillstar.llm.tables import (
    Materialiser,
    left_join_as_struct,
    distinct_texts,
    bigint_id,
    text_bytes,
    working_tables,
)
from tillstar.llm.tasks import map_rows, with_computed_columns
from tillstar.operators.joins import Lookup, join_lookups
from tillstar.sources.scratch import materialize

SHARD_BYTES = 1 << 20
WINDOWS_PER_SEGMENT = 2048

# ``variant`` is a hash of the text that distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "variant"]
_WINDOW_RANGE_COLUMNS = [*_TEXT_KEY, "start", "windows"]
_SEGMENTS_SCHEMA = (
    "doc_id bigint, variant int, start int, split boolean, home int, content binary"
)
_MATCH_RESULTS_SCHEMA = "doc_id bigint, variant int, start int, windows int, repeated boolean, content binary"
_NO_OWNER = np.iinfo(np.int64).max


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = 50, anchor_bytes: int = 32
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed`` (merged half-open spans of UTF-8 bytes), ``kept_bytes`` (the remaining bytes) and ``kept_text``
    (the remaining text without partial characters). Matches are computed on the original input and never cross
    document boundaries. ``anchor_bytes`` affects only performance.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows with the same id are
    not deduplicated against each other, whether or not their texts match. Rows with a null id are kept but excluded
    from matching.
    """
    winnowing = Winnowing(min_bytes, min(anchor_bytes, min_bytes))
    join_keys = {"doc_id": bigint_id(), "variant": F.hash(text_bytes())}
    with working_tables(docs.sparkSession) as materialize_temp:
        texts = distinct_texts(docs, materialize_temp).select(
            "doc_id", F.hash("text").alias("variant"), "text"
        )
        shard_results = materialize_temp(
            _find_repeats_within_shards(
                texts,
                materialize_temp(find_candidate_ranges(texts, winnowing)),
                min_bytes,
            )
        )
        cross_shard_repeats = _find_repeats_across_shards(
            shard_results.filter(~col("repeated")), min_bytes, materialize_temp
        )
        repeats = (
            shard_results.filter("repeated")
            .select(*_WINDOW_RANGE_COLUMNS)
            .unionByName(cross_shard_repeats)
        )
        borders = array("start", col("start") + col("windows") + (min_bytes - 1))
        repeated_spans = materialize(
            repeats.groupBy(*_TEXT_KEY).agg(
                flatten(collect_list(borders)).alias("borders")
            )
        )
    joined, struct_name = left_join_as_struct(docs, repeated_spans, join_keys)
    deduplicated = with_computed_columns(
        joined,
        partial(map, _remove_repeated_spans),
        spans.SPAN_REMOVAL_SCHEMA,
        text_bytes(),
        col(struct_name)["borders"],
    )
    return deduplicated.drop(struct_name)


def _remove_repeated_spans(text: bytes, borders: np.ndarray | None) -> tuple:
    return spans.remove_spans(
        text,
        [] if borders is None else spans.merge_spans(borders.reshape(-1, 2).tolist()),
    )


def _find_repeats_within_shards(
    texts: DataFrame, candidate_ranges: DataFrame, window_size: int
) -> DataFrame:
    total_bytes = (
        candidate_ranges.agg(F.sum(col("windows") + (window_size - 1))).first()[0] or 0
    )
    num_shards = max(
        total_bytes // SHARD_BYTES + 1,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, variant, text, ranges in rows:
            for range_start, num_windows, is_split, shard_key in ranges.reshape(
                -1, 4
            ).tolist():
                for start in range(
                    range_start, range_start + num_windows, WINDOWS_PER_SEGMENT
                ):
                    stop = (
                        min(start + WINDOWS_PER_SEGMENT, range_start + num_windows)
                        + window_size
                        - 1
                    )
                    yield doc_id, variant, start, bool(
                        is_split
                    ), shard_key % num_shards, text[start:stop]

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, window_size)

    range_fields = array("start", "windows", col("split").cast("int"), "home")
    ranges_by_text = candidate_ranges.groupBy(*_TEXT_KEY).agg(
        flatten(collect_list(range_fields)).alias("wanted")
    )
    return (
        map_rows(
            texts.join(ranges_by_text, _TEXT_KEY), extract_segments, _SEGMENTS_SCHEMA
        )
        .groupBy("home")
        .applyInArrow(process_shard, _MATCH_RESULTS_SCHEMA)
    )


def _find_shard_repeats(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the ``repeated`` window ranges, plus the other ranges of ``split`` segments with their content.

    Identical segments are deduplicated before suffix sorting, since later copies repeat the earliest one in full.
    """
    doc_ids = shard["doc_id"].to_numpy()
    encoded = shard["content"].combine_chunks().dictionary_encode()
    content_ids, (data, borders) = encoded.indices.to_numpy(), flatten_binary_array(
        encoded.dictionary
    )
    owner_ids = np.full(len(borders) - 1, _NO_OWNER)
    np.minimum.at(owner_ids, content_ids, doc_ids)
    segments, offsets, window_counts, is_repeated = _find_window_runs(
        data, borders, owner_ids, window_size
    )

    originals = np.flatnonzero(doc_ids == owner_ids[content_ids])
    duplicates = np.flatnonzero(doc_ids > owner_ids[content_ids])
    first_runs = np.searchsorted(segments, np.arange(len(borders)))
    rows, positions = enumerate_runs(np.diff(first_runs)[content_ids[originals]])
    rows = originals[rows]
    runs = first_runs[content_ids[rows]] + positions
    output_mask = is_repeated[runs] | shard["split"].to_numpy()[rows]
    rows = np.append(rows[output_mask], duplicates)
    runs = runs[output_mask]
    offsets = np.append(offsets[runs], np.zeros_like(duplicates))
    window_counts = np.append(
        window_counts[runs], np.diff(borders)[content_ids[duplicates]] - window_size + 1
    )
    is_repeated = np.append(is_repeated[runs], np.ones(len(duplicates), bool))

    lengths = np.where(is_repeated, 0, window_counts + window_size - 1)
    output_rows, positions = enumerate_runs(lengths)
    content = data[(borders[content_ids[rows]] + offsets)[output_rows] + positions]
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "variant": shard["variant"].to_numpy()[rows],
            "start": (shard["start"].to_numpy()[rows] + offsets).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "repeated": is_repeated,
            "content": split_bytes(content, np.append(0, np.cumsum(lengths))),
        }
    )


def _find_window_runs(
    data: np.ndarray, borders: np.ndarray, owner_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Run-length encode whether each window occurs in an earlier document, as (segment, offset, length, repeated)."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(compute_plcp(data, suffixes)[suffixes] < window_size)
    segments, offsets = enumerate_runs(np.diff(borders) - window_size + 1)
    positions = borders[segments] + offsets

    # A window that crosses a segment boundary has no owner, so it is never the earliest in its group.
    min_doc_ids = np.full(len(data), _NO_OWNER)
    min_doc_ids[positions] = owner_ids[segments]
    min_doc_ids[suffixes] = np.repeat(
        np.minimum.reduceat(min_doc_ids[suffixes], group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    is_repeated = min_doc_ids[positions] < owner_ids[segments]
    run_starts = find_run_starts(segments, is_repeated)
    return (
        segments[run_starts],
        offsets[run_starts],
        np.diff(run_starts, append=len(positions)),
        is_repeated[run_starts],
    )


def _find_repeats_across_shards(
    first_occurrences: DataFrame, window_size: int, materialize_temp: Materialiser
) -> DataFrame:
    """Return windows that are the first occurrence in their shard but have an earlier occurrence in another."""
    offset = col("offset")
    windows = first_occurrences.withColumn(
        "offset", explode(sequence(lit(0), col("windows") - 1))
    ).withColumns(
        {
            "start": col("start") + offset,
            "windows": lit(1),
            "content": substring("content", offset + 1, window_size),
        }
    )
    doc_id_bounds = windows.groupBy("content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = materialize_temp(
        doc_id_bounds.filter(col("earliest") < col("latest")).drop("latest")
    )
    matched = join_lookups(
        windows,
        Lookup(shared_windows, ["content"], "inner"),
        spread_by=["doc_id", "start"],
    )
    return matched.filter(col("doc_id") > col("earliest")).select(
        *_WINDOW_RANGE_COLUMNS
    )
