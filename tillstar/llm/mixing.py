"""Mix sources according to target weights, producing shards of fixed-length blocks.

Each source's tokens are concatenated and split into blocks. Each output shard samples how many of its slots go to each
source. A source's n-th slot then gets the n-th block of that source's permutation, so blocks are sampled without
replacement within an epoch, and slots are joined to their blocks on the block index.

Only token counts are needed until ``MixResult.blocks`` or ``MixResult.documents`` fetches the texts. No step gathers a
source's rows into one partition, so source sizes may be arbitrarily skewed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_sort,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstar.functions.columns import create_small_df
from tillstar.llm.shuffling import permute_indexes, shard_counts
from tillstar.llm.tables import left_join_as_struct, bigint_id, working_tables
from tillstar.llm.tasks import map_batches
from tillstar.operators.joins import equi_join
from tillstar.operators.ordering import compute_running_totals

# One row per source is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_SOURCES_SCHEMA = "source string, source_no int, source_start bigint, source_size bigint, target double"
_SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix. ``total_share`` is the output size as a multiple of the total input token count.

    ``weights`` maps sources to weights, with unlisted sources defaulting to zero. It may also be a function that takes
    all sources, in code point order with null last, and returns their weights. Each source is capped at ``max_epochs``
    passes; any shortfall is redistributed among the other sources by weight.
    """

    weights: Weights
    total_share: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
            or min(self.total_share, self.seed) < 0
        ):
            raise ValueError(
                "max_epochs, block_tokens and shard_blocks must be positive, and nothing negative"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> list[Fraction]:
        """Return the target token count for each source."""
        raw_weights = (
            self.weights(list(sizes))
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sizes]
        )
        if len(raw_weights) != len(sizes) or not all(
            0 <= weight < math.inf for weight in raw_weights
        ):
            raise ValueError("each source needs one finite weight that is not negative")
        weights = list(map(Fraction, raw_weights))
        caps = [self.max_epochs * size for size in sizes.values()]
        targets = [Fraction(0)] * len(sizes)
        budget = Fraction(self.total_share) * sum(sizes.values())
        remaining_weight = sum(weights)
        for _, index in sorted(
            (caps[index] / weight, index)
            for index, weight in enumerate(weights)
            if weight
        ):
            targets[index] = min(
                Fraction(caps[index]), budget * weights[index] / remaining_weight
            )
            budget = budget - targets[index]
            remaining_weight = remaining_weight - weights[index]
        return targets


@dataclass(frozen=True)
class MixResult:
    """A sampled mix. ``placed`` has one row per document, and ``pieces`` one per document span assigned to a slot."""

    docs: DataFrame
    tokens: Column | None
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, source size and ``target``, and number of tokens ``taken``."""
        token_counts_df = self.pieces.groupBy("row", "end").agg(
            F.sum("count").alias("taken")
        )
        usage_df = self.placed.join(token_counts_df, ["row", "end"], "left").fillna(
            0, "taken"
        )
        return usage_df.select(
            "row.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training data: the ``source``, ``tokens`` and ``doc_ids`` for each ``shard`` and ``slot``.

        Partial blocks occur only at the end of an epoch or of a source's token quota.
        """
        tokens = _split_words() if self.tokens is None else self.tokens
        span = struct("shard", "slot", "source", "end", "first", "count")
        joined_df, match_col = self._fetch(
            self.pieces.groupBy("row", "end").agg(collect_list(span).alias("pieces"))
        )
        spans = col(match_col)["pieces"]
        spans_with_tokens = arrays_zip(
            spans.alias("piece"), _slice_tokens(tokens, spans).alias("tokens")
        )
        spans_df = joined_df.select(bigint_id(), inline(spans_with_tokens)).select(
            "doc_id", "piece.*", "tokens"
        )
        sorted_spans = array_sort(collect_list(struct("end", "doc_id", "tokens")))
        return spans_df.groupBy("shard", "slot", "source").agg(
            flatten(sorted_spans["tokens"]).alias("tokens"),
            sorted_spans["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per ``epoch`` that samples it, with ``text`` reduced to the sampled spans.

        Requires a word-level mix. A fully sampled text is unchanged. Otherwise each word keeps its trailing whitespace.
        """
        if self.tokens is not None:
            raise ValueError(
                "only a mix of words can be turned back into texts; use blocks()"
            )
        spans = array_sort(collect_list(struct("first", "count"))).alias("pieces")
        is_fully_sampled = (F.sum("count") == F.max("size")).alias("whole")
        joined_df, match_col = self._fetch(
            self.pieces.groupBy("row", "end", "epoch").agg(spans, is_fully_sampled)
        )
        words_with_whitespace = regexp_extract_all("text", lit(r"\S+\s*"), 0)
        partial_text = array_join(
            flatten(_slice_tokens(words_with_whitespace, col(match_col)["pieces"])), ""
        )
        text = when(col(match_col)["whole"], col("text")).otherwise(partial_text)
        return joined_df.withColumns(
            {"text": text, "epoch": col(match_col)["epoch"]}
        ).drop(match_col)

    def _fetch(self, sampled_df: DataFrame) -> tuple[DataFrame, str]:
        """Join sampled rows to their documents. Duplicates have separate offsets but are deduplicated for this join."""
        key_col = f"_{uuid4().hex}"
        deduplicated_df = self.docs.withColumn(
            key_col, _row_key(self.tokens)
        ).dropDuplicates([key_col])
        joined_df, match_col = left_join_as_struct(
            deduplicated_df, sampled_df, {"row": col(key_col)}
        )
        return joined_df.filter(col(match_col).isNotNull()).drop(key_col), match_col


def mix_sources(
    docs_df: DataFrame, recipe: MixConfig, tokens: Column | None = None
) -> MixResult:
    """Sample a mix of documents by ``source``. Each source contributes its target, rounded to a whole token.

    ``tokens`` is an array column, such as token ids, and defaults to ``text`` split on ASCII whitespace. The result
    depends on the rows and the seed, but not on row order or partitioning.

    A null source is treated as a separate source. Null and empty texts have no tokens and are never sampled, while long
    texts span multiple blocks. Rows with a duplicate or null id are treated like any other row.
    """
    spark = docs_df.sparkSession
    token_count = coalesce(
        _word_count() if tokens is None else array_size(tokens), lit(0)
    ).cast("bigint")
    with working_tables(spark) as store:
        doc_sizes_df = store(
            docs_df.select(
                _row_key(tokens).alias("row"),
                col("source").cast("string"),
                token_count.alias("size"),
            )
        )
        sizes = _collect_source_sizes(doc_sizes_df)
        targets = recipe.targets(sizes)
        source_rows = zip(
            sizes,
            range(len(sizes)),
            accumulate(sizes.values(), initial=0),
            sizes.values(),
            map(float, targets),
        )
        sources_df = create_small_df(
            spark, list(source_rows), StructType.fromDDL(_SOURCES_SCHEMA)
        )
        with_sources_df = equi_join(
            doc_sizes_df, broadcast(sources_df), ["source"], "inner", nulls_match=True
        )
        doc_offsets_df, _ = compute_running_totals(
            with_sources_df, ["source_no", "row"], end=col("size")
        )
    slots_df = _assign_slots(
        spark, list(sizes.values()), [round(target) for target in targets], recipe
    )
    return MixResult(
        docs_df,
        tokens,
        doc_offsets_df,
        _join_documents_to_slots(doc_offsets_df, slots_df, recipe.block_tokens),
    )


def _split_words() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _word_count() -> Column:
    """Count words by collapsing each to one character, which uses far less memory than splitting a very long text."""
    return F.length(regexp_replace(concat("text", lit(" .")), r"\s*+\S++", ".")) - 1


def _row_key(tokens: Column | None) -> Column:
    content = col("text") if tokens is None else tokens
    return struct(
        bigint_id(), xxhash64(isnull("source"), "source", content).alias("variant")
    )


def _slice_tokens(tokens: Column, spans: Column) -> Column:
    """Return the tokens of each span. The outer ``transform`` makes Spark split a text once, not once per span."""

    def slice_spans(all_tokens: Column) -> Column:
        return transform(
            spans, lambda span: F.slice(all_tokens, span["first"] + 1, span["count"])
        )

    return transform(array(tokens), slice_spans)[0]


def _collect_source_sizes(doc_sizes_df: DataFrame) -> dict[str | None, int]:
    totals_df = doc_sizes_df.groupBy("source").agg(F.sum("size"))
    rows = totals_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return dict(rows)


def _assign_slots(
    spark: SparkSession, sizes: list[int], amounts: list[int], recipe: MixConfig
) -> DataFrame:
    """Assign a source block and a token count to every slot of every shard."""
    block_size = recipe.block_tokens

    def count_blocks(tokens: int) -> int:
        return -(-tokens // block_size)

    quotas = [
        size and amount // size * count_blocks(size) + count_blocks(amount % size)
        for size, amount in zip(sizes, amounts)
    ]

    def assign_blocks(
        shard: int, source: int, slots: np.ndarray, sample_indexes: np.ndarray
    ) -> pa.RecordBatch:
        size = sizes[source]
        epochs, positions = np.divmod(sample_indexes, count_blocks(size))
        # The source's trailing partial block stays last in each epoch, so the token count before any sample is known.
        block_indexes = positions.copy()
        for epoch in np.unique(epochs).tolist():
            is_full_block = (epochs == epoch) & (positions < size // block_size)
            block_indexes[is_full_block] = permute_indexes(
                positions[is_full_block],
                size // block_size,
                [recipe.seed, source, epoch],
            )
        lengths = np.minimum(
            np.minimum(size, amounts[source] - epochs * size) - positions * block_size,
            block_size,
        )
        columns = (
            np.full_like(slots, shard),
            slots,
            np.full_like(slots, source),
            epochs,
            block_indexes,
            lengths,
        )
        return pa.record_batch(
            list(columns), ["shard", "slot", "source_no", "epoch", "block", "length"]
        )

    def sample_shard_slots(shards: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in shards["id"].to_pylist():
            offsets, counts = shard_counts(
                quotas, shard, recipe.shard_blocks, recipe.seed
            )
            sources = np.random.default_rng([recipe.seed, shard]).permutation(
                np.repeat(np.arange(len(counts)), counts)
            )
            yield pa.concat_batches(
                assign_blocks(
                    shard,
                    source,
                    np.flatnonzero(sources == source),
                    offsets[source] + np.arange(counts[source]),
                )
                for source in np.flatnonzero(counts).tolist()
            )

    return map_batches(
        spark.range(-(-sum(quotas) // recipe.shard_blocks)),
        sample_shard_slots,
        _SLOTS_SCHEMA,
    )


def _join_documents_to_slots(
    doc_offsets_df: DataFrame, slots_df: DataFrame, length: int
) -> DataFrame:
    """Join documents to slots on the block index. Each row is a span of ``count`` tokens from offset ``first``."""
    doc_end = col("end") - col("source_start")
    doc_start = doc_end - col("size")
    first_block, last_block = (
        call_function("div", offset, lit(length)) for offset in (doc_start, doc_end - 1)
    )
    doc_blocks_df = doc_offsets_df.filter(col("size") > 0).withColumn(
        "block", explode(sequence(first_block, last_block))
    )

    block_start = col("block") * length
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("length"))
    # Force a sort-merge join: Spark would estimate the slots' size from the small shard range and broadcast them.
    joined_df = doc_blocks_df.join(
        slots_df.hint("merge"), ["source_no", "block"]
    ).filter(span_start < span_end)
    span_columns = (span_start - doc_start).cast("int").alias("first"), (
        span_end - span_start
    ).cast("int").alias("count")
    return joined_df.select(
        "row", "end", "size", "source", "shard", "slot", "epoch", *span_columns
    )
