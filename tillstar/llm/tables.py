"""Text column and intermediate table helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tillstar.functions.columns import column
from tillstar.operators.joins import fits_broadcast
from tillstar.session import changed_settings
from tillstar.sources.scratch import temporary_table

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The Bloom filter in ``bloom_prefilter`` has at most this many 64-bit words and sets three bits per key.
_BLOOM_FILTER_WORDS = 1 << 19
_BLOOM_FILTER_SHIFTS = (46, 52, 58)


def whole_text(name: str = "text") -> Column:
    """Return text that Python can decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column(name), lit("")).cast("binary")


def bigint_id(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to bigint."""
    return column(name).cast("bigint").alias(name)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that materializes a DataFrame to shared storage, where it survives executor loss.

    Shuffle files are deleted as soon as each table is written, and the tables are deleted on context exit. Peak disk
    usage therefore depends on an operator's largest step rather than the sum of all steps.
    """
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary_table(df))


def distinct_texts(docs: DataFrame, materialize_temp: Materialiser) -> DataFrame:
    """Return distinct pairs of non-null ``doc_id`` and ``text`` bytes, so duplicate rows do not fan out in joins.

    Duplicate ids are found with an id-only scan. If they are small enough to broadcast, only their texts are shuffled
    and materialized.
    """
    texts = docs.select(bigint_id(), text_bytes().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = materialize_temp(
        texts.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    if not fits_broadcast(duplicate_ids):
        return materialize_temp(texts.distinct())
    unique_id_rows, duplicate_id_rows = (
        texts.join(broadcast(duplicate_ids), "doc_id", how) for how in ("anti", "semi")
    )
    return unique_id_rows.union(materialize_temp(duplicate_id_rows.distinct()))


def left_join_as_struct(
    left: DataFrame, right: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``right`` as a uniquely named struct column, and return the result and that column's name.

    ``join_keys`` maps each key column in ``right`` to the matching expression on ``left``.
    """
    name = f"_{uuid4().hex}"
    conditions = [col(name)[key] == value for key, value in join_keys.items()]
    return left.join(right.select(struct("*").alias(name)), conditions, "left"), name


def bloom_prefilter(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Apply a Bloom filter of ``lookup_keys`` at scan time to reduce the shuffle in a later join.

    All matching rows are kept, along with some false positives. The broadcast filter has a fixed maximum size, so the
    false positive rate climbs beyond roughly ten million keys.
    """
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {shift})))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
    mask = expr(mask_sql)
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )
