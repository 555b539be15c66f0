"""Lookup joins optimised for skewed join keys and low match rates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillstar.functions.columns import union_all
from tillstar.operators.sketches import approximate_top_k
from tillstar.sources.scratch import materialize

# Keys with more than this fraction of the rows are salted. For less frequent keys, adaptive query execution
# splits any partition that is still too large for one task.
HOT_KEY_THRESHOLD = 0.005
SALTS_PER_PARTITION = 8
MAX_SALTS = 8192
# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at 2.5 million keys and 25% at 10 million.
BLOOM_FILTER_WORDS = 1 << 19

_SALT = "_salt"
_WORD, _BITS = "_word", "_bits"
_SKETCHED_KEYS = 3000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key. Join keys must have the same names on both sides."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize a lookup that Spark likely overestimates, so its actual size determines the join strategy."""
    return df if fits_broadcast(df) else materialize(df)


def join_lookups(
    rows: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Join each lookup to ``rows`` using a broadcast or salted join.

    Lookups within the broadcast threshold are broadcast. For larger ones, a single pass over the join keys
    detects hot keys, which are salted in proportion to their frequency and have their lookup rows replicated.
    ``spread_by`` lists columns that distinguish rows with the same key. The salt is a hash of these columns
    rather than a random number, so partitioning is deterministic across task retries.
    """
    large_lookup_keys = {
        index: lookup.keys
        for index, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    salt_counts = (
        dict(
            zip(
                large_lookup_keys,
                _estimate_salt_counts(rows, list(large_lookup_keys.values())),
            )
        )
        if large_lookup_keys
        else {}
    )
    joined_df = rows
    for index, lookup in enumerate(lookups):
        if index in large_lookup_keys:
            filtered_lookup = replace(
                lookup, table=prefilter_by_keys(lookup.table, rows, lookup.keys)
            )
            joined_df = _salted_join(
                joined_df, filtered_lookup, salt_counts[index], spread_by
            )
        else:
            joined_df = equi_join(
                joined_df,
                broadcast(lookup.table),
                lookup.keys,
                lookup.how,
                lookup.nulls_match,
            )
    return joined_df


def join_where_needed(
    rows: DataFrame, condition: Column, lookup: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Left join a lookup where ``condition`` is true. Other rows bypass any shuffle and may get nulls."""
    if fits_broadcast(lookup.table):
        return join_lookups(rows, lookup, spread_by=spread_by)
    joined_df = join_lookups(rows.filter(condition), lookup, spread_by=spread_by)
    return union_all([joined_df, rows.filter(~condition.eqNullSafe(True))])


def bloom_filter_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], keep_unmatched: bool = False
) -> DataFrame:
    """Inner join a table that few rows match, or left join it if ``keep_unmatched`` is set.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass it are shuffled. The filter fits the broadcast threshold and has no false negatives; the join resolves
    false positives.
    """
    how = "left" if keep_unmatched else "inner"
    num_words = _filter_size(rows)
    if num_words < 1 or fits_broadcast(table):
        return rows.join(table, list(keys), how)
    word_index, mask = _bloom_word_and_mask(_hash_keys(rows, keys), num_words)
    # Materialize so that the passing and rejected branches use exactly the same filter.
    bloom_df = materialize(
        table.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col(_WORD), "left")
    might_match = col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    joined_df = (
        probed_df.filter(might_match).drop(_WORD, _BITS).join(table, list(keys), how)
    )
    return (
        union_all([joined_df, probed_df.filter(~might_match).drop(_WORD, _BITS)])
        if keep_unmatched
        else joined_df
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to the keys in ``rows`` if they can be broadcast; otherwise return it unchanged.

    This lets a small batch join a very large table by scanning that table instead of shuffling it.
    """
    keys_df = rows.select(*keys).distinct()
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    return equi_join(table, broadcast(keys_df), keys, "semi", nulls_match=True)


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on ``keys``, preserving the left side's column order and optionally using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that both sides produce the same hash even if their key types differ.
    return xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _filter_size(df: DataFrame) -> int:
    """Return the maximum Bloom filter size in words. Each word and its index take 16 bytes of the broadcast."""
    return min(BLOOM_FILTER_WORDS, _get_broadcast_threshold(df) // 16)


def _bloom_word_and_mask(digest: Column, size: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the four bits it sets in that word."""
    positions = [
        shiftright(digest, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return pmod(digest, lit(size)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _estimate_salt_counts(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column]:
    """Return, for each set of join keys, an expression for the number of salt buckets of a row's key.

    The count is proportional to key frequency, so all hot keys combined add only a few lookup rows per partition.
    """
    digests = [_hash_keys(rows, keys) for keys in key_sets]
    hashed_df = rows.select(
        *[digest.alias(f"digest_{index}") for index, digest in enumerate(digests)]
    )
    sketch_rows = approximate_top_k(
        hashed_df, round(1 / HOT_KEY_THRESHOLD), _SKETCHED_KEYS
    ).collect()
    if not sketch_rows:
        return [lit(1)] * len(digests)
    row_count, *top_key_counts = sketch_rows[0]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_salts = min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)

    def build_salt_count(digest: Column, counts: Sequence[tuple[int, int]]) -> Column:
        hot_keys = {
            key: count / row_count
            for key, count in counts
            if count / row_count > max(HOT_KEY_THRESHOLD, 1 / total_salts)
        }
        entries = ", ".join(
            f"{key}L, {math.ceil(total_salts * fraction)}"
            for key, fraction in hot_keys.items()
        )
        return (
            when(digest.isin(*hot_keys), expr(f"map({entries})")[digest]).otherwise(1)
            if hot_keys
            else lit(1)
        )

    return [
        build_salt_count(digest, counts)
        for digest, counts in zip(digests, top_key_counts)
    ]


def _salted_join(
    rows: DataFrame, lookup: Lookup, salt_count: Column, spread_by: Sequence[str]
) -> DataFrame:
    salted_df = rows.withColumn(
        _SALT, when(salt_count > 1, pmod(F.hash(*spread_by), salt_count)).otherwise(0)
    )
    replicated_df = lookup.table.withColumn(
        _SALT, explode(sequence(lit(0), salt_count - 1))
    )
    return equi_join(
        salted_df, replicated_df, [*lookup.keys, _SALT], lookup.how, lookup.nulls_match
    ).drop(_SALT)
