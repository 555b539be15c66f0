"""Exact-size uniform sampling that is independent of input order and partitioning.

Each row gets an exponentially distributed sort key derived from a hash of its values, and the rows with the
smallest keys are selected. Duplicates share a hash, so they are counted and their smallest keys are generated as
cumulative sums of spacings: among c duplicates, the k-th spacing is exponential with rate c - k + 1 (Renyi,
"On the theory of order statistics", 1953).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

_FRACTION_BITS = 52


def uniform_sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or all if there are fewer. Duplicates count as separate rows."""
    counts_df = (
        df.select(struct("*").alias("row"))
        .groupBy("row")
        .agg(count("*").alias("copies"))
    )
    # The first duplicate has the smallest sort key, so if it is not selected, none of the others can be.
    candidates_df = counts_df.orderBy(_exponential_spacing(lit(1), seed), "row").limit(
        sample_size
    )
    copy_numbers = sequence(lit(1), least("copies", lit(sample_size)).cast("int"))
    sort_key = F.sum(_exponential_spacing(col("copy"), seed)).over(
        Window.partitionBy("row").orderBy("copy")
    )
    keyed_df = candidates_df.withColumn("copy", explode(copy_numbers)).withColumn(
        "finish", sort_key
    )
    return keyed_df.orderBy("finish", "row").limit(sample_size).select("row.*")


def _exponential_spacing(copy_number: Column, seed: int) -> Column:
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), "row", copy_number), 64 - _FRACTION_BITS
    )
    return -log((hash_bits + 0.5) / 2**_FRACTION_BITS) / (
        col("copies") - copy_number + 1
    )
