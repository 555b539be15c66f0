"""Pairwise correlations for any number of short series stored in long format.

Series are hash-partitioned into blocks, and each tile of the correlation matrix is computed by one task that
multiplies two blocks. Each value is shuffled once per block rather than once per series, and no task holds more
than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstar.sources.scratch import materialize

MAX_SERIES_PER_BLOCK = 500
MAX_VALUES_PER_BLOCK = 1_000_000


def correlate_series(
    df: DataFrame, series_per_block: int = MAX_SERIES_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair ``name_a`` < ``name_b``, or null if either series is constant.

    ``df`` has at most one row per string ``name`` and ``step``, with a double ``value``. Every series covers
    all ``step_count`` distinct steps, with missing steps filled with 0.
    """
    materialized_df = materialize(df)
    series_count, step_count = materialized_df.agg(
        count_distinct("name"), count_distinct("step")
    ).first()
    num_blocks = math.ceil(
        max(
            1,
            series_count / series_per_block,
            series_count * step_count / MAX_VALUES_PER_BLOCK,
        )
    )

    def correlate_tile(tile_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        wide_pdf = pdf.pivot(
            index=["name", "block"], columns="step", values="value"
        ).sort_index()
        names, block_ids = (
            wide_pdf.index.get_level_values(level).to_numpy()
            for level in ("name", "block")
        )
        series = np.pad(
            wide_pdf.fillna(0.0).to_numpy(),
            ((0, 0), (0, step_count - wide_pdf.shape[1])),
        )
        centred = series - series.mean(axis=1, keepdims=True)
        norms = np.where(
            np.ptp(series, axis=1) > 0, np.linalg.norm(centred, axis=1), np.nan
        )
        corr_matrix = np.clip(centred @ centred.T / np.outer(norms, norms), -1.0, 1.0)
        a, b = np.nonzero(
            np.triu(
                (block_ids[:, None] != block_ids[None, :])
                | (tile_key[0] == tile_key[1]),
                k=1,
            )
        )
        return pd.DataFrame(
            {"name_a": names[a], "name_b": names[b], "correlation": corr_matrix[a, b]}
        )

    tiles = (
        materialized_df.withColumn("block", pmod(xxhash64("name"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
    )
    pairs_df = tiles.applyInPandas(
        correlate_tile, "name_a string, name_b string, correlation double"
    )
    return pairs_df.select(
        "name_a",
        "name_b",
        lit(step_count).cast("bigint").alias("step_count"),
        "correlation",
    )
