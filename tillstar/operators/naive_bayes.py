"""A naive Bayes classifier for short texts, built on DataFrames so the vocabulary and labels need not fit in memory.

P(label | word) is smoothed towards the label's prior. Each word then multiplies a label's odds by
1 + count / (SMOOTHING * prior), which is 1 if the two never co-occur. Storing and joining only the observed
word-label pairs therefore gives the same result as the full model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from tillstar.operators.joins import Lookup, join_lookups, materialize_with_stats
from tillstar.sources.scratch import materialize

# Pseudocount added to each word's observed counts, distributed according to the label priors.
SMOOTHING = 5.0


def classify(training_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Predict the most likely ``label`` for each ``id``, with its posterior probability as ``confidence``.

    ``training_df`` has ``text`` and a non-null ``label``; ``unlabelled_df`` has a unique ``id`` and ``text``.
    Texts with no known words get the most frequent label. Predictions are null if there is no training data.
    """
    label_counts_df = materialize(
        training_df.groupBy("label").agg(count("*").alias("size"))
    )
    total_count, majority_label, majority_count = label_counts_df.agg(
        F.sum("size"), min_by("label", struct(-col("size"), "label")), F.max("size")
    ).first()
    priors_df = label_counts_df.select(
        "label", (col("size") / lit(total_count)).alias("share")
    )
    default_score = log(lit(majority_count).cast("double") / lit(total_count))

    predictions_df = unlabelled_df.select("id").join(
        _select_best_labels(_score_labels(training_df, unlabelled_df, priors_df)),
        "id",
        "left",
    )
    # Labels with no words in common with a text keep their prior, so only the most frequent can score highest.
    best_score = greatest("score", default_score)
    matched_odds = coalesce(col("odds") * exp(col("score") - best_score), lit(0.0))
    unmatched_odds = greatest(1 - coalesce("matched_share", lit(0.0)), lit(0.0)) * exp(
        -best_score
    )
    return predictions_df.select(
        "id",
        when(col("score") >= default_score, col("label"))
        .otherwise(lit(majority_label))
        .alias("label"),
        (1 / (matched_odds + unmatched_odds)).alias("confidence"),
    )


def _explode_words(df: DataFrame, key_col: str) -> DataFrame:
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return df.select(key_col, explode(words).alias("word"))


def _score_labels(
    training_df: DataFrame, unlabelled_df: DataFrame, priors_df: DataFrame
) -> DataFrame:
    """Compute, for each unlabelled text, the log odds of every label that shares a word with it."""
    counts_df = _explode_words(training_df, "label").groupBy("word", "label").count()
    weights_df = join_lookups(
        counts_df, Lookup(priors_df, ["label"], "inner"), spread_by=["word"]
    ).select(
        "word",
        "label",
        "share",
        log1p(col("count") / (SMOOTHING * col("share"))).alias("weight"),
    )
    return (
        join_lookups(
            _explode_words(unlabelled_df, "id"),
            Lookup(materialize_with_stats(weights_df), ["word"], "inner"),
            spread_by=["id"],
        ).groupBy("id", "label", "share")
        # Round so that floating-point summation order does not affect tie-breaking.
        .agg(F.round(log("share") + F.sum("weight"), 9).alias("score"))
    )


def _select_best_labels(scores_df: DataFrame) -> DataFrame:
    """Return each text's best label and score, and the total odds of its scored labels relative to the best."""
    relative_odds = exp(col("score") - F.max("score").over(Window.partitionBy("id")))
    return (
        scores_df.withColumn("odds", relative_odds)
        .groupBy("id")
        .agg(
            min_by("label", struct(-col("score"), "label")).alias("label"),
            F.max("score").alias("score"),
            F.sum("odds").alias("odds"),
            F.sum("share").alias("matched_share"),
        )
    )
