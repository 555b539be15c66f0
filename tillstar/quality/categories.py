"""Predict missing product categories from product names with a naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    min_by,
    shiftrightunsigned,
    struct,
    trim,
    xxhash64,
)

from tillstar.operators.joins import Lookup, join_lookups, materialize_with_stats
from tillstar.operators.naive_bayes import classify

HOLDOUT_FRACTION = 0.2


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return a ``suggested_category`` and model ``confidence`` for each product whose category is null."""
    return _predict_categories(
        _get_labelled_products(products), products.filter(col("category").isNull())
    ).drop("category")


def evaluate_suggestions(
    products: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Compute per-category prediction accuracy on a holdout set.

    Products with the same name go to the same split, so duplicates cannot leak into the training set.
    """
    labelled = _get_labelled_products(products)
    is_holdout = (
        shiftrightunsigned(xxhash64("product_name"), 1) / 2.0**63 < holdout_fraction
    )
    predictions = _predict_categories(
        labelled.filter(~is_holdout), labelled.filter(is_holdout)
    )
    correct_count = count_if(col("suggested_category") == col("category"))
    return predictions.groupBy("category").agg(
        count("*").alias("held_out"),
        correct_count.alias("correct"),
        (correct_count / count("*")).alias("accuracy"),
    )


def _predict_categories(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    predictions = classify(
        training_df.select("product_name", "category").toDF("text", "label"),
        inference_df.select("product_id", "product_name").toDF("id", "text"),
    )
    products = inference_df.select("product_id", "product_name", "category")
    return products.join(
        predictions.toDF("product_id", "suggested_category", "confidence"), "product_id"
    )


def _get_labelled_products(products: DataFrame) -> DataFrame:
    """Return products with a non-blank category, normalising each category to its most common case and spacing."""
    labelled = products.withColumn("folded", lower(trim("category"))).filter(
        col("folded") != ""
    )
    canonical = (
        labelled.groupBy("folded", "category")
        .count()
        .groupBy("folded")
        .agg(_most_common_value("category"))
    )
    return join_lookups(
        labelled.drop("category"),
        Lookup(materialize_with_stats(canonical), ["folded"]),
        spread_by=["product_id"],
    )


def _most_common_value(name: str) -> Column:
    return min_by(name, struct(-col("count"), name)).alias(name)
