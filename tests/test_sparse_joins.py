"""Tests for joins where few rows match, such as applying corrections to a backlog. The sales data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.sales import make_delivery, sale
from tests.support import max_shuffle_records, rows
from tillstar import stage_sales
from tillstar.operators import joins
from tillstar.plans.catalog import QUERIES
from tillstar.schemas import CORRECTIONS, STAGING
from tillstar.sources.parquet import table_path
from tillstar.warehouse import staging

pytestmark = pytest.mark.usefixtures("as_if_large")

STAGED_IDS = range(1, 2001)
CORRECTED_IDS = STAGED_IDS[::100]


@pytest.fixture(autouse=True)
def only_the_filter_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(
        joins, "_filter_size", lambda _: joins.BLOOM_FILTER_WORDS, raising=False
    )


@pytest.fixture
def backlog(spark, warehouse):
    stage_sales(warehouse, make_delivery(spark, [sale(product=None)] * len(STAGED_IDS)))
    return warehouse


@pytest.fixture
def corrections(spark):
    ids_df = spark.range(CORRECTED_IDS.start, CORRECTED_IDS.stop, CORRECTED_IDS.step)
    return ids_df.selectExpr("id AS correction_seq", "id", "'Ink' AS product_name")


def test_applying_corrections_shuffles_only_corrected_rows(backlog, corrections):
    with patch.object(
        staging, "replace_pending", wraps=staging.replace_pending
    ) as replace_pending_spy:
        staging.correct_pending(backlog, corrections)
    expected = [(key, "Ink" if key in CORRECTED_IDS else None) for key in STAGED_IDS]
    assert rows(backlog.read(STAGING), "id", "product_name") == expected
    assert max_shuffle_records(replace_pending_spy.call_args.args[1]) == len(
        CORRECTED_IDS
    )


def test_outcome_query_shuffles_only_corrected_rows(spark, backlog, corrections):
    corrections.write.parquet(table_path(backlog.store.root, CORRECTIONS))
    outcomes_df = QUERIES["load_with_clerk_corrections"](spark, backlog.store.root)
    assert rows(outcomes_df, "staging_id", "processed", "product_name") == [
        (key, True, "Ink") for key in CORRECTED_IDS
    ]
    assert max_shuffle_records(outcomes_df) == len(CORRECTED_IDS)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("words", [1, 4, 1024])
def test_bloom_filter_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, how
):
    monkeypatch.setattr(joins, "_filter_size", lambda _: words)
    # Both sides have duplicate, negative and null join keys, and the key types differ.
    large_df = spark.range(1500).selectExpr(
        "nullif(id % 1000 - 500, 4) AS key", "id AS place"
    )
    small_df = spark.range(200).selectExpr(
        "nullif(int(id % 150 * 7 - 500), 11) AS key", "id AS value"
    )
    joined_df = joins.bloom_filter_join(
        large_df, small_df, ["key"], keep_unmatched=how == "left"
    )
    assert rows(joined_df) == rows(large_df.join(small_df, "key", how))
