"""Tests for warehouse initialisation and sales staging."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.sales import EDGE_CASES, make_delivery, sale
from tests.support import assert_matches_sql, recorded_writes, rows
from tillstar import Warehouse, run_load, stage_csv, stage_sales
from tillstar.plans.loading.queries import staging_append
from tillstar.plans.statements import statement
from tillstar.quality.duplicates import (
    HELD_SALES,
    quarantine_duplicates,
    get_duplicate_candidates,
    release_held_sales,
)
from tillstar.schemas import FACTS, SALES_COLUMNS, STAGING, TABLES
from tillstar.session import changed_settings
from tillstar.sources.scratch import materialize
from tillstar.warehouse.staging import CSV_QUARANTINE


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for name, schema in TABLES.items():
        assert warehouse.read(name).schema.simpleString() == schema.simpleString()
        assert warehouse.read(name).isEmpty()


def test_initialise_is_idempotent(spark, warehouse, sample_folder):
    stage_sales(warehouse, make_delivery(spark, EDGE_CASES))
    before = warehouse.store.snapshot()
    warehouse.initialise({STAGING: f"{sample_folder}/{STAGING}.parquet"})
    assert warehouse.store.snapshot() == before


def test_rejects_unknown_table_names(warehouse):
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.read("staging_archive")
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.initialise({"sales": "somewhere"})


def test_rejects_invalid_path_without_creating_files(spark, tmp_path):
    with pytest.raises(ValueError, match="no warehouse"):
        run_load(Warehouse(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="nothing at"):
        Warehouse(spark, str(tmp_path)).initialise({FACTS: str(tmp_path / "facts")})
    assert not list(tmp_path.iterdir())


def test_warehouse_initialised_from_partitioned_dataset_supports_appends(
    spark, warehouse, tmp_path
):
    stage_sales(warehouse, make_delivery(spark, EDGE_CASES))
    warehouse.read(STAGING).write.partitionBy("category").parquet(str(tmp_path / "old"))
    new_warehouse = Warehouse(spark, str(tmp_path / "new")).initialise(
        {STAGING: str(tmp_path / "old")}
    )
    assert rows(stage_sales(new_warehouse, make_delivery(spark, [sale()])), "id") == [
        (11,)
    ]
    assert rows(new_warehouse.read(STAGING))[:10] == rows(warehouse.read(STAGING))


def test_staged_deliveries_match_reference_sql(spark, folder):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    staged_df = staging_append(spark, folder)
    assert_matches_sql(
        staged_df.drop("created_at"), statement("staged_deliveries"), folder
    )
    [(created_at,)] = rows(staged_df.select("created_at").distinct())
    assert started_at <= created_at <= datetime.now(UTC).replace(tzinfo=None)


def test_ids_are_sequential_across_deliveries_and_loads(spark, warehouse):
    stage_sales(warehouse, make_delivery(spark, [sale(), sale()], first_seq=900))
    run_load(warehouse)
    assert stage_sales(warehouse, make_delivery(spark, [])).isEmpty()
    assert rows(
        stage_sales(warehouse, make_delivery(spark, [sale()])), "id", "processed"
    ) == [(3, False)]


def test_rows_without_feed_seq_are_numbered_by_value_or_custom_order(spark, warehouse):
    df = make_delivery(
        spark, [sale("Cy", quantity=1), sale("Ana", quantity=3), sale("Bo", quantity=2)]
    ).drop("feed_seq")
    assert rows(stage_sales(warehouse, df), "id", "customer_name") == [
        (1, "Ana"),
        (2, "Bo"),
        (3, "Cy"),
    ]
    by_quantity_df = stage_sales(warehouse, df, ["quantity"])
    assert rows(by_quantity_df, "id", "customer_name") == [
        (4, "Cy"),
        (5, "Bo"),
        (6, "Ana"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_ids_are_correct_after_read_task_retries(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    sales_df = make_delivery(
        spark, [sale(quantity=number) for number in range(1, 301)]
    ).repartition(3)
    staged_df = stage_sales(
        warehouse, sales_df.mapInArrow(fail_on_first_attempt, sales_df.schema)
    )
    assert rows(staged_df, "id", "quantity") == [
        (number, number) for number in range(1, 301)
    ]


def test_rejects_delivery_with_missing_sales_column(spark, warehouse):
    with pytest.raises(AnalysisException, match="category"):
        stage_sales(warehouse, make_delivery(spark, [sale()]).drop("category"))


def test_csv_records_are_staged_or_quarantined(warehouse, tmp_path):
    # The records are synthetic, and most are deliberately malformed.
    lines = [
        ",".join(SALES_COLUMNS),
        '"Ana, ""A""", a@example.com ,Pen,,junk, +2 ,0.005,-1.5e1',
        "",
        'NA,"NA",Pen,Office,,,NA,""',
        "Bo,b@example.com,Pen,Office,2024-01-15,1,5.00",
        "Bo,b@example.com,Pen,Office,2024-01-15,1,5.00,5.00,",
        " ",
        "Bo,b@example.com,Pen,Office,2024-01-15,1.0,5.00,5.00",
        "Bo,b@example.com,Pen,Office,2024-01-15,9223372036854775808,5.00,5.00",
        "Bo,b@example.com,Pen,Office,2024-01-15,1,$5,5.00",
        "Bo,b@example.com,Pen,Office,2024-01-15,1,5.00,9999999999999999.995",
        "Bo,b@example.com,Pen,Office,2024-01-15, ,5.00,5.00",
    ]
    (tmp_path / "till.csv").write_text("\n".join(lines))
    result = stage_csv(warehouse, str(tmp_path / "till.csv"))

    assert rows(warehouse.read(STAGING).drop("created_at")) == [
        (
            1,
            'Ana, "A"',
            " a@example.com ",
            "Pen",
            "",
            "junk",
            2,
            Decimal("0.01"),
            Decimal("-15.00"),
            False,
        ),
        (2, None, None, "Pen", "Office", "", None, None, None, False),
    ]
    assert rows(result.staged, "id", "line_no") == [(1, 2), (2, 4)]
    expected_errors = ["bad_field_count"] * 3 + ["bad_number"] * 5
    assert rows(
        warehouse.store.read(CSV_QUARANTINE), "line_no", "line_text", "problem"
    ) == list(zip(range(5, 13), lines[4:], expected_errors))
    assert set(rows(result.quarantined, "file_path")) == {
        (f"file:{tmp_path}/till.csv",)
    }


def test_quarantined_duplicates_are_not_loaded_until_released(spark, warehouse):
    stage_sales(warehouse, make_delivery(spark, [sale()]))
    run_load(warehouse)
    stage_sales(
        warehouse, make_delivery(spark, [sale(product="Ink"), sale(), sale(quantity=4)])
    )

    quarantined_df = quarantine_duplicates(warehouse)
    assert rows(quarantined_df, "id", "original_id", "same_values", "quantity") == [
        (3, 1, True, 1),
        (4, 1, False, 4),
    ]
    assert quarantine_duplicates(warehouse).isEmpty()
    assert rows(
        stage_sales(warehouse, make_delivery(spark, [sale(product="Pad")])), "id"
    ) == [(5,)]
    assert run_load(warehouse).records_processed == 2

    release_held_sales(warehouse, spark.range(4, 5))
    run_load(warehouse)
    assert rows(warehouse.state().with_lineage(FACTS), "staging_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert rows(warehouse.store.read(HELD_SALES), "id") == [(3,)]


def test_csv_records_are_written_twice_and_never_shuffled(warehouse, tmp_path):
    # Synthetic sales; every third record has too few fields.
    records = [
        f"Ana,a@example.com,Pen,,2024-01-15,{number},1,1" if number % 3 else "short"
        for number in range(300)
    ]
    (tmp_path / "till.csv").write_text("\n".join(["header", *records]))
    with recorded_writes() as writes:
        staged_df = stage_csv(warehouse, str(tmp_path / "till.csv")).staged
    assert sorted(row_count for row_count, _ in writes) == [1, 100, 200, 301]
    assert not [
        plan
        for row_count, plan in writes
        if row_count > 1 and re.search(r"\bExchange", plan)
    ]
    assert rows(staged_df, "id", "quantity") == list(
        enumerate((number for number in range(300) if number % 3), start=1)
    )


def test_small_backlog_limits_duplicate_candidates_to_matching_keys(spark):
    columns = (
        "id",
        "string(id % 25000) AS customer_email",
        "string(null) AS product_name",
        "'x' AS sale_date",
    )
    staging_df = materialize(spark.range(50_000).selectExpr(*columns))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        candidates_df = get_duplicate_candidates(
            staging_df.filter("id >= 49998"), staging_df
        )
        assert rows(candidates_df, "id") == [(24998,), (24999,), (49998,), (49999,)]
