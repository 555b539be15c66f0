"""Tests for the calendar dimension, compaction, published reports and exports."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import input_file_name, raise_error

from tests.sales import EDGE_CASES, make_delivery, sale
from tests.support import rows
from tillstar import Warehouse, fill_calendar, run_load, stage_sales
from tillstar.plans.inputs import create_sandbox_warehouse
from tillstar.reports.published import export_sales, refresh_monthly_report
from tillstar.reports.standard import monthly_sales
from tillstar.schemas import CALENDAR, CUSTOMERS, FACTS, JOBS, PRODUCTS
from tillstar.warehouse.calendar import build_calendar, extend_calendar
from tillstar.warehouse.maintenance import compact_dimensions, compact_small_folders
from tillstar.warehouse.tables import STAGING_ARCHIVE


@pytest.fixture
def loaded(spark, warehouse):
    fill_calendar(warehouse)
    load(spark, warehouse, EDGE_CASES)
    return warehouse


def load(spark, warehouse, sales):
    stage_sales(warehouse, make_delivery(spark, sales))
    run_load(warehouse)


def test_default_calendar_matches_standard_library(spark):
    days = map(
        date.fromordinal,
        range(date(2023, 1, 1).toordinal(), date(2025, 1, 1).toordinal()),
    )
    assert rows(build_calendar(spark)) == [
        (
            *(
                int(f"{day:%Y%m%d}"),
                day,
                day.year,
                (day.month + 2) // 3,
                day.month,
                day.isocalendar().week,
            ),
            *(day.isoweekday(), f"{day:%A}", f"{day:%B}", day.isoweekday() > 5),
        )
        for day in days
    ]


def test_fill_calendar_overwrites_table_and_reversed_range_is_empty(warehouse):
    fill_calendar(warehouse)
    fill_calendar(warehouse, date(2030, 1, 1), date(2030, 1, 1))
    assert rows(warehouse.read(CALENDAR), "date_key") == [(20300101,)]
    fill_calendar(warehouse, date(2030, 1, 5), date(2030, 1, 1))
    assert warehouse.read(CALENDAR).isEmpty()


def test_extend_calendar_fills_whole_years_without_duplicates(loaded):
    fill_calendar(loaded, date(2024, 1, 1), date(2024, 1, 31))
    added_df = extend_calendar(loaded)
    assert rows(added_df.filter("fact_count > 0"), "date_key") == [
        (20240229,),
        (20240305,),
        (20250601,),
    ]
    extended_snapshot = loaded.store.snapshot()
    assert extend_calendar(loaded).isEmpty()
    assert loaded.store.snapshot() == extended_snapshot
    assert rows(loaded.read(CALENDAR)) == rows(
        build_calendar(loaded.spark, date(2024, 1, 1), date(2025, 12, 31))
    )


def test_dimension_compaction_remaps_facts_to_surviving_members(spark, folder):
    warehouse = create_sandbox_warehouse(spark, folder, CUSTOMERS, PRODUCTS, FACTS)
    before = warehouse.state()
    key_map = {
        (table, old_id): new_id
        for table, old_id, new_id, _ in rows(compact_dimensions(warehouse))
    }
    assert key_map
    for table in (CUSTOMERS, PRODUCTS):
        assert rows(warehouse.read(table)) == [
            row for row in rows(before[table]) if (table, row[0]) not in key_map
        ]
    assert rows(warehouse.read(FACTS)) == [
        (
            sale_id,
            key_map.get((CUSTOMERS, customer), customer),
            key_map.get((PRODUCTS, product), product),
            *rest,
        )
        for sale_id, customer, product, *rest in rows(before[FACTS])
    ]
    version = warehouse.store.snapshot().version
    assert compact_dimensions(warehouse).isEmpty()
    assert warehouse.store.snapshot().version == version == before.snapshot.version + 1


def test_dimension_compaction_skips_unaffected_fact_folders(spark, sample_folder):
    warehouse = create_sandbox_warehouse(
        spark, sample_folder, CUSTOMERS, PRODUCTS, FACTS
    )
    load(spark, warehouse, EDGE_CASES)
    count, (external_folder, loaded_folder) = (
        warehouse.read(FACTS).count(),
        warehouse.store.snapshot().folders[FACTS],
    )
    compact_dimensions(warehouse)
    folders = warehouse.store.snapshot().folders[FACTS]
    assert loaded_folder in folders and external_folder not in folders
    assert warehouse.read(FACTS).count() == count


@pytest.mark.parametrize("taken_over", [True, False])
def test_dimension_compaction_rewrites_only_files_with_remapped_facts(
    spark, tmp_path, taken_over
):
    facts = spark.range(0, 1000, numPartitions=10).selectExpr(
        "string(id) AS sale_id", "if(id = 7, 2L, 1L) customer_id"
    )
    facts.write.parquet(str(tmp_path / "old facts"))
    existing_tables = {FACTS: str(tmp_path / "old facts")} if taken_over else {}
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).initialise(
        existing_tables
    )
    with warehouse.transaction() as txn:
        txn.append(
            CUSTOMERS,
            spark.range(1, 3).selectExpr("id AS customer_id", "'Ana' AS customer_name"),
        )
        if not taken_over:
            txn.append(FACTS, facts)

    def get_fact_locations():
        return set(rows(warehouse.read(FACTS).select("sale_id", input_file_name())))

    before = get_fact_locations()
    assert rows(compact_dimensions(warehouse)) == [(CUSTOMERS, 2, 1, 1)]
    assert len(before & get_fact_locations()) == 900
    assert not [
        folder for folder in warehouse.store.unused_folders() if FACTS in folder
    ]
    for target in (warehouse, create_sandbox_warehouse(spark, warehouse.store.root)):
        assert rows(target.read(FACTS).groupBy("customer_id").count()) == [(1, 1000)]


def test_monthly_refresh_merges_late_arriving_sales_and_is_idempotent(spark, loaded):
    refresh_monthly_report(loaded)
    load(spark, loaded, [sale(day="2024-03-09"), sale(day="2023-07-01")])
    merged = rows(refresh_monthly_report(loaded))
    assert merged == [
        (2023, 7, "July", 1, 5, 1),
        (2024, 1, "January", 3, 25, 0),
        (2024, 2, "February", 1, 7, 0),
        (2024, 3, "March", 2, 5, 1),
    ]
    before = loaded.store.snapshot()
    assert rows(refresh_monthly_report(loaded)) == merged
    assert loaded.store.snapshot() == before


def test_monthly_refresh_includes_new_months_after_calendar_extension(loaded):
    refresh_monthly_report(loaded)
    extend_calendar(loaded)
    assert rows(refresh_monthly_report(loaded), "year", "month") == [
        (2024, 1),
        (2024, 2),
        (2024, 3),
        (2025, 6),
    ]


def test_small_folder_compaction_preserves_rows_without_double_counting(spark, loaded):
    refresh_monthly_report(loaded)
    load(spark, loaded, [sale()])
    before = loaded.state()
    assert compact_small_folders(loaded) == {STAGING_ARCHIVE: 2, FACTS: 2, JOBS: 2}
    assert compact_small_folders(loaded) == {}
    assert all(rows(loaded.read(table)) == rows(before[table]) for table in before)
    recomputed_df = monthly_sales(before[FACTS], before[CALENDAR])
    assert rows(refresh_monthly_report(loaded).drop("new_sales")) == rows(recomputed_df)


def test_export_writes_plain_parquet_and_replaces_previous_export(
    spark, loaded, tmp_path
):
    path = str(tmp_path / "export")
    assert export_sales(loaded.state(), path) is None
    load(spark, loaded, [sale(day="2023-07-01")])
    backup_path = export_sales(loaded.state(), f"{path}/")
    by_year_sql = (
        f"SELECT year, count(*) FROM '{path}/**/*.parquet' GROUP BY year ORDER BY year"
    )
    assert rows(spark.read.parquet(path).groupBy("year").count()) == [
        (2023, 1),
        (2024, 5),
    ]
    assert duckdb.sql(by_year_sql).fetchall() == [(2023, 1), (2024, 5)]
    assert spark.read.parquet(f"{backup_path}/year=2024").count() == 5


def test_export_rejects_unrelated_folder_and_keeps_previous_export_on_failure(
    spark, loaded, tmp_path
):
    with pytest.raises(FileExistsError):
        export_sales(loaded.state(), loaded.store.root)
    export_sales(loaded.state(), str(tmp_path / "export"))
    failing_df = loaded.read(FACTS).withColumn(
        "profit", raise_error("no room left").cast("double")
    )
    with pytest.raises(SparkRuntimeException, match="no room left"):
        export_sales({**loaded.state(), FACTS: failing_df}, str(tmp_path / "export"))
    assert spark.read.parquet(str(tmp_path / "export")).count() == 5
