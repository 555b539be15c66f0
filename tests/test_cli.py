"""Tests for the CLI commands, using the shared test SparkSession."""

from __future__ import annotations

import shutil

import pytest

from tests.sales import EDGE_CASES, make_delivery, sale
from tests.support import rows
from tillstar import Warehouse, cli
from tillstar.schemas import SALES_COLUMNS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_build_prints_report_and_named_queries_read_warehouse(spark, run, tmp_path):
    make_delivery(spark, EDGE_CASES).write.parquet(str(tmp_path / "sales"))
    assert "44.00" in run("build", tmp_path / "shop", tmp_path / "sales")
    assert "Found 1 potential duplicate records" in run(
        "quality", tmp_path / "shop", "--table", "staging_sales"
    )
    assert "20250601" in run("query", "foreign_key_audit", tmp_path / "shop")
    run("query", "sales_summary", tmp_path / "shop", "--output", tmp_path / "summary")
    assert rows(spark.read.parquet(str(tmp_path / "summary")), "total_sales") == [(6,)]


def test_pipeline_runs_as_individual_commands(spark, run, tmp_path):
    root = tmp_path / "shop"
    # One synthetic sale and one malformed record with too few fields.
    lines = [
        ",".join(SALES_COLUMNS),
        "Ana,a@example.com,Pen,,5 Mar 2030,1,2.50,2.50",
        "short",
    ]
    (tmp_path / "till.csv").write_text("\n".join(lines))
    make_delivery(spark, [sale(day="2030-04-06")]).write.parquet(
        str(tmp_path / "inbox")
    )

    run("init", root)
    run("calendar", root, "--first", "2030-03-01", "--last", "2030-03-31")
    assert "bad_field_count" in run("stage", root, tmp_path / "till.csv", "--csv")
    assert "records_processed=1" in run("load", root, "--guess-dates")
    run(
        "follow", root, tmp_path / "inbox", tmp_path / "checkpoint", "--until-caught-up"
    )
    assert "334" in run("calendar", root, "--extend")
    for unused_folder in run("tidy", root, "--compact-dimensions").split():
        shutil.rmtree(unused_folder.removeprefix("file:"))

    assert "7.50" in run("report", root)
    assert [df.count() for df in Warehouse(spark, str(root)).state().values()] == [
        2,
        1,
        2,
        365,
        2,
        2,
    ]
    run("export", root, tmp_path / "flat")
    assert spark.read.parquet(str(tmp_path / "flat")).count() == 2
    assert (
        run("repair", root, "--facts")
        == "action,sale_id,staging_id,date_key,total_amount\n"
    )


def test_printed_results_are_not_truncated(spark, run, tmp_path):
    root = tmp_path / "shop"
    sales = [
        sale(day=f"{year}-{month}-1")
        for year in range(2010, 2021)
        for month in range(1, 13)
    ]
    make_delivery(spark, sales).write.parquet(str(tmp_path / "sales"))
    run("build", root, tmp_path / "sales")
    run("calendar", root, "--extend")
    assert (
        run("report", root).count("December")
        == run("refresh", root).count("December")
        == 11
    )
    assert (
        len(run("sql", root, "SELECT * FROM dim_time WHERE year = 2020").splitlines())
        == 1 + 366
    )


def test_analyse_prints_every_result(run, tmp_path):
    (tmp_path / "data.csv").write_text("x,y\n1,3\n2,5\n4,9\n")
    output = run("analyse", tmp_path / "data.csv", "--output", tmp_path / "results")
    assert all(title in output for title in cli.RESULT_NAMES)


def test_csv_ingestion_repair_and_queries_end_to_end(spark, run, tmp_path):
    root = tmp_path / "shop"
    input_dir = tmp_path / "inbox"
    # Two synthetic sales with dates that the load rejects.
    sales = [
        "Ana,a@example.com,Pen,,5 Mar 2024,1,2.50,2.50",
        "Ana,a@example.com,Pen,,soon,NA,4,4",
    ]
    input_dir.mkdir()
    (input_dir / "till.csv").write_text("\n".join([",".join(SALES_COLUMNS), *sales]))
    spark.sql("SELECT 2L AS id, '2024-03-09' AS sale_date").write.parquet(
        str(tmp_path / "fixes")
    )

    run("init", root)
    run("calendar", root)
    run(
        "follow", root, input_dir, tmp_path / "checkpoint", "--csv", "--until-caught-up"
    )
    assert "2024-03-05" in run("repair", root)
    run("repair", root, "--corrections", tmp_path / "fixes")
    assert "records_processed=2" in run("load", root)
    assert "6.50" in run("refresh", root)
    assert "Column quantity has 1 null values" in run("quality", root, "--record")
    history_df = (
        Warehouse(spark, str(root))
        .store.read("quality_history")
        .filter("column_name = 'quantity'")
    )
    assert rows(history_df, "check_no", "share", "share_change") == [(1, 0.5, None)] * 2

    by_day_sql = "SELECT day_name, count(*) AS sales FROM fact_sales JOIN dim_time USING (date_key) GROUP BY day_name"
    run("sql", root, by_day_sql, "--output", tmp_path / "days")
    assert rows(spark.read.parquet(str(tmp_path / "days"))) == [
        ("Saturday", 1),
        ("Tuesday", 1),
    ]
