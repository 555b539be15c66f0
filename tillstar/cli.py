"""Run a warehouse job or an analysis. Each command is one Spark application, fit for cron or a workflow tool."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillstar.analysis.dataset import RESULT_NAMES, analyse_csv
from tillstar.build import build_warehouse
from tillstar.plans.catalog import QUERIES
from tillstar.quality.checks import check_table, quality_sweep
from tillstar.quality.fact_repair import repair_facts
from tillstar.quality.history import record_quality
from tillstar.quality.repairs import repair_pending
from tillstar.reports.published import export_sales, refresh_monthly_report
from tillstar.reports.standard import StandardReport
from tillstar.schemas import DELIVERY, TABLES
from tillstar.session import start_session
from tillstar.sources.store import TableStore
from tillstar.streaming.loading import stage_continuously, stage_csv_continuously
from tillstar.streaming.runner import HOURLY, Schedule, read_line_stream, read_stream
from tillstar.warehouse.calendar import (
    DEFAULT_START_DATE,
    DEFAULT_END_DATE,
    extend_calendar,
    fill_calendar,
)
from tillstar.warehouse.facts import DEFAULT_RULES, LoadRules
from tillstar.warehouse.job_log import close_abandoned_runs
from tillstar.warehouse.load import run_load
from tillstar.warehouse.maintenance import compact_dimensions, compact_small_folders
from tillstar.warehouse.staging import correct_pending, stage_csv, stage_sales
from tillstar.warehouse.tables import Warehouse

Arguments = argparse.Namespace


def build(spark: SparkSession, args: Arguments) -> None:
    """Create a warehouse if need be, stage sales from Parquet, check them, load them and print the report."""
    _print_report(
        build_warehouse(
            spark.read.parquet(args.sales), args.warehouse, _build_load_rules(args)
        ).report
    )


def init(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse tables that are absent."""
    Warehouse(spark, args.warehouse).initialise(dict(args.existing))


def calendar(spark: SparkSession, args: Arguments) -> None:
    """Replace the calendar, or extend it by the years of sales that fall outside it."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.extend:
        _print_summary("added days", extend_calendar(warehouse).groupBy("year").count())
    else:
        fill_calendar(warehouse, args.first, args.last)


def stage(spark: SparkSession, args: Arguments) -> None:
    """Append sales from Parquet or CSV files to staging."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.csv:
        _print_summary(
            "quarantined",
            stage_csv(warehouse, args.sales).quarantined.groupBy("problem").count(),
        )
    else:
        stage_sales(warehouse, spark.read.parquet(args.sales))


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the pending sales into the star schema."""
    print(run_load(Warehouse(spark, args.warehouse), _build_load_rules(args)))


def repair(spark: SparkSession, args: Arguments) -> None:
    """Correct pending rows so that the next load takes them, or make the facts agree with staging."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.corrections:
        correct_pending(warehouse, spark.read.parquet(args.corrections))
    else:
        _write_or_print(
            repair_facts(warehouse) if args.facts else repair_pending(warehouse),
            args.output,
        )


def follow(spark: SparkSession, args: Arguments) -> None:
    """Keep staging and loading the Parquet or CSV deliveries that appear in a folder."""
    if args.csv:
        start = stage_csv_continuously
        deliveries = read_line_stream(spark, args.deliveries)
    else:
        start = stage_continuously
        deliveries = read_stream(spark, args.deliveries, DELIVERY)
    schedule = Schedule(args.checkpoint, args.interval, args.until_caught_up)
    start(
        deliveries, Warehouse(spark, args.warehouse), schedule, _build_load_rules(args)
    ).awaitTermination()


def quality(spark: SparkSession, args: Arguments) -> None:
    """Check one table in detail, or sweep staging, the dimensions and the facts."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table:
        _print_summary(
            "quality", check_table(warehouse.state(), args.table).orderBy("ordinal")
        )
    elif args.record:
        _print_summary(
            "quality",
            record_quality(warehouse).orderBy(
                desc("share_change"), "table_name", "ordinal"
            ),
        )
    else:
        _print_summary("quality", quality_sweep(warehouse.state()))


def report(spark: SparkSession, args: Arguments) -> None:
    """Print the standard report."""
    _print_report(StandardReport(Warehouse(spark, args.warehouse).state()))


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge the latest loads into the stored monthly report and print it."""
    _print_summary(
        "monthly report",
        refresh_monthly_report(Warehouse(spark, args.warehouse)).orderBy(
            "year", "month"
        ),
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the facts with their customer, product and day as one flat table, in place of an earlier export."""
    if earlier := export_sales(Warehouse(spark, args.warehouse).state(), args.target):
        print(f"the earlier export is kept at {earlier}")


def tidy(spark: SparkSession, args: Arguments) -> None:
    """Merge small folders, and print the folders that no table uses any more. Nothing is deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.close_abandoned_runs:
        close_abandoned_runs(warehouse)
    if args.compact_dimensions:
        compact_dimensions(warehouse)
    compact_small_folders(warehouse)
    print(*warehouse.store.unused_folders(), sep="\n")


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Summarise a CSV file or folder, correlate its numeric columns and fit a trend."""
    analysis = analyse_csv(spark, args.csv, multi_line=args.multi_line)
    if args.output:
        analysis = analysis.save(TableStore(spark, args.output))
    for name in RESULT_NAMES:
        _print_summary(name, getattr(analysis, name))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a warehouse or on a folder of <table>.parquet."""
    _write_or_print(QUERIES[args.name](spark, args.folder), args.output)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query over the six tables of a warehouse."""
    Warehouse(spark, args.warehouse).state().create_views()
    _write_or_print(spark.sql(args.statement), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    args.run(start_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., None], *paths: str, loads: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in paths:
            options.add_argument(name, help="a path or URI")
        if loads:
            options.add_argument(
                "--date-format",
                action="append",
                default=[],
                help="a further Spark date pattern",
            )
            options.add_argument(
                "--guess-dates", action="store_true", help="load free-form dates too"
            )
            options.add_argument(
                "--profit-share", type=Decimal, default=DEFAULT_RULES.profit_share
            )
        return options

    command(build, "warehouse", "sales", loads=True)
    command(init, "warehouse").add_argument(
        "--existing",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PARQUET"),
        help="rows to start from",
    )
    days = command(calendar, "warehouse")
    days.add_argument("--first", type=date.fromisoformat, default=DEFAULT_START_DATE)
    days.add_argument("--last", type=date.fromisoformat, default=DEFAULT_END_DATE)
    days.add_argument(
        "--extend",
        action="store_true",
        help="keep the calendar and add the missing years",
    )
    command(stage, "warehouse", "sales").add_argument(
        "--csv", action="store_true", help="the sales are CSV files"
    )
    command(load, "warehouse", loads=True)
    mending = command(repair, "warehouse")
    kind = mending.add_mutually_exclusive_group()
    kind.add_argument(
        "--corrections",
        help="Parquet with an id and any sales columns, instead of the suggestions",
    )
    kind.add_argument(
        "--facts",
        action="store_true",
        help="take out doubled and altered facts, and queue lost sales",
    )
    stream = command(follow, "warehouse", "deliveries", "checkpoint", loads=True)
    stream.add_argument(
        "--csv", action="store_true", help="the deliveries are CSV files"
    )
    stream.add_argument("--interval", default=HOURLY)
    stream.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once the present files are loaded",
    )
    scope = command(quality, "warehouse").add_mutually_exclusive_group()
    scope.add_argument("--table", choices=TABLES)
    scope.add_argument(
        "--record",
        action="store_true",
        help="keep the findings and compare them with the last",
    )
    command(report, "warehouse")
    command(refresh, "warehouse")
    command(export, "warehouse", "target")
    chores = command(tidy, "warehouse")
    chores.add_argument(
        "--compact-dimensions", action="store_true", help="merge repeated members"
    )
    chores.add_argument(
        "--close-abandoned-runs", action="store_true", help="log killed loads as FAILED"
    )
    dataset = command(analyse, "csv")
    dataset.add_argument("--output", help="folder that keeps the results")
    dataset.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )
    ad_hoc = command(sql, "warehouse")
    ad_hoc.add_argument("statement", help="a SELECT statement")
    named = command(query)
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name:30}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    named.add_argument("folder", help="a path or URI")
    for options in (ad_hoc, named, mending):
        options.add_argument(
            "--output",
            help="new folder for the result as Parquet, instead of printing it as CSV",
        )
    return parser


def _build_load_rules(args: Arguments) -> LoadRules:
    return LoadRules(args.profit_share, args.guess_dates, args.date_format)


def _print_report(standard: StandardReport) -> None:
    for name, section in standard.sections().items():
        _print_summary(name, section)


def _write_or_print(result: DataFrame, output: str | None) -> None:
    """Store a result of any size, or else print all of it, fetching one partition at a time."""
    if output:
        result.write.parquet(output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())


def _print_summary(title: str, summary: DataFrame) -> None:
    """Print the whole of a result whose size does not depend on the number of sales."""
    rows = summary.toArrow()
    print(title)
    summary.sparkSession.createDataFrame(rows).show(rows.num_rows, truncate=False)
