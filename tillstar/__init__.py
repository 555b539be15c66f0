"""A retail sales warehouse and a statistical profiler, built on Spark DataFrames and Parquet."""

from tillstar.analysis.dataset import Analysis, analyse, analyse_csv
from tillstar.build import build_warehouse
from tillstar.quality.checks import check_table, quality_sweep
from tillstar.reports.standard import StandardReport
from tillstar.session import start_session
from tillstar.warehouse.calendar import fill_calendar
from tillstar.warehouse.facts import LoadRules
from tillstar.warehouse.load import rejected_rows, run_load
from tillstar.warehouse.staging import stage_csv, stage_sales
from tillstar.warehouse.tables import Warehouse

__all__ = [
    "Analysis",
    "LoadRules",
    "StandardReport",
    "Warehouse",
    "analyse",
    "analyse_csv",
    "build_warehouse",
    "check_table",
    "fill_calendar",
    "quality_sweep",
    "rejected_rows",
    "run_load",
    "stage_csv",
    "stage_sales",
    "start_session",
]
