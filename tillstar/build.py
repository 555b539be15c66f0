"""End-to-end pipeline from raw sales to the standard report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.quality.checks import quality_sweep
from tillstar.reports.standard import StandardReport
from tillstar.schemas import STAGING
from tillstar.session import run_concurrently
from tillstar.warehouse.calendar import ensure_calendar
from tillstar.warehouse.facts import DEFAULT_RULES, LoadRules
from tillstar.warehouse.load import LoadResult, run_load
from tillstar.warehouse.staging import stage_sales
from tillstar.warehouse.tables import Warehouse


@dataclass(frozen=True)
class BuildResult:
    """Build outputs: the warehouse, pre-load staging quality results, load counts and post-load report."""

    warehouse: Warehouse
    quality: DataFrame
    load: LoadResult
    report: StandardReport


def build_warehouse(
    sales_df: DataFrame, root: str, rules: LoadRules = DEFAULT_RULES
) -> BuildResult:
    """Stage, check and load sales into the warehouse at ``root``, then report on the stored tables.

    The warehouse and the default calendar are created if missing. Data quality issues are logged but do not
    block the load.
    """
    warehouse = Warehouse(sales_df.sparkSession, root).initialise()
    run_concurrently(
        warehouse.spark,
        lambda: stage_sales(warehouse, sales_df),
        lambda: ensure_calendar(warehouse),
    )
    quality_df = quality_sweep(warehouse.state(), [STAGING])
    load_result = run_load(warehouse, rules)
    return BuildResult(
        warehouse, quality_df, load_result, StandardReport(warehouse.state())
    )
