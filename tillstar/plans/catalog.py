"""Registry of named queries, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.analysis import queries as analysis
from tillstar.plans.loading import queries as loading
from tillstar.plans.quality import queries as quality
from tillstar.plans.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loading, quality, reports, analysis)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
