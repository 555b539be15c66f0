"""Quality checks that run on staged rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.columns import explode_structs, record
from tillstar.functions.dates import to_utc_date
from tillstar.quality.checks import null_count
from tillstar.quality.duplicates import DEDUP_KEY, find_duplicate_groups
from tillstar.schemas import SALES_COLUMNS
from tillstar.sources.store import TableStore
from tillstar.streaming.live_tables import LiveTable
from tillstar.streaming.runner import Schedule

DAILY_NULLS = LiveTable("daily_nulls", keys=("arrival_day", "column_name"))
DUPLICATE_GROUPS = LiveTable("duplicate_groups", keys=DEDUP_KEY)


def start_daily_nulls_stream(
    staged: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Start a query that updates ``DAILY_NULLS`` with null counts per sales column and UTC arrival date."""
    row_count = count("*")
    column_stats = (
        record(column_name=name, total_records=row_count, null_count=null_count(name))
        for name in SALES_COLUMNS
    )
    daily_df = staged.groupBy(to_utc_date(col("created_at")).alias("arrival_day")).agg(
        explode_structs(column_stats)
    )
    return DAILY_NULLS.follow(daily_df, store, schedule)


def start_duplicate_groups_stream(
    staged: DataFrame, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Start a query that records duplicated keys in ``DUPLICATE_GROUPS``, however far apart their rows arrive."""
    return DUPLICATE_GROUPS.follow(
        find_duplicate_groups(staged).drop("pending_count"), store, schedule
    )
