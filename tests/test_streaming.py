"""Tests for streaming jobs across micro-batches, restarts, and crashes between a write and its checkpoint commit."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest

from tests.sales import make_delivery, sale
from tests.support import rows, count_scanned_rows
from tillstar import LoadRules, run_load, stage_sales
from tillstar.functions.columns import conform_to_schema, create_small_df
from tillstar.quality.duplicates import quarantine_duplicates, release_held_sales
from tillstar.schemas import (
    BIGINT,
    DELIVERY,
    FACTS,
    INT,
    JOBS,
    MONEY,
    SALES_COLUMNS,
    STAGING,
    TABLES,
    schema_of,
)
from tillstar.session import changed_settings
from tillstar.streaming import quality
from tillstar.streaming.loading import (
    load_continuously,
    stage_continuously,
    stage_csv_continuously,
)
from tillstar.streaming.runner import Schedule, read_line_stream, read_stream
from tillstar.warehouse.facts import is_missing_customer_name, screen
from tillstar.warehouse.load import get_loaded_sales
from tillstar.warehouse.staging import CSV_QUARANTINE


class StreamSource:
    """A streaming job's source directory and sibling checkpoint. Files are read as text if no schema is given."""

    def __init__(self, spark, root, schema, job, *args, **kwargs):
        self.folder = root / "inbox"
        self.checkpoint = root / "checkpoint"
        self.schema = schema
        self.folder.mkdir()
        path = str(self.folder)
        stream_df = (
            read_stream(spark, path, schema, files_per_batch=1)
            if schema
            else read_line_stream(spark, path)
        )
        config = Schedule(str(self.checkpoint), until_caught_up=True, partitions=2)
        self.start = partial(job, stream_df, *args, config, **kwargs)

    def deliver(self, *batches):
        for batch_df in batches:
            conform_to_schema(batch_df, self.schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(self.folder))
        self.start().awaitTermination()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash just before its checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        self.deliver()


@pytest.fixture
def members(spark):
    return spark.range(1, 4).selectExpr("id", "concat('member ', id)", "'detail'")


def staged(spark, *records, created_at=None):
    return create_small_df(
        spark,
        [(key, *values, flag, created_at) for key, values, flag in records],
        TABLES[STAGING],
    )


def facts(spark, *sales):
    schema = schema_of(
        customer_id=BIGINT, product_id=BIGINT, date_key=INT, total_amount=MONEY
    )
    return create_small_df(
        spark,
        [(key, key, day, amount and Decimal(amount)) for key, day, amount in sales],
        schema,
    )


def test_each_feed_seq_is_staged_once_despite_late_duplicates(
    spark, warehouse, tmp_path
):
    source = StreamSource(spark, tmp_path, DELIVERY, stage_continuously, warehouse)
    first_batch_df = make_delivery(spark, [sale(), sale()], first_seq=7)
    source.deliver(first_batch_df.union(first_batch_df))
    source.deliver(make_delivery(spark, [sale("Bo"), sale()], first_seq=6))
    source.repeat_last_batch()
    source.deliver(first_batch_df, make_delivery(spark, []))
    assert rows(
        warehouse.state().with_lineage(STAGING), "id", "feed_seq", "customer_name"
    ) == [
        (1, 7, "Ana"),
        (2, 8, "Ana"),
        (3, 6, "Bo"),
    ]
    assert warehouse.read(JOBS).isEmpty()


def test_then_load_runs_load_after_staging(spark, warehouse, tmp_path):
    rules = LoadRules(guess_dates=True)
    source = StreamSource(
        spark, tmp_path, DELIVERY, stage_continuously, warehouse, then_load=rules
    )
    source.deliver(make_delivery(spark, [sale(day="5 Mar 2024")]))
    assert rows(warehouse.read(FACTS), "date_key") == [(20240305,)]


def test_streaming_loads_rows_once_and_retries_reject_for_late_arriving_customer(
    spark, warehouse, tmp_path
):
    stage_sales(warehouse, make_delivery(spark, [sale(day="never")]))
    source = StreamSource(
        spark, tmp_path, TABLES[STAGING], load_continuously, warehouse
    )
    null_name_sale = sale(None, "z@example.com")
    source.deliver(
        staged(
            spark,
            (9, null_name_sale, False),
            (3, sale(), False),
            (4, sale(), True),
            (5, sale(), None),
        )
    )
    source.repeat_last_batch()
    assert rows(get_loaded_sales(warehouse), "staging_id") == [(3,)]

    source.deliver(staged(spark, (2, sale("Zed", "z@example.com"), False)))
    loaded = rows(get_loaded_sales(warehouse), "staging_id", "email")
    assert loaded == [(2, "z@example.com"), (3, "a@example.com"), (9, "z@example.com")]
    processed_flags = rows(warehouse.read(STAGING), "id", "processed")
    assert processed_flags == [
        (1, False),
        (2, True),
        (3, True),
        (4, True),
        (5, None),
        (9, True),
    ]
    assert rows(warehouse.read(JOBS), "records_processed", "errors_count") == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]
    assert rows(stage_sales(warehouse, make_delivery(spark, [sale()])), "id") == [(10,)]


def test_streaming_load_scans_only_required_rows_per_step(spark, warehouse, tmp_path):
    source = StreamSource(
        spark, tmp_path, TABLES[STAGING], load_continuously, warehouse
    )
    # The customer data is synthetic.
    source.deliver(staged(spark, (1, sale(None, "z@example.com"), False)))
    rows_with_names = [
        (key, sale(), flag)
        for key, flag in enumerate([False, True, None] * 10, start=3)
    ]
    with patch("tillstar.warehouse.load.screen", wraps=screen) as screen_spy:
        source.deliver(staged(spark, (2, sale(None), False), *rows_with_names))

    (_, retry_emails_df, _), (backlog_df, _, _) = [
        call.args for call in screen_spy.call_args_list
    ]
    assert count_scanned_rows(backlog_df) == 11
    assert count_scanned_rows(backlog_df.filter(is_missing_customer_name())) == 1
    assert count_scanned_rows(retry_emails_df) == 1
    assert rows(warehouse.read(JOBS), "records_processed", "errors_count") == [
        (0, 1),
        (11, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_batches_are_fully_staged_and_logged(spark, warehouse, tmp_path):
    stage_sales(warehouse, make_delivery(spark, []))
    source = StreamSource(
        spark, tmp_path, TABLES[STAGING], load_continuously, warehouse
    )
    # Synthetic batches: no pending rows, empty, all names null, and a duplicated row that supplies a missing name.
    batches = [
        [(90, sale(), True), (91, sale(None), None)],
        [],
        [(1, sale(None), False), (2, sale(None, None), False), (3, [None] * 8, False)],
        [(4, sale(""), False), (4, sale(""), False), (5, sale("Bo", None), False)],
    ]
    for batch in batches:
        source.deliver(staged(spark, *batch))

    assert rows(get_loaded_sales(warehouse).select("staging_id")) == [(1,), (4,), (4,)]
    expected = [
        (key, values, key in (1, 4) or flag)
        for batch in batches
        for key, values, flag in batch
    ]
    assert rows(warehouse.read(STAGING)) == rows(staged(spark, *expected))
    assert rows(warehouse.read(JOBS), "records_processed", "errors_count") == [
        (0, 0),
        (0, 0),
        (0, 3),
        (3, 3),
    ]
    assert rows(stage_sales(warehouse, make_delivery(spark, [sale()])), "id") == [(92,)]


def test_stream_processes_existing_files_and_stays_active_by_default(
    spark, warehouse, tmp_path
):
    make_delivery(spark, [sale()]).write.parquet(str(tmp_path / "inbox"))
    stream_df = read_stream(spark, str(tmp_path / "inbox"), DELIVERY)
    query = stage_continuously(
        stream_df, warehouse, Schedule(str(tmp_path / "checkpoint"))
    )
    try:
        for _ in range(300):
            if query.lastProgress or query.awaitTermination(0.2):
                break
        assert query.isActive and warehouse.read(STAGING).count() == 1
    finally:
        query.stop()


def test_each_csv_file_is_staged_once_and_keeps_its_line_numbers(
    spark, warehouse, tmp_path
):
    source = StreamSource(spark, tmp_path, None, stage_csv_continuously, warehouse)

    def ingest_csv(filename, *quantities):
        # Synthetic sales; a non-numeric quantity deliberately makes its record malformed.
        records = (
            f"Ana,a@example.com,Pen,,2024-01-15,{quantity},1,1"
            for quantity in quantities
        )
        (source.folder / filename).write_text(
            "\n".join([",".join(SALES_COLUMNS), *records])
        )
        source.deliver()

    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingest_csv("monday.csv", *range(2, 200), "many")
    source.repeat_last_batch()
    ingest_csv("friday.csv", 2)

    staged_rows = rows(warehouse.state().pending(), "id", "line_no", "quantity")
    assert staged_rows == [
        *((line_no - 1, line_no, line_no) for line_no in range(2, 200)),
        (199, 2, 2),
    ]
    assert rows(warehouse.store.read(CSV_QUARANTINE), "line_no", "problem") == [
        (200, "bad_number")
    ]


def test_stages_late_arriving_file_with_old_modification_time(
    spark, warehouse, tmp_path
):
    source = StreamSource(spark, tmp_path, DELIVERY, stage_continuously, warehouse)
    source.deliver(make_delivery(spark, [sale()], first_seq=2))

    make_delivery(spark, [sale()], first_seq=1).write.parquet(
        str(source.folder / "delayed")
    )
    old_timestamp = datetime(2020, 1, 1, tzinfo=UTC).timestamp()
    for path in (source.folder / "delayed").iterdir():
        os.utime(path, (old_timestamp, old_timestamp))
    source.deliver()

    assert rows(warehouse.state().pending(), "feed_seq") == [(1,), (2,)]


def test_sale_redelivered_while_quarantined_is_loaded_once(spark, warehouse, tmp_path):
    source = StreamSource(spark, tmp_path, DELIVERY, stage_continuously, warehouse)
    source.deliver(make_delivery(spark, [sale()], first_seq=2))
    source.deliver(make_delivery(spark, [sale()]))
    assert rows(quarantine_duplicates(warehouse, by_feed=True), "feed_seq") == [(2,)]
    source.deliver(make_delivery(spark, [sale(), sale()]))
    release_held_sales(warehouse)
    assert run_load(warehouse).records_processed == 2
    assert rows(warehouse.state().with_lineage(STAGING), "feed_seq", "processed") == [
        (1, True),
        (2, True),
    ]
