"""Tests for closing job runs abandoned by killed applications."""

from __future__ import annotations

import pytest
from tests.support import rows
from tillstar.plans.inputs import create_sandbox_warehouse
from tillstar.schemas import JOBS
from tillstar.warehouse.job_log import (
    COMPLETED,
    FAILED,
    RUNNING,
    JobRun,
    close_abandoned_runs,
    logged_run,
)


def start_unfinished_run(warehouse, job_name):
    with warehouse.transaction() as txn:
        JobRun(job_name).start(txn)


def complete(warehouse, job_name):
    with logged_run(warehouse, job_name) as run, warehouse.transaction() as txn:
        run.complete(txn, 0, 0)


def test_closes_only_runs_superseded_by_completed_run(warehouse):
    start_unfinished_run(warehouse, "killed")
    assert close_abandoned_runs(warehouse).isEmpty()
    complete(warehouse, "later")
    start_unfinished_run(warehouse, "live")

    assert rows(close_abandoned_runs(warehouse), "job_name", "end_time") == [
        ("killed", None)
    ]
    version = warehouse.store.snapshot().version
    assert close_abandoned_runs(warehouse).isEmpty()
    assert warehouse.store.snapshot().version == version
    statuses = rows(warehouse.read(JOBS), "job_name", "status")
    assert statuses == [("killed", FAILED), ("later", COMPLETED), ("live", RUNNING)]


def test_closing_abandoned_runs_preserves_other_log_rows(spark, awkward_folder):
    warehouse = create_sandbox_warehouse(spark, awkward_folder, JOBS)
    before = rows(warehouse.read(JOBS))
    closed_by_id = {run[0]: run for run in rows(close_abandoned_runs(warehouse))}
    assert closed_by_id
    assert rows(warehouse.read(JOBS)) == [
        closed_by_id.get(run[0], run) for run in before
    ]
