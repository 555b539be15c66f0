"""The job log: one row per run, whose status moves from RUNNING to COMPLETED or FAILED."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tillstar.functions.columns import create_small_df
from tillstar.schemas import JOBS, TABLES
from tillstar.sources.store import Transaction
from tillstar.warehouse.tables import Warehouse

RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
ABANDONED_MESSAGE = "Abandoned: still running after a later run had completed"

log = logging.getLogger(__name__)


class JobRun:
    """A single run's entry in the job log."""

    def __init__(self, job_name: str):
        self.job_id = str(uuid4())
        self.job_name = job_name
        self.start_time = datetime.now(UTC)
        self._running_row: list[str] = []

    def start(self, changes: Transaction) -> None:
        """Record the run as RUNNING."""
        self._running_row = [self._write(changes, RUNNING)]

    def complete(
        self, changes: Transaction, records_processed: int, errors_count: int
    ) -> None:
        """Mark the run as COMPLETED in the transaction that writes its output, so that both commit atomically."""
        self._write(changes, COMPLETED, (records_processed, errors_count))

    def fail(self, changes: Transaction, error: BaseException) -> None:
        """Mark the run as FAILED and record the error message."""
        self._write(changes, FAILED, details=str(error) or type(error).__name__)

    def _write(
        self,
        changes: Transaction,
        status: str,
        counts: tuple[int, int] = (0, 0),
        details: str | None = None,
    ) -> str:
        end_time = None if status == RUNNING else datetime.now(UTC)
        row = (
            self.job_id,
            self.job_name,
            status,
            self.start_time,
            end_time,
            *counts,
            details,
        )
        changes.drop(JOBS, self._running_row)
        return changes.append(
            JOBS, create_small_df(changes.store.spark, [row], TABLES[JOBS])
        )


@contextmanager
def logged_run(warehouse: Warehouse, job_name: str) -> Iterator[JobRun]:
    """Log and yield a RUNNING job, which the caller must ``complete``. Errors are logged and re-raised."""
    run = JobRun(job_name)
    with warehouse.transaction() as changes:
        run.start(changes)
    try:
        yield run
    except BaseException as error:
        try:
            with warehouse.transaction() as changes:
                run.fail(changes, error)
        except Exception:
            log.exception("could not log the failure of job %s", run.job_id)
        raise


def close_abandoned_runs(warehouse: Warehouse) -> DataFrame:
    """Mark RUNNING runs that started before the latest completed run started as FAILED, and return them.

    A killed application cannot log its own failure. ``end_time`` is left unchanged because the actual time is unknown.
    If such a run is in fact still active, it can no longer commit, so the log remains accurate.
    """
    status = col("status")
    start_micros = unix_micros("start_time")
    with warehouse.transaction() as changes:
        cutoff_micros = (
            changes.base.read(JOBS)
            .filter(status == COMPLETED)
            .agg(F.max(start_micros))
            .first()[0]
        )
        is_abandoned = (
            (status == RUNNING) & (start_micros < lit(cutoff_micros))
        ).eqNullSafe(True)
        folders = changes.base.folders_with(
            JOBS, lambda runs: runs.filter(is_abandoned)
        )
        affected_df = changes.base.read(JOBS, folders)
        if not folders:
            return affected_df
        failure_columns = {
            "status": lit(FAILED),
            "error_details": lit(ABANDONED_MESSAGE),
        }
        failed_runs_folder = changes.append(
            JOBS, affected_df.filter(is_abandoned).withColumns(failure_columns)
        )
        changes.append(JOBS, affected_df.filter(~is_abandoned))
        changes.drop(JOBS, folders)
    return changes.preview().read(JOBS, [failed_runs_folder])
