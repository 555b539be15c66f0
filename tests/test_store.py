"""Tests for scratch storage and temporary table cleanup."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import rows
from tillstar.sources.scratch import materialize, scratch_path, temporary_table


def test_scratch_files_are_stored_in_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as df:
        paths = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
