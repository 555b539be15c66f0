from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONF, NON_DEFAULT_CONF
from tillstar import Warehouse
from tillstar.session import changed_settings, start_session

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without changing any plan's operators.
LOW_OVERHEAD_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    return start_session(
        "local[*,2]",
        {
            **LOW_OVERHEAD_CONF,
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": checkpoint_dir,
        },
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the sample or edge-case data directory. The latter runs with large-data settings and another time zone."""
    with changed_settings(
        spark, NON_DEFAULT_CONF if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).initialise()
