"""Compare named queries with reference SQL on sample, edge-case and empty tables, and check their query plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import NON_DEFAULT_CONF, assert_matches_sql, plan_of
from tillstar.plans.catalog import QUERIES
from tillstar.plans.statements import STATEMENTS, statement
from tillstar.session import changed_settings
from tillstar.sources.scratch import materialize

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
# The reference SQL for these queries derives the column list from the rows, so it cannot validate empty tables.
QUERIES_REQUIRING_ROWS = {
    "numeric_summary",
    "non_numeric_summary",
    "correlation_matrix",
    "dataset_analysis",
    "fact_measure_analysis",
}


def run_all_queries(run_query):
    """Return completed futures keyed by query name. Queries run concurrently because each leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.fixture(scope="module")
def on_sample(spark, sample_folder):
    return run_all_queries(lambda query: query(spark, sample_folder).toArrow())


@pytest.fixture(scope="module")
def on_empty(spark, empty_folder):
    return run_all_queries(lambda query: query(spark, empty_folder).toArrow())


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_folder):
    """Return edge-case results and all final and intermediate plans, using settings that simulate large inputs."""
    spy = patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    )
    with changed_settings(spark, NON_DEFAULT_CONF), spy as mock_write:
        results = run_all_queries(
            lambda query: materialize(query(spark, awkward_folder)).toArrow()
        )
        return results, [
            plan_of(call.args[0]._df) for call in mock_write.call_args_list
        ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(on_sample, sample_folder, name):
    assert_matches_sql(on_sample[name].result(), statement(name), sample_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_tables(
    on_awkward, awkward_folder, name
):
    results, _ = on_awkward
    assert_matches_sql(results[name].result(), statement(name), awkward_folder)


def test_plans_avoid_cartesian_joins_python_udfs_and_forced_broadcasts(on_awkward):
    results, plans = on_awkward
    assert not [name for name in QUERIES if results[name].exception()]
    assert len(plans) > len(QUERIES)
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    ]
    assert not [plan for plan in plans if "BroadcastHashJoin" in plan]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, empty_folder, name):
    result = on_empty[name].result()
    assert pa.null() not in result.schema.types
    if name in QUERIES_WITH_SQL and name not in QUERIES_REQUIRING_ROWS:
        assert_matches_sql(result, statement(name), empty_folder)
