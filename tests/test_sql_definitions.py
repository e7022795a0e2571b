"""Tests that every query with a SQL definition returns the same rows as that SQL and uses a scalable plan."""

import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from larder.queries.index import get_builtin_queries
from larder.session import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_KEY
from tests.comparing import assert_same_rows, run_sql

QUERIES = get_builtin_queries()
SQL_DEFINITIONS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
# A five-row group limit makes awkward_tables exercise all the skew-handling plans.
GROUP_ROWS_BY_TABLES = {"small_tables": DEFAULT_MAX_GROUP_ROWS, "awkward_tables": 5}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SORT_ORDERS = {
    "sort_sales": [("date", "ascending"), ("product_name", "ascending")],
    "sort_period_report": [("period_start", "ascending"), ("ingredient", "ascending")],
    "sort_order_suggestions": [
        ("order_status", "ascending"),
        ("suggested_order_qty", "descending"),
        ("ingredient", "ascending"),
    ],
}


@pytest.fixture(scope="module", params=GROUP_ROWS_BY_TABLES)
def runs(request, spark) -> Iterator[dict[str, Future]]:
    """Map each query name to a future of its physical plans (including checkpoints), actual rows and expected rows.

    The queries run concurrently because query planning is single-threaded.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_KEY, GROUP_ROWS_BY_TABLES[request.param])
    dataframe_cls = type(session.range(0))
    thread_state = threading.local()
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        thread_state.plans += df._jdf.queryExecution().executedPlan().toString()
        return df

    def run_query(name: str) -> tuple[str, pa.Table, pa.Table]:
        thread_state.plans = ""
        result = record_plan(QUERIES[name](session, data_dir))
        return (
            thread_state.plans,
            result.toArrow(),
            run_sql(SQL_DEFINITIONS[name], data_dir),
        )

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        return original_checkpoint(
            record_plan(df) if df.sparkSession is session else df
        )

    pool = ThreadPoolExecutor(max_workers=4)
    with mock.patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        yield {name: pool.submit(run_query, name) for name in SQL_DEFINITIONS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition_with_scalable_plan(runs, name):
    plan, actual, expected = runs[name].result()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_results_are_sorted_with_nulls_last(runs, name):
    _, actual, _ = runs[name].result()
    assert actual.equals(actual.sort_by(SORT_ORDERS[name]))


@pytest.mark.parametrize(
    "name", ["category_sales_rollup", "order_suggestion", "product_abc_classes"]
)
def test_query_matches_sql_definition_on_empty_input(spark, empty_tables, name):
    assert_same_rows(
        QUERIES[name](spark, empty_tables), run_sql(SQL_DEFINITIONS[name], empty_tables)
    )
