"""Tests that every named query with reference SQL matches DuckDB's result for that SQL.

Each query runs on the sample shop data, on edge-case rows with hot-key splitting, and on empty tables.
Its plan must not contain a Cartesian product, nested loop join or scalar Python UDF.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, assert_scalable_plan
from tillworks.catalog import discover_queries
from tillworks.plain_sql import get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, shop_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently and yield their futures, keyed by query name and dataset.

    Running them serially would leave most cores idle during Spark query planning.
    """

    def run_comparison(name: str, data: str) -> int:
        data_dir = {"shop": shop_dir, "awkward": awkward_dir, "empty": empty_dir}[data]
        session = spark.newSession()
        if data == "awkward":
            for key, value in LARGE_SCALE_CONF.items():
                session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        assert_scalable_plan(result_df)
        assert (
            "EvalPython" not in result_df._jdf.queryExecution().sparkPlan().toString()
        )
        return assert_matches_sql(result_df, QUERIES[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["shop", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert row_count > 0 or data == "empty"
