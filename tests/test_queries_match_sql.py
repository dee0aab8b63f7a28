"""Compare every query that has an exact result with the DuckDB statement of the same name."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from retailmart.plans.events import queries as events
from retailmart.plans.events import sql as events_sql
from retailmart.plans.retail import queries as retail
from retailmart.plans.retail import sql as retail_sql
from retailmart.plans.search import queries as search
from retailmart.plans.search import sql as search_sql
from retailmart.streaming import queries as streaming
from retailmart.streaming import sql as streaming_sql
from tests.support import (
    assert_equal_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)

QUERY_SQL_PAIRS = {
    name.lower(): (getattr(query_module, name.lower()), statement)
    for query_module, sql_module in (
        (events, events_sql),
        (retail, retail_sql),
        (search, search_sql),
        (streaming, streaming_sql),
    )
    for name, statement in vars(sql_module).items()
    if name[0].isupper() and hasattr(query_module, name.lower())
}


def assert_scalable(plan):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Yield a future of (columns, rows, plan) for each selected query, keyed by name.

    The queries are small enough for Spark to run several concurrently.
    """

    def run_query(name):
        result_df = QUERY_SQL_PAIRS[name][0](spark, folder)
        return (
            result_df.columns,
            collect_sorted_rows(result_df),
            get_physical_plan(result_df),
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    with watching_writes(assert_scalable):
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(folder, outcomes, name):
    columns, rows, plan = outcomes[name].result()
    expected = connect_duckdb(folder).sql(QUERY_SQL_PAIRS[name][1])
    assert columns == list(expected.columns)
    assert_equal_rows(rows, expected.fetchall())
    assert_scalable(plan)
