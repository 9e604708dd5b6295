"""Test every query against its SQL definition on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pollweave.queries.catalog import all_queries
from pollweave.queries.definitions import list_definition_names
from tests.support import assert_same_table, run_reference_sql

QUERIES = all_queries()
# Streaming queries whose final output must match a batch query.
BATCH_EQUIVALENTS = {
    "stream_prepare_polls": "prepare_polls",
    "stream_daily_average": "daily_average",
    "stream_forecast": "forecast",
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if BATCH_EQUIVALENTS.get(name, name) in list_definition_names()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures keyed by (query name, dataset). Queries run concurrently because planning dominates runtime."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, results, name, tables):
    expected = run_reference_sql(
        request.getfixturevalue(tables), BATCH_EQUIVALENTS.get(name, name)
    )
    assert_same_table(results.pop((name, tables)).result(), expected)
    assert expected.num_rows or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_edge_case_and_empty_input(results, name, tables):
    assert (results.pop((name, tables)).result().num_rows == 0) == (
        tables == "empty_dir"
    )
