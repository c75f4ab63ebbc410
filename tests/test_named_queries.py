"""Tests that compare each named query with its reference SQL, run in DuckDB."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfence import plans
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_executed_plan,
    collect_rows,
)

QUERIES = plans.catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

# Spark session and data directory fixture names for each scenario.
SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("shuffling_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a mapping from each selected case to a future of its columns and rows.

    The queries run concurrently because they are small and would otherwise leave most cores idle.
    """

    def run_query(name, spark, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_executed_plan(result_df))
        return result_df.columns, collect_rows(result_df)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in selected_items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["setting"], case["name"]): pool.submit(
            run_query,
            case["name"],
            *map(request.getfixturevalue, SCENARIO_FIXTURES[case["setting"]]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("setting", SCENARIO_FIXTURES)
def test_query_matches_reference_sql(request, results, setting, name):
    columns, rows = results.pop((setting, name)).result()
    with connect_duckdb(
        request.getfixturevalue(SCENARIO_FIXTURES[setting][1])
    ) as connection:
        expected = connection.sql(SQL_STATEMENTS[name])
        assert columns == expected.columns
        assert_rows_equal(rows, expected.fetchall())


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
@pytest.mark.parametrize("setting", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, setting, name
):
    _, rows = results.pop((setting, name)).result()
    assert rows == []
