"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import inspect
import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from deskmart import catalog, statements
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = sorted(filter(statements.has_statement, QUERIES))
# Output schemas that downstream consumers depend on.
RESULT_COLUMNS = json.loads(Path(__file__).with_name("result_columns.json").read_text())
SETUPS = {
    "sample": ("spark", "sample_tables"),
    "unruly": ("large_scale_spark", "unruly_tables"),
    "empty": ("spark", "empty_tables"),
    "retired": ("spark", "retired_tables"),
}
CASES = [
    (name, setup)
    for name in QUERIES_WITH_SQL
    for setup in ("sample", "unruly", "empty")
] + [
    (name, "retired")
    for name in QUERIES_WITH_SQL
    if {"source_name", "feeds"} & inspect.signature(QUERIES[name]).parameters.keys()
]


@pytest.fixture(scope="module")
def outcomes(request):
    """Map each selected case to a future holding its Spark and DuckDB results.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_spark_and_duckdb(name, session, location):
        result_df = QUERIES[name](session, location)
        return (
            result_df.dtypes,
            collect_rows(result_df),
            fetch_sql_rows(location, f"FROM {name}"),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(
            run_spark_and_duckdb,
            case["name"],
            *map(request.getfixturevalue, SETUPS[case["setup"]]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "setup"), CASES)
def test_query_matches_its_statement(outcomes, name, setup):
    dtypes, actual, expected = outcomes[name, setup].result()
    if name in RESULT_COLUMNS:
        assert ", ".join(map(" ".join, dtypes)) == RESULT_COLUMNS[name]
    assert_same_rows(actual, expected)
    assert actual or setup in ("empty", "retired")
