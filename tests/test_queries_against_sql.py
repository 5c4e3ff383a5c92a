"""Check that every query with a reference SQL statement matches the DuckDB result."""

import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from tests.samples import listed
from viewledger.queries import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
ORDERED_QUERIES = {
    "daily_leaderboard",
    "daily_series",
    "domain_counts",
    "preview_stats",
    "sync_calendar",
    "tag_performance",
}


@pytest.fixture(scope="module")
def database(any_dir):
    connection = duckdb.connect()
    for path in Path(any_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    """Run the selected queries concurrently and yield their futures, keyed by query name.

    Running one small query at a time would leave most cores idle.
    """

    def run_query(name):
        result = QUERIES[name](spark, any_dir)
        return result.columns, listed(result)

    selected = (item for item in request.session.items if item.module is request.module)
    names = sorted({item.callspec.params["name"] for item in selected})
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


def comparable(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return f"{value:.10g}" if isinstance(value, float) else value


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(results, database, name):
    (columns, rows), expected = results[name].result(), database.sql(STATEMENTS[name])
    container = list if name in ORDERED_QUERIES else Counter
    actual_rows, expected_rows = (
        container(tuple(map(comparable, row)) for row in result_set)
        for result_set in (rows, expected.fetchall())
    )
    assert columns == list(expected.columns)
    assert expected_rows
    assert actual_rows == expected_rows
