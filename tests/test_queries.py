"""Tests comparing each named query with its reference SQL on sample, edge-case and empty data."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from delaylake.errors import NoCsvFilesError
from delaylake.queries import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
CASES = [
    *((name, folder) for folder in ("small_dir", "odd_dir") for name in SQL_STATEMENTS),
    *((name, "empty_dir") for name in QUERIES),
]


@pytest.fixture(scope="module")
def runs(request, spark, empty_dir):
    """Map each selected case to a future. Cases run concurrently, as none saturates the cores."""
    # The first stream starts the Py4J callback server. Run it up front so threads don't race to do so.
    QUERIES["live_stream_ingest"](spark, empty_dir)
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)

    def submit(name, folder):
        return pool.submit(
            QUERIES[name], spark.newSession(), request.getfixturevalue(folder)
        )

    yield {case: submit(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(request, runs, name, folder):
    if (name, folder) == ("source_file_inventory", "empty_dir"):
        with pytest.raises(NoCsvFilesError):
            runs[name, folder].result()
    elif name in SQL_STATEMENTS:
        data_dir = request.getfixturevalue(folder)
        assert_matches_sql(runs[name, folder].result(), SQL_STATEMENTS[name], data_dir)
    else:
        assert runs[name, folder].result().collect() == []
