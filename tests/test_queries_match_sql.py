"""Test each query against its reference SQL on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from orbitmart.queries import catalog, expected
from tests.support import assert_matches_sql

QUERIES = catalog.discover_queries()
FOLDERS = ["sample_folder", "awkward_folder", "empty_folder"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(QUERIES[name], spark, folder) for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", expected.names())
def test_query_matches_its_sql(name, folder, results, empty_folder):
    rows = assert_matches_sql(
        results[name].result(), folder, expected.get_expected_sql(name)
    )
    assert rows or folder == empty_folder


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(expected.names())))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
