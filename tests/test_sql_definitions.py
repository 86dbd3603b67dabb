"""Tests that every query with a SQL definition matches that definition on edge-case data."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens import plans
from cohortlens.plans import sql_definitions
from tests.comparison import assert_matches_sql_definition


def discover_queries():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and sql_definitions.has(name):
                yield pytest.param(query, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons in a thread pool, since small queries leave most cores idle."""

    def compare(query):
        assert_matches_sql_definition(query(spark, odd_dir), query.__name__, odd_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(discover_queries()))
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()
