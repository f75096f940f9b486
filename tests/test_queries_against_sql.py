"""Check that each query expressible in SQL returns the same rows as its naive DuckDB reference."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marquee.cli import QUERIES
from tests.support import assert_same_rows, run_sql


def _get_sql_statement(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if _get_sql_statement(name)]
)


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    expected = run_sql(_get_sql_statement(name), data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    return len(expected)


@pytest.fixture(scope="module")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def compare(request, spark, outcomes):
    """Run all of a test's cases concurrently on first use, since tiny jobs leave most cores idle."""

    def get_result(data_dir: str) -> int:
        if request.node.nodeid not in outcomes:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case in cases:
                    name = case.callspec.params["name"]
                    outcomes[case.nodeid] = pool.submit(
                        _assert_query_matches_sql, spark, name, data_dir
                    )
        return outcomes[request.node.nodeid].result()

    return get_result


def test_matches_sql_on_sample_tables(compare, sample_dir, name):
    assert compare(sample_dir) > 0


def test_matches_sql_on_edge_case_tables(compare, awkward_dir, name):
    assert compare(awkward_dir) > 0


def test_matches_sql_on_empty_tables(compare, empty_dir, name):
    compare(empty_dir)
