"""Check that every built-in query with a SQL equivalent returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_table, run_sql

AREAS = (
    "lines",
    "grid",
    "distances",
    "outliers",
    "clustering",
    "learning",
    "items",
    "streams",
)

# These queries derive the outlier distance from the points, so empty input raises an error.
QUERIES_REQUIRING_POINTS = ("auto_radius_outliers", "cluster_lines_for_outliers")


def discover_sql_queries():
    for area in AREAS:
        query_module = import_module(f"pointsieve.plans.{area}")
        for name, sql in vars(import_module(f"pointsieve.plans.{area}_sql")).items():
            if name.isupper() and callable(
                query := getattr(query_module, name.lower(), None)
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def setups(spark, tight_spark, small_tables, odd_tables, empty_tables):
    return {
        "stored": (spark, small_tables),
        "odd_and_tight": (tight_spark, odd_tables),
        "empty": (spark, str(empty_tables)),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected queries in a thread pool, since small queries spend most time waiting."""

    def run_query(query, setup):
        return query(*setups[setup]).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["query"], test.callspec.params["setup"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["stored", "odd_and_tight", "empty"])
@pytest.mark.parametrize("query, sql", list(discover_sql_queries()))
def test_query_matches_reference_sql(query, sql, setup, setups, results):
    if setup == "empty" and query.__name__ in QUERIES_REQUIRING_POINTS:
        with pytest.raises(ValueError, match="no points"):
            results[query, setup].result()
    else:
        assert_same_table(
            results[query, setup].result(), run_sql(setups[setup][1], sql)
        )
