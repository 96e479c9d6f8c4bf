"""Check that every named query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickworth.queries.catalog import QUERIES
from clickworth.queries.sql import has_sql
from tests.comparing import assert_tables_equal, run_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, because a single query on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_query(name, tables):
        return QUERIES[name](spark, export_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["exports", "odd_exports", "empty_exports"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    assert_tables_equal(
        results[name, tables].result(),
        run_reference_sql(name, request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["empty_exports"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_models_handle_empty_exports(results, name, tables):
    assert results[name, tables].result().num_rows == (
        5 if name == "learn_intent_weights" else 0
    )
