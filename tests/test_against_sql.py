"""Test that every job with a DuckDB reference query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from graphlake.cli import get_query_registry
from graphlake.sql import has_statement, get_statement
from tests.comparing import assert_tables_equal, run_sql

QUERIES = {
    name: query for name, query in get_query_registry().items() if has_statement(name)
}
# Spark overhead dominates the runtime on such small inputs, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir) -> dict[str, str]:
    return {"ordinary": str(data_root / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case, run in its own non-UTC Spark session."""

    def run_query(name: str, data: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        return QUERIES[name](session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(name, data, results, folders):
    assert_tables_equal(
        results[name, data].result(), run_sql(folders[data], get_statement(name))
    )
