"""Check that every query with reference SQL matches the result of that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgermill.catalog import named_queries, get_reference_sql
from tests.support import TINY_TASKS, assert_matches_sql, session_settings

QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}
SETTINGS = {"sf0.01": {}, "awkward": TINY_TASKS, "empty": {}}
UUID = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def compare(spark, name, data_dir, settings):
    session = spark.newSession()
    with session_settings(session, settings):
        result = QUERIES[name](session, data_dir)
        if ("id", "string") in result.dtypes:
            ids = result.select("id").toArrow()["id"].to_pylist()
            assert len(set(ids)) == len(ids) and all(map(UUID.fullmatch, ids))
            result = result.drop("id")
        assert_matches_sql(result, data_dir, get_reference_sql(QUERIES[name]))


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    # Run queries that create database tables serially to avoid catalog lock contention.
    parallel_pool = ThreadPoolExecutor(5)
    serial_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            dataset = item.callspec.params["dataset"]
            pool = serial_pool if name.startswith("database_") else parallel_pool
            futures[name, dataset] = pool.submit(
                compare, spark, name, datasets[dataset], SETTINGS[dataset]
            )
    yield futures
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", SETTINGS)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
