"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from reelgauge.registry import discover_queries
from reelgauge.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

SETTINGS_BY_DATA = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    },
    "empty_dir": {},
}


def get_reference_sql(query):
    module = importlib.import_module(query.__module__.removesuffix("queries") + "sql")
    return getattr(module, query.__name__.upper(), None)


def check(spark, query, data_dir):
    actual = query(spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(query))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual, expected)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", get_physical_plan(actual)
    )


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def checks(request, spark):
    """Yield a future per selected query on one dataset, run concurrently to use all cores."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    queries = [case["query"] for case in cases if case["checks"] == request.param]
    with session_settings(spark, SETTINGS_BY_DATA[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {query: pool.submit(check, spark, query, data_dir) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if get_reference_sql(query)],
)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
