"""Test that each query with a plain SQL equivalent returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql
from tillstar.cli import named_queries
from tillstar.plain_sql import to_plain_sql
from tillstar.plans.bulk import build_scratch_warehouse
from tillstar.quality import DataQualityError
from tillstar.quality.queries import check_has_rows
from tillstar.session import materialize
from tillstar.sources.extracts import Extracts

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if to_plain_sql(query)]

# Together, these reports cover every way of reading data from a warehouse.
STORED_REPORTS = [
    "multi_currency_report",
    "round_minor_unit",
    "match_returns",
    "fx_rate_gaps",
    "revenue_restatements",
]


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_extracts) -> str:
    return build_scratch_warehouse(Extracts(spark, awkward_extracts)).folder.path


@pytest.fixture(scope="module")
def results(
    request, spark, awkward_extracts, empty_extracts
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since single-threaded planning dominates small query runtimes."""
    input_dirs = {
        "test_on_awkward_rows": awkward_extracts,
        "test_on_empty_tables": empty_extracts,
    }

    def run_query(test: pytest.Function) -> DataFrame:
        result_df = QUERIES[test.callspec.params["name"]](
            spark, input_dirs[test.originalname]
        )
        return materialize(result_df, "result")

    selected_tests = [
        test for test in request.session.items if test.originalname in input_dirs
    ]
    pool = ThreadPoolExecutor(4)
    yield {test.name: pool.submit(run_query, test) for test in selected_tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results) -> DataFrame:
    return results[request.node.name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_rows(result, awkward_extracts, name):
    assert_matches_sql(result, awkward_extracts, to_plain_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(result, empty_extracts, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, empty_extracts, to_plain_sql(QUERIES[name]))
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_on_a_loaded_warehouse(spark, awkward_extracts, awkward_warehouse, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_warehouse), awkward_extracts, to_plain_sql(query)
    )


def test_enforced_check_raises_with_failed_tables_and_dates(spark, awkward_extracts):
    with pytest.raises(DataQualityError) as exc_info:
        check_has_rows(spark, awkward_extracts, enforce=True)
    exc_info.match("dim_fx_rate got no rows on 2009-12-01")
    exc_info.match("fact_transaction got no rows on [^;]*2010-01-09")
