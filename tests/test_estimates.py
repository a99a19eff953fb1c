"""Tests that approximate aggregates stay within their stated error bounds of exact DuckDB results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql
from tillstar.plain_sql import with_ctes
from tillstar.reports import queries


@pytest.fixture(params=["awkward", "large"])
def extracts(request, awkward_extracts, samples) -> str:
    return awkward_extracts if request.param == "awkward" else str(samples / "sf0.1")


def query_exact_results(
    folder: str, num_key_columns: int, statement: str
) -> dict[tuple, tuple]:
    _, records = run_sql(folder, with_ctes(statement))
    return {row[:num_key_columns]: row[num_key_columns:] for row in records}


def test_approx_distinct_counts_are_within_error_bounds(spark, extracts):
    statement = """
        SELECT grain, CASE grain WHEN 'month' THEN month
                                 WHEN 'year' THEN date_trunc('year', day)::DATE END,
               market, count(*), count(DISTINCT customer_id), count(DISTINCT invoice_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM purchases)
        GROUP BY ALL
    """
    expected = query_exact_results(extracts, 3, statement)
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_active_customers(spark, extracts).collect()
    }
    assert {key: row[0] for key, row in actual.items()} == {
        k: row[0] for k, row in expected.items()
    }
    for column in (1, 2):
        errors = [
            (abs(actual[k][column] - row[column]), row[column])
            for k, row in expected.items()
        ]
        assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
        assert (
            sum(error > max(2, 0.05 * exact) for error, exact in errors)
            <= len(errors) / 100
        )
        assert not any(error for error, exact in errors if exact == 0)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, extracts):
    statement = """
        SELECT local_currency, month, list(value ORDER BY value)
        FROM (SELECT local_currency, month, invoice_id, sum(local_amount) AS value
              FROM facts
              WHERE price > 0 AND quantity > 0 AND invoice_id NOTNULL AND local_amount NOTNULL
              GROUP BY ALL)
        GROUP BY ALL
    """
    expected = query_exact_results(extracts, 2, statement)
    actual = queries.approx_invoice_quantiles(spark, extracts).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        (sorted_values,) = expected[row[:2]]
        tolerance = 1 + 0.005 * len(sorted_values)
        assert row.invoices == len(sorted_values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_approx_frequent_products_include_all_frequent_and_no_rare_items(
    spark, extracts
):
    statement = """
        SELECT year, stock_code, lines, sum(lines) OVER (PARTITION BY year)
        FROM (SELECT year(day) AS year, stock_code, count(*) AS lines
              FROM purchases WHERE stock_code NOTNULL GROUP BY ALL)
    """
    expected = query_exact_results(extracts, 2, statement)
    actual = queries.approx_frequent_products(spark, extracts).collect()
    frequent_keys = {
        key
        for key, (lines, year_lines) in expected.items()
        if lines >= 0.005 * year_lines
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in actual}
    for row in actual:
        lines, year_lines = expected[row[:2]]
        assert row.year_lines == year_lines
        assert lines >= 0.004 * year_lines
        assert abs(row.estimated_lines - lines) <= 0.001 * year_lines
