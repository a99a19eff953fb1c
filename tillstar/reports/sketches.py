"""Approximate reports that use small, mergeable sketches to avoid shuffling every id."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from tillstar.functions.money import total, sum_integers
from tillstar.model.lines import filter_purchases
from tillstar.session import materialize
from tillstar.tables import TableSpec

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    "day date, market string, line_count bigint, customers binary, invoices binary",
    sort_by=("day",),
)

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many products limits each count's error to 0.03% of the total line count.
_TRACKED_PRODUCTS = 10_000


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of buyers and invoices per day and market."""
    return (
        filter_purchases(lines)
        .groupBy("day", "market")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
            hll_sketch_agg("invoice_id", _HLL_BITS).alias("invoices"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly, yearly and all-time buyer and invoice counts per market."""
    period_starts = {grain: trunc("day", grain) for grain in ("month", "year")}
    period_starts["all"] = lit(None).cast("date")
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "market")
        .agg(
            sum_integers("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
            hll_sketch_estimate(hll_union_agg("invoices")).alias("invoices"),
        )
    )


def invoice_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 local invoice value per currency and month."""
    group_keys = ["local_currency", "month"]
    facts_by_invoice = filter_purchases(facts, "invoice_id", "rates").groupBy(
        *group_keys, "invoice_id"
    )
    invoice_values = facts_by_invoice.agg(total("local_amount").alias("value")).drop(
        "invoice_id"
    )
    invoice_values = materialize(invoice_values, "values")
    double_value = col("value").cast("double")
    percentiles = percentile_approx(
        double_value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        invoice_values.groupBy(*group_keys).agg(percentiles.alias("marks")), "marks"
    )
    # The sketch stores doubles, so map each estimate back to a matching exact decimal value.
    decimal_quantiles = (
        F.min(when(double_value == col("marks")[index], col("value"))).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        invoice_values.join(estimates, group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("invoices"), *decimal_quantiles)
    )


def frequent_products(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find products whose estimated share of a year's purchase lines is at least ``min_share``.

    The default is further from both 0.4% and 0.5% than the sketch's error bound. Sketches are built
    per month and then merged, so no single task merges the sketches of all a year's input splits.
    """
    monthly_sketch = expr(f"approx_top_k_accumulate(stock_code, {_TRACKED_PRODUCTS})")
    combine_sql = f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS})"
    top_products = expr(f"approx_top_k_estimate({combine_sql}, {ceil(2 / min_share)})")
    return (
        filter_purchases(lines, "stock_code")
        .groupBy("month")
        .agg(count("*").alias("lines"), monthly_sketch.alias("sketch"))
        .groupBy(year("month").cast("smallint").alias("year"))
        .agg(sum_integers("lines").alias("year_lines"), top_products.alias("leaders"))
        .select(
            "year",
            inline("leaders").alias("stock_code", "estimated_lines"),
            "year_lines",
        )
        .filter(col("estimated_lines") >= min_share * col("year_lines"))
    )
