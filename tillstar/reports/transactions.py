"""Line-level and invoice-level reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from tillstar.functions.calendar import DateRange, distinct_months
from tillstar.functions.money import (
    BASE_CURRENCY,
    MONEY_TYPE,
    convert,
    total,
    sum_integers,
)
from tillstar.model.facts import filter_rated_facts
from tillstar.model.lines import billed_between, filter_purchases
from tillstar.operators.ordered import join_as_of
from tillstar.plans.compaction import read_compacted_facts
from tillstar.session import materialize
from tillstar.warehouse.store import Warehouse


def transaction_report(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Build the multi-currency report from ``start`` (inclusive) to ``end`` (exclusive)."""
    return report_lines(facts.filter(billed_between(start, end)))


def warehouse_report(
    warehouse: Warehouse, start: date, end: date, compacted: bool = False
) -> DataFrame:
    """Build the multi-currency report from stored facts that have a ``dim_date`` row and a rate.

    The date filter is also applied to ``dim_date``, so both scans skip rows outside the range. Only
    daily files with lines billed in the range are read, including late and early arrivals. The
    ``compacted`` copy has far fewer files, but is rejected if it is stale for the range.
    """
    if compacted:
        facts = read_compacted_facts(
            warehouse, distinct_months(DateRange(start, end).dates()[:-1])
        )
    else:
        facts = warehouse.facts(
            warehouse.files_billing(billed_between(start, end, "day"))
        )
    dim_date = warehouse.dim_date.read().filter(billed_between(start, end, "date_time"))
    matched_facts = facts.join(
        dim_date.selectExpr("id AS date_id"), "date_id", "left_semi"
    )
    return transaction_report(matched_facts, start, end)


def report_lines(facts: DataFrame) -> DataFrame:
    """Return GBP and local unit prices and totals for facts that have an exchange rate.

    The local total is rounded once; it is not the rounded unit price times the quantity. Stored
    facts keep their id; others get a monotonically increasing id, which needs no shuffle.
    """
    transaction_id = (
        col("id") if "id" in facts.columns else monotonically_increasing_id()
    )
    return filter_rated_facts(facts).select(
        transaction_id.alias("transaction_id"),
        col("day").alias("invoice_date"),
        "stock_code",
        "description",
        lit(BASE_CURRENCY).alias("base_currency"),
        "local_currency",
        col("rates").alias("local_exchange_rate"),
        col("quantity").alias("unit_quantity"),
        col("price").alias("base_unit_price"),
        F.round(col("price") * col("rates"), 2)
        .cast(MONEY_TYPE)
        .alias("local_unit_price"),
        col("amount").cast(MONEY_TYPE).alias("total_base_price"),
        col("local_amount").alias("total_local_price"),
    )


def invoices(facts: DataFrame) -> DataFrame:
    """Aggregate per invoice and local currency, grouping facts without a rate under null."""
    return (
        facts.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id", "local_currency")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.min("customer_id").alias("customer_id"),
            count("*").alias("fact_rows"),
            count_distinct("stock_code").alias("products"),
            sum_integers("quantity").alias("units"),
            total("amount").alias("base_total"),
            total("local_amount").alias("local_total"),
            count_if(col("local_amount").isNull()).alias("unpriced_rows"),
        )
    )


def match_returns_to_purchases(
    returns: DataFrame, lines: DataFrame, rates: DataFrame
) -> DataFrame:
    """Match each return to the customer's latest purchase of the product with an as-of join.

    ``fx_difference`` is the refund converted at the return date's rate minus the same refund
    converted at the purchase date's rate.
    """
    join_keys = ["customer_id", "stock_code"]
    return_columns = [
        "invoice_id",
        *join_keys,
        "invoice_date",
        "quantity",
        "alpha_code",
    ]
    refund = col("local_amount").alias("local_refund")
    returns = materialize(returns.select(*return_columns, "amount", refund), "returns")
    purchases = filter_purchases(lines).select(*join_keys, "invoice_date", "invoice_id")
    purchase_rates = rates.selectExpr(
        "exchange AS alpha_code", "file_date AS purchase_day", "rates"
    )
    return (
        join_as_of(returns, purchases, join_keys, "invoice_date", "purchase")
        .withColumn("purchase_day", col("purchase.invoice_date").cast("date"))
        .join(purchase_rates, ["alpha_code", "purchase_day"], "left")
        .select(
            *return_columns,
            col("purchase.invoice_id").alias("purchase_invoice_id"),
            col("purchase.invoice_date").alias("purchase_date"),
            "local_refund",
            convert(col("amount"), col("rates")).alias("local_at_purchase"),
        )
        .withColumn(
            "fx_difference", expr("local_refund - local_at_purchase").cast(MONEY_TYPE)
        )
    )
