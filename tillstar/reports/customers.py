"""Customer value, statement and cohort reports. Guests have no customer id and are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    months_between,
    when,
)

from tillstar.functions.money import MONEY_TYPE, coalesce_zero, ratio, total
from tillstar.model.lines import is_purchase, filter_purchases
from tillstar.operators.frequency import most_frequent
from tillstar.operators.ordered import aggregate_preceding, rank_descending
from tillstar.session import materialize
from tillstar.tables import TableSpec

CUSTOMERS = TableSpec(
    "customers",
    "customer_id bigint, first_day date, last_day date, recency_days int, invoices bigint, "
    "gross decimal(38,2), net decimal(38,2), main_market string, net_rank bigint",
    sort_by=("customer_id",),
)


def aggregate_activity(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer, market and invoice; ``count`` covers purchase lines only."""
    is_sale = is_purchase()
    invoice = when(is_sale, col("invoice_id")).alias("invoice")
    activity = lines.groupBy("customer_id", "market", invoice).agg(
        count_if(is_sale).alias("count"),
        F.min(when(is_sale, col("day"))).alias("first_day"),
        F.max(when(is_sale, col("day"))).alias("last_day"),
        F.sum(when(is_sale, col("amount"))).alias("gross"),
        F.sum("amount").alias("net"),
    )
    return materialize(activity, "activity")


def compute_rfm(activity: DataFrame) -> DataFrame:
    """Compute RFM per buyer from :func:`aggregate_activity`, as of the latest purchase overall."""
    as_of_date = activity.select(F.max("last_day")).scalar()
    customers = activity.groupBy("customer_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        count_distinct("invoice").alias("invoices"),
        total("gross").alias("gross"),
        total("net").alias("net"),
    )
    buyers = customers.dropna(subset=["customer_id", "last_day"])
    return buyers.withColumn("recency_days", datediff(as_of_date, "last_day"))


def build_customer_value(lines: DataFrame) -> DataFrame:
    """Return each buyer's recency, frequency, spend, main market and rank by net spend."""
    activity = aggregate_activity(lines)
    by_market = activity.filter("count > 0").groupBy("customer_id", "market")
    markets = most_frequent(
        by_market.agg(F.sum("count").alias("count")), "customer_id", "market"
    )
    buyers = compute_rfm(activity).join(
        markets.withColumnRenamed("market", "main_market"), "customer_id", "left"
    )
    return rank_descending(materialize(buyers, "buyers"), "net", "net_rank")


def build_statements(lines: DataFrame) -> DataFrame:
    """Number each customer's invoices by time, with a running total and days between invoices."""
    invoices = (
        lines.dropna(subset=["customer_id", "invoice_id"])
        .groupBy("customer_id", "invoice_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            total("amount").alias("base_total"),
        )
    )
    day = col("invoice_date").cast("date")
    aggregates = {
        "invoices_before": (F.sum, lit(1)),
        "spent_before": (F.sum, col("base_total")),
        "previous_day": (F.max, day),
    }
    entries = aggregate_preceding(
        invoices, ["customer_id"], ["invoice_date", "invoice_id"], aggregates
    )
    return entries.select(
        "customer_id",
        "invoice_id",
        "invoice_date",
        (coalesce_zero("invoices_before") + 1).alias("position"),
        "base_total",
        (coalesce_zero("spent_before") + col("base_total"))
        .cast(MONEY_TYPE)
        .alias("running_total"),
        datediff(day, "previous_day").alias("days_since_previous"),
    )


def build_cohorts(lines: DataFrame) -> DataFrame:
    """Compute retention and revenue by first purchase month. Windows hold one row per month."""
    by_customer_month = filter_purchases(lines, "customer_id").groupBy(
        "customer_id", "month"
    )
    monthly_spend = by_customer_month.agg(F.sum("amount").alias("amount")).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    metrics = monthly_spend.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_customers"), total("amount").alias("base_total")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "base_total",
        ratio(col("active_customers"), cohort_size).alias("retention"),
    )
