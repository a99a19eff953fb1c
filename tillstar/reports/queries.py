"""Report entry points for a warehouse or raw extracts. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.calendar import DateRange
from tillstar.model.lines import prefilter_by_billing_time
from tillstar.plans.bulk import build_scratch_warehouse
from tillstar.reports import customers, products, rates, revenue, sketches, transactions
from tillstar.session import scratch_location
from tillstar.shop import open_shop
from tillstar.sources.extracts import HISTORY, Extracts
from tillstar.tables import Table, TableSpec
from tillstar.warehouse.store import Warehouse


def multi_currency_report(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2010, 1, 1),
    end: date = date(2010, 2, 1),
) -> DataFrame:
    """Return invoice lines billed in ``[start, end)``, in GBP and in the local currency."""
    shop = open_shop(spark, data_dir)
    if isinstance(shop, Warehouse):
        return transactions.warehouse_report(shop, start, end)
    candidate_lines = prefilter_by_billing_time(shop.transaction_lines(), start, end)
    return transactions.transaction_report(shop.facts_of(candidate_lines), start, end)


def warehouse_currency_report(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2010, 1, 1),
    end: date = date(2010, 2, 1),
) -> DataFrame:
    """Load extracts into a scratch warehouse and run the multi-currency report with its fact ids."""
    return transactions.warehouse_report(
        build_scratch_warehouse(Extracts(spark, data_dir)), start, end
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines by invoice, in GBP and in each local currency."""
    return transactions.invoices(open_shop(spark, data_dir).facts())


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase and compute the FX difference."""
    shop = open_shop(spark, data_dir)
    return transactions.match_returns_to_purchases(
        shop.returns(), shop.lines(), shop.rates()
    )


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per currency by year, month, week, day and hour."""
    return revenue.by_period(open_shop(spark, data_dir).facts())


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per currency and month, with yearly, per-currency and grand totals."""
    return revenue.by_currency(open_shop(spark, data_dir).facts())


def revenue_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GBP sales per market, day of the week and hour."""
    return revenue.by_weekday_and_hour(open_shop(spark, data_dir).lines())


def net_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross sales, returns and ranked net revenue per market."""
    return revenue.net_by_market(open_shop(spark, data_dir).lines())


def round_minor_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local totals rounded to each currency's minor unit and to two decimal places."""
    return revenue.in_minor_units(open_shop(spark, data_dir).facts())


def revenue_in_reporting_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert total monthly revenue into every quoted currency."""
    shop = open_shop(spark, data_dir)
    return revenue.in_every_currency(shop.lines(), shop.rates())


def constant_currency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year-on-year growth per currency into sales and exchange rate effects."""
    return revenue.growth_at_constant_rates(open_shop(spark, data_dir).facts())


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per currency with rolling and year-to-date totals."""
    return revenue.rolling_totals(open_shop(spark, data_dir).facts())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's GBP revenue at close and as restated by late-arriving lines."""
    return revenue.restatements(open_shop(spark, data_dir).lines())


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's year-on-year growth into volume, price, new and lost products."""
    return revenue.growth_bridge(open_shop(spark, data_dir).lines())


def report_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price facts that have no valid same-day rate at the last known rate."""
    shop = open_shop(spark, data_dir)
    return rates.price_at_last_known_rate(shop.unpriced_facts(), shop.rates())


def fx_rate_gaps(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Find date ranges in which a required currency has no rate, with the affected sales."""
    shop = open_shop(spark, data_dir)
    return rates.find_rate_gaps(shop.unpriced_facts(), shop.rates(), dates)


def fx_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that changed by more than 10%, with the affected sales."""
    shop = open_shop(spark, data_dir)
    return rates.find_rate_jumps(shop.unpriced_facts(), shop.rates())


def monthly_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening, closing, mean and sales-weighted rates per currency and month."""
    shop = open_shop(spark, data_dir)
    return rates.monthly_summary(shop.unpriced_facts(), shop.rates())


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue in each market and month."""
    return products.rank_best_sellers(open_shop(spark, data_dir).lines())


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a product table: most common title, median price, sales and returns."""
    return _write_and_read_back(
        products.build_catalogue(open_shop(spark, data_dir).lines()), products.PRODUCTS
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each product's typical unit price, with effective date ranges."""
    return products.build_price_history(open_shop(spark, data_dir).lines())


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared titles into families, with the revenue of each."""
    return products.build_product_families(open_shop(spark, data_dir).lines())


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five others most often bought on the same invoice."""
    return products.find_copurchased_products(open_shop(spark, data_dir).lines())


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with a minimum support of both 0.2% and ten invoices."""
    return products.find_frequent_combinations(open_shop(spark, data_dir).lines())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a customer table: recency, frequency, spend and rank."""
    return _write_and_read_back(
        customers.build_customer_value(open_shop(spark, data_dir).lines()),
        customers.CUSTOMERS,
    )


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's invoices with a running total of net spend."""
    return customers.build_statements(open_shop(spark, data_dir).lines())


def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and retention for customer cohorts by first purchase month."""
    return customers.build_cohorts(open_shop(spark, data_dir).lines())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct buyers and invoices from them alone."""
    daily_sketches = sketches.daily_sketches(open_shop(spark, data_dir).lines())
    return sketches.active_customers(
        _write_and_read_back(daily_sketches, sketches.DAILY_SKETCHES)
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per currency and month."""
    return sketches.invoice_quantiles(open_shop(spark, data_dir).facts())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for roughly 0.5% or more of each year's purchase lines."""
    return sketches.frequent_products(open_shop(spark, data_dir).lines())


def _write_and_read_back(rows: DataFrame, spec: TableSpec) -> DataFrame:
    spark = rows.sparkSession
    table = Table(spark, scratch_location(spark, spec.name), spec)
    table.replace(rows)
    return table.read()
