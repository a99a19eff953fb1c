"""Entry points that fit models to a warehouse or raw extracts. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.calendar import DateRange
from tillstar.learning import anomalies, elasticity, forecast, repeat, segments
from tillstar.shop import open_shop

HOLDOUT_PERIOD = DateRange(date(2011, 10, 1), date(2011, 10, 28))


def forecast_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    horizon: DateRange = HOLDOUT_PERIOD,
    freak_quantile: float = forecast.OUTLIER_QUANTILE,
) -> DataFrame:
    """Forecast daily GBP sales per market from earlier days and compare them with actuals."""
    sales_df = forecast.daily_sales(open_shop(spark, data_dir).lines())
    return forecast.backtest(sales_df, horizon, freak_quantile)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line quantities and unit prices."""
    return elasticity.estimate_elasticities(open_shop(spark, data_dir).lines())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(open_shop(spark, data_dir).lines())


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2011, 9, 10)
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the 90 days from ``cutoff``."""
    return repeat.score_repeat_purchases(open_shop(spark, data_dir).lines(), cutoff)


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for every invoice against its product and customer baselines."""
    return anomalies.score_invoices(open_shop(spark, data_dir).lines())
