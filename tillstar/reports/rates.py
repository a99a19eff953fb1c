"""Reports on exchange rates and the sales that depend on them.

Windows are partitioned by currency, so their size is bounded by the number of dates. Facts are
aggregated per currency and day before being joined to rates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from tillstar.functions.calendar import DateRange, trunc_to_month
from tillstar.functions.money import (
    MONEY_TYPE,
    coalesce_zero,
    ratio,
    total,
    sum_integers,
)
from tillstar.model.facts import local_amount
from tillstar.model.lines import filter_purchases
from tillstar.model.rates import RATE_KEY, filter_positive_rates
from tillstar.session import materialize


def price_at_last_known_rate(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Price facts that have no valid same-day rate at their currency's last known rate.

    Only a rate directly before a gap can be a fallback, so the range join has few candidates.
    """
    currency_window = Window.partitionBy("exchange").orderBy("file_date")
    quotes = filter_positive_rates(rates).withColumn(
        "next_date", lead("file_date").over(currency_window)
    )
    quotes = materialize(quotes, "quotes")
    is_last_quote = col("next_date").isNull()
    fallback_quotes = quotes.filter(
        is_last_quote | (datediff("next_date", "file_date") > 1)
    )
    day = col("day")
    is_same_currency = col("alpha_code") == col("exchange")
    is_in_gap = (day > col("file_date")) & (is_last_quote | (day < col("next_date")))
    fact_columns = ["invoice_id", "stock_code", "day", "alpha_code"]
    return (
        facts.filter(col("alpha_code").isNotNull())
        .select(*fact_columns, "amount")
        .join(quotes, is_same_currency & (day == col("file_date")), "left_anti")
        .join(fallback_quotes, is_same_currency & is_in_gap, "left")
        .select(
            *fact_columns,
            col("amount").cast(MONEY_TYPE).alias("base_amount"),
            col("file_date").alias("rate_file_date"),
            "rates",
            datediff(day, "file_date").alias("age_days"),
            local_amount(),
        )
    )


def find_rate_gaps(facts: DataFrame, rates: DataFrame, dates: DateRange) -> DataFrame:
    """Find date ranges without a valid rate for a currency in use, with the affected sales."""
    daily_sales = materialize(_daily_sales(facts), "daily-sales")
    required_currencies = daily_sales.select("exchange").distinct()
    # Gaps and islands: date minus row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("exchange").orderBy("file_date")
    )
    return (
        required_currencies.withColumn("file_date", explode(dates.as_array()))
        .join(filter_positive_rates(rates), RATE_KEY, "left_anti")
        .join(daily_sales, RATE_KEY, "left")
        .withColumn("stretch", date_sub("file_date", row_number))
        .groupBy(col("exchange").alias("alpha_code"), "stretch")
        .agg(
            F.min("file_date").alias("gap_start"),
            F.max("file_date").alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
            sum_integers("fact_rows").alias("fact_rows"),
            total("base_total").alias("base_total"),
        )
        .drop("stretch")
    )


def find_rate_jumps(
    facts: DataFrame, rates: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find relative changes above ``tolerance`` between successive rates, with the affected sales."""
    currency_window = Window.partitionBy("exchange").orderBy("file_date")
    rate = col("rates")
    previous_rate = col("previous_rates")
    return (
        filter_positive_rates(rates)
        .withColumn("previous_file_date", lag("file_date").over(currency_window))
        .withColumn("previous_rates", lag(rate).over(currency_window))
        .filter(F.abs(rate - previous_rate) > previous_rate * lit(tolerance))
        .withColumn("ratio", ratio(rate, previous_rate))
        .join(_daily_sales(facts), RATE_KEY, "left")
        .withColumn("fact_rows", coalesce_zero("fact_rows"))
        .withColumn("base_total", coalesce_zero("base_total").cast(MONEY_TYPE))
    )


def monthly_summary(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute opening, closing, low, high, mean and sales-weighted rates per currency and month."""
    rate = col("rates").cast("double")
    weight = col("base_total").cast("double")
    monthly_rates = (
        filter_positive_rates(rates)
        .join(_daily_sales(filter_purchases(facts)), RATE_KEY, "left")
        .groupBy("exchange", trunc_to_month(col("file_date")).alias("month"))
        .agg(
            count("*").cast("int").alias("quoted_days"),
            min_by("rates", "file_date").alias("opening"),
            max_by("rates", "file_date").alias("closing"),
            F.min("rates").alias("low"),
            F.max("rates").alias("high"),
            ratio(F.sum("rates"), count("*")).alias("mean_rate"),
            ratio(F.sum(rate * weight), F.sum(weight)).alias("weighted_rate"),
        )
    )
    # Clamp the means: with constant rates, floating-point error could put them outside [low, high].
    low = col("low").cast("double")
    high = col("high").cast("double")
    return monthly_rates.withColumns(
        {
            name: when(col(name).isNotNull(), least(greatest(name, low), high))
            for name in ("mean_rate", "weighted_rate")
        }
    )


def _daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate facts per currency and day, aliasing the join keys to match ``RATE_KEY``."""
    return (
        facts.filter(col("alpha_code").isNotNull())
        .groupBy(col("alpha_code").alias("exchange"), col("day").alias("file_date"))
        .agg(count("*").alias("fact_rows"), total("amount").alias("base_total"))
    )
