"""Revenue reports by period, currency and country.

Every report aggregates before applying window functions, so window sizes are bounded by the number
of dates, currencies and countries. Local amounts are never summed across currencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    lead,
    lit,
    make_dt_interval,
    month,
    posexplode,
    rank,
    struct,
    trunc,
    when,
    year,
)

from tillstar.functions.calendar import (
    date_sequence,
    midnight,
    trunc_to_month,
    week_day,
)
from tillstar.functions.money import (
    PRECISE_MONEY_TYPE,
    MONEY_TYPE,
    MAX_DECIMAL_PLACES,
    convert_and_round,
    sum_converted,
    coalesce_zero,
    ratio,
    total,
    sum_integers,
)
from tillstar.model.facts import filter_rated_facts
from tillstar.model.lines import is_purchase, is_return, filter_purchases
from tillstar.model.rates import filter_positive_rates
from tillstar.session import materialize


def by_period(facts: DataFrame) -> DataFrame:
    """Compute hourly totals and roll them up to day, week, month and year grains."""
    hourly_totals = facts.groupBy(
        "day", F.hour("invoice_date").alias("hour"), "local_currency"
    ).agg(
        count("*").alias("fact_rows"),
        F.sum("quantity").alias("units"),
        *_money_totals(),
    )
    period_starts = {
        grain: midnight(trunc("day", grain)) for grain in ("year", "month", "week")
    }
    period_starts["day"] = midnight(col("day"))
    period_starts["hour"] = period_starts["day"] + make_dt_interval(hours=col("hour"))
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        hourly_totals.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "local_currency")
        .agg(
            *(sum_integers(name).alias(name) for name in ("fact_rows", "units")),
            *(total(name).alias(name) for name in ("base_total", "local_total")),
        )
    )


def by_currency(facts: DataFrame) -> DataFrame:
    """Roll up facts that have a rate by currency, year and month, including a grand total."""
    rollup_keys = ["local_currency", "year", "month"]
    date_parts = {
        "year": year("day").cast("smallint"),
        "month": month("day").cast("smallint"),
    }
    invoice_totals = (
        filter_rated_facts(facts)
        .withColumns(date_parts)
        .groupBy(*rollup_keys, "invoice_id")
        .agg(count("*").alias("fact_rows"), *_money_totals())
    )
    # An empty rollup has no grand total, so add an all-null row, which does not affect the totals.
    placeholder_row = facts.sparkSession.range(1, numPartitions=1).select()
    level = (
        when(grouping("local_currency") == 1, "all")
        .when(grouping("year") == 1, "currency")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    has_currency = col("local_currency").isNotNull()
    return (
        invoice_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            sum_integers("fact_rows").alias("fact_rows"),
            count_distinct("invoice_id").alias("invoices"),
            *(total(name).alias(name) for name in ("base_total", "local_total")),
        )
        .filter(has_currency | (col("level") == "all"))
        .withColumn("local_total", when(has_currency, col("local_total")))
        .select(
            "level", *rollup_keys, "fact_rows", "invoices", "base_total", "local_total"
        )
    )


def by_weekday_and_hour(lines: DataFrame) -> DataFrame:
    """Aggregate purchases per market, weekday and hour, with their share of the market's sales."""
    hour = F.hour("invoice_date").cast("smallint").alias("hour")
    # Pre-aggregate by invoice, because two distinct counts make Spark triple its input.
    weekday_hour_totals = (
        filter_purchases(lines)
        .groupBy("market", "day", hour, "invoice_id")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("market", week_day(col("day")).alias("week_day"), "hour")
        .agg(
            count_distinct("invoice_id").alias("invoices"),
            count_distinct("day").alias("trading_days"),
            total("amount").alias("base_total"),
        )
    )
    sales = col("base_total")
    return weekday_hour_totals.withColumns(
        {
            "daily_mean": ratio(sales, col("trading_days")),
            "share": ratio(sales, F.sum(sales).over(Window.partitionBy("market"))),
        }
    )


def net_by_market(lines: DataFrame) -> DataFrame:
    """Rank markets by monthly net revenue, with gross sales and returns. Each line counts once."""
    amount = col("amount")
    monthly_totals = lines.groupBy("month", "market").agg(
        total(when(is_purchase(), amount)).alias("gross"),
        total(when(is_return(), amount)).alias("returned"),
        total(when(~is_purchase() & ~is_return(), amount)).alias("other"),
        total(amount).alias("net"),
        count_distinct(when(is_purchase(), col("customer_id"))).alias("buyers"),
    )
    rank_window = Window.partitionBy("month").orderBy(desc("net"))
    return monthly_totals.withColumn("net_rank", rank().over(rank_window))


def in_minor_units(facts: DataFrame) -> DataFrame:
    """Compare daily local totals rounded to each currency's minor unit and to two decimals."""
    minor_unit = col("minor_unit")
    decimal_places = (
        when(minor_unit.between(0, MAX_DECIMAL_PLACES), minor_unit)
        .otherwise(2)
        .cast("smallint")
    )
    rounded_amount = convert_and_round(col("amount"), col("rates"), col("places"))
    two_place_total = col("two_place_total").cast(PRECISE_MONEY_TYPE)
    return (
        _filter_priced_facts(facts)
        .withColumn("places", decimal_places)
        .groupBy("day", "local_currency", "places")
        .agg(
            count("*").alias("fact_rows"),
            F.sum(rounded_amount).alias("minor_unit_total"),
            total("local_amount").alias("two_place_total"),
        )
        .withColumn(
            "difference",
            (col("minor_unit_total") - two_place_total).cast(PRECISE_MONEY_TYPE),
        )
    )


def in_every_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert total monthly revenue into each quoted currency using daily rates.

    Rounding happens only at the end, so daily totals are converted instead of individual lines.
    """
    amount_sum = F.sum("amount").alias("amount")
    lines_by_day = lines.filter(col("amount").isNotNull()).groupBy("month", "day")
    daily_totals = materialize(
        lines_by_day.agg(count("*").alias("lines"), amount_sum), "days"
    )
    quotes = filter_positive_rates(rates).toDF("reporting_currency", "day", "rates")
    converted_totals = (
        daily_totals.join(quotes, "day")
        .groupBy("month", "reporting_currency")
        .agg(
            F.sum("lines").alias("converted_lines"),
            F.sum("amount").alias("converted_base"),
            sum_converted(col("amount"), col("rates")).alias("converted_total"),
        )
    )
    monthly_totals = daily_totals.groupBy("month").agg(
        F.sum("lines").alias("lines"), amount_sum
    )
    all_months = monthly_totals.select(
        collect_list(struct("month", "lines", "amount"))
    ).scalar()
    currencies = (
        quotes.select("reporting_currency").distinct().withColumn("months", all_months)
    )
    return (
        currencies.select("reporting_currency", inline("months"))
        .join(converted_totals, ["month", "reporting_currency"], "left")
        .select(
            "month",
            "reporting_currency",
            coalesce_zero("converted_lines").alias("converted_lines"),
            coalesce_zero("converted_total").cast(MONEY_TYPE).alias("converted_total"),
            (col("lines") - coalesce_zero("converted_lines")).alias(
                "unconverted_lines"
            ),
            (col("amount") - coalesce_zero("converted_base"))
            .cast(MONEY_TYPE)
            .alias("unconverted_base"),
        )
    )


def growth_at_constant_rates(facts: DataFrame) -> DataFrame:
    """Split each currency's monthly year-on-year growth into sales and exchange rate effects."""
    monthly_totals = (
        _filter_priced_facts(facts)
        .groupBy("local_currency", "month")
        .agg(*_money_totals())
    )
    currency_window = Window.partitionBy("local_currency").orderBy(
        year("month") * 12 + month("month")
    )
    prior_year_window = currency_window.rangeBetween(-12, -12)
    year_on_year = monthly_totals.withColumns(
        {
            "prior_base": F.max("base_total").over(prior_year_window),
            "prior_local": F.max("local_total").over(prior_year_window),
        }
    )
    base, local, prior_base, prior_local = map(col, year_on_year.columns[2:])
    is_comparable = (base > 0) & (local > 0) & (prior_base > 0) & (prior_local > 0)
    sales_factor = when(is_comparable, ratio(base, prior_base))
    local_factor = when(is_comparable, ratio(local, prior_local))
    return year_on_year.withColumns(
        {
            "sales_factor": sales_factor,
            "local_factor": local_factor,
            "rate_factor": ratio(local_factor, sales_factor),
        }
    )


def growth_bridge(lines: DataFrame) -> DataFrame:
    """Split the year-on-year change in monthly GBP sales into four components that sum exactly.

    For a product sold in both months, ``volume_effect`` is its change in units at the prior-year
    mean price, truncated to whole pence, and ``price_effect`` is the remainder. Products sold in
    only one of the months count as new or lost.

    Output runs from a year after the first sale to the last sale, including months whose sales fell
    to zero. ``is_partial`` flags comparisons where either month extends beyond the sales history.
    """
    sales = filter_purchases(lines).groupBy("stock_code", "month")
    sales = sales.agg(
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("amount"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    sales = materialize(sales, "product-months")
    date_bounds = sales.selectExpr(
        "struct(min(first) AS first, max(last) AS last)"
    ).scalar()
    is_prior_year = col("months_on") > 0
    year_on_year = (
        sales.withColumn("months_on", explode(lit([0, 12])))
        .groupBy("stock_code", add_months("month", "months_on").alias("month"))
        .agg(
            F.max(when(~is_prior_year, col("units"))).alias("units"),
            F.max(when(~is_prior_year, col("amount"))).alias("amount"),
            F.max(when(is_prior_year, col("units"))).alias("prior_units"),
            F.max(when(is_prior_year, col("amount"))).alias("prior"),
        )
    )
    amount = col("amount")
    prior_amount = col("prior")
    numerator = (prior_amount * 100).cast("decimal(38,0)") * (
        col("units") - col("prior_units")
    )
    volume_effect = (
        (numerator - numerator % col("prior_units")) / col("prior_units") / 100
    ).cast(MONEY_TYPE)
    return (
        year_on_year.groupBy("month")
        .agg(
            total(prior_amount).alias("prior_total"),
            total(volume_effect).alias("volume_effect"),
            total(amount - prior_amount - volume_effect).alias("price_effect"),
            total(when(prior_amount.isNull(), amount)).alias("new_products"),
            total(when(amount.isNull(), -prior_amount)).alias("lost_products"),
            total(amount).alias("base_total"),
        )
        .withColumns({"span": date_bounds, "earlier": add_months("month", -12)})
        .filter("last_day(earlier) >= span.first AND month <= span.last")
        .withColumn(
            "is_partial", expr("earlier < span.first OR last_day(month) > span.last")
        )
        .drop("span", "earlier")
    )


def rolling_totals(facts: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per currency, with 7-day, 28-day and year-to-date totals."""
    daily_totals = (
        filter_rated_facts(facts).groupBy("local_currency", "day").agg(*_money_totals())
    )
    currency_window = Window.partitionBy("local_currency").orderBy("day")
    fill_end_date = coalesce(date_sub(lead("day").over(currency_window), 1), "day")
    with_fill_dates = daily_totals.withColumn(
        "stretch", date_sequence(col("day"), fill_end_date)
    ).drop("day")
    gap_filled = with_fill_dates.select(
        "*", posexplode("stretch").alias("idle_days", "day")
    ).select(
        "local_currency",
        "day",
        *(
            when(col("idle_days") == 0, col(name))
            .otherwise(0)
            .cast(MONEY_TYPE)
            .alias(name)
            for name in ("base_total", "local_total")
        ),
    )
    windows = {
        "7d": currency_window.rowsBetween(-6, 0),
        "28d": currency_window.rowsBetween(-27, 0),
        "ytd": Window.partitionBy("local_currency", year("day")).orderBy("day"),
    }
    return gap_filled.withColumns(
        {
            f"{prefix}_{suffix}": F.sum(f"{prefix}_total").over(window)
            for suffix, window in windows.items()
            for prefix in ("base", "local")
        }
    )


def restatements(lines: DataFrame) -> DataFrame:
    """Compute each month's revenue as of the end of every month in which lines arrived for it.

    Early-arriving lines count at their own month's close. ``since_close`` is the amount added after
    that close, which a report run at the time would have missed.
    """
    as_of_month = greatest("month", trunc_to_month(col("file_date"))).alias("known_in")
    additions = lines.groupBy("month", as_of_month).agg(
        count("*").alias("added_lines"), total("amount").alias("added_total")
    )
    cumulative_window = Window.partitionBy("month").orderBy("known_in")
    late_amount = when(col("known_in") > col("month"), col("added_total"))
    return additions.withColumns(
        {
            "restated_total": F.sum("added_total").over(cumulative_window),
            "since_close": coalesce_zero(
                F.sum(late_amount).over(cumulative_window)
            ).cast(MONEY_TYPE),
        }
    )


def _filter_priced_facts(facts: DataFrame) -> DataFrame:
    """Filter to facts that have a local amount, without computing it."""
    return facts.filter(col("amount").isNotNull() & col("rates").isNotNull())


def _money_totals() -> tuple[Column, Column]:
    return total("amount").alias("base_total"), total("local_amount").alias(
        "local_total"
    )
