"""Daily sales forecasts per market, modelled as level x weekday factor x seasonal factor.

Daily sales in a single market are noisy, so estimates are partially pooled. The level is fitted
per market, weekday factors are shrunk towards the shop-wide ones, and seasonality is estimated
shop-wide from earlier years. Outliers are winsorized first so one bulk order cannot skew the fit.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofyear,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    struct,
)

from tillstar.functions.calendar import DateRange, date_sequence, week_day
from tillstar.functions.money import MONEY_TYPE, coalesce_zero, ratio, total
from tillstar.model.lines import filter_purchases
from tillstar.session import materialize

OUTLIER_QUANTILE = 0.95

_LEVEL_HALF_LIFE_DAYS = 90
# Weight of the shop-wide weekday prior, as an equivalent number of a market's selling days.
_WEEK_PRIOR_DAYS = 300
_WEEKS_PER_YEAR = 52
# Seasonal smoothing weights, keyed by week offset.
_SEASON_KERNEL = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}


def daily_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate GBP ``sales`` by market and day, omitting days without purchases."""
    by_market_day = filter_purchases(lines_df, "market").groupBy("market", "day")
    return materialize(by_market_day.agg(total("amount").alias("sales")), "daily-sales")


def forecast_sales(
    sales_df: DataFrame, horizon: DateRange, outlier_quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Return a ``forecast`` per known market and day of ``horizon``, fitted on all earlier days.

    Each market's daily sales are capped at its ``outlier_quantile``; 1 disables capping.
    """
    history_df = _winsorized_history(sales_df, horizon.first, outlier_quantile)
    seasonality_df = materialize(_seasonal_factors(history_df), "season")
    age_days = datediff(lit(horizon.first), "day")
    weight = F.pow(lit(0.5), age_days / _LEVEL_HALF_LIFE_DAYS)
    levels_df = (
        history_df.join(seasonality_df, "week")
        .groupBy("market")
        .agg(
            ratio(F.sum(weight * col("sales")), F.sum(weight * col("season"))).alias(
                "level"
            )
        )
    )
    horizon_df = _with_calendar_features(
        levels_df.withColumn("day", explode(horizon.as_array()))
    )
    prediction = (
        coalesce_zero("level") * coalesce("rhythm", lit(1)) * coalesce("season", lit(1))
    )
    return (
        horizon_df.join(_weekday_factors(history_df), ["market", "week_day"], "left")
        .join(seasonality_df, "week", "left")
        .select("market", "day", F.round(prediction, 2).alias("forecast"))
    )


def backtest(
    sales_df: DataFrame, horizon: DateRange, outlier_quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Join the forecast to ``actual`` sales and a naive ``baseline`` that repeats the last week."""
    last_week = DateRange(horizon.first - timedelta(7), horizon.first - timedelta(1))
    baseline_df = _with_calendar_features(sales_df.filter(last_week.holds(col("day"))))
    baseline_df = baseline_df.selectExpr("market", "week_day", "sales AS baseline")
    return (
        _with_calendar_features(forecast_sales(sales_df, horizon, outlier_quantile))
        .join(baseline_df, ["market", "week_day"], "left")
        .join(sales_df.withColumnRenamed("sales", "actual"), ["market", "day"], "left")
        .select(
            "market",
            "day",
            "forecast",
            *(
                coalesce_zero(name).cast(MONEY_TYPE).alias(name)
                for name in ("baseline", "actual")
            ),
        )
    )


def _winsorized_history(
    sales_df: DataFrame, cutoff: date, outlier_quantile: float
) -> DataFrame:
    """Return winsorized daily sales per market before ``cutoff``, filling missing days with 0.

    The date spine covers only months in which the shop had sales, so a mistyped year adds one
    month rather than centuries. Each window partition holds one market's daily rows.
    """
    past_df = sales_df.filter(col("day") < cutoff).withColumn(
        "sales", col("sales").cast("double")
    )
    cap = percentile("sales", outlier_quantile).over(Window.partitionBy("market"))
    shop_calendar = expr(
        "struct(min(day) AS opened, collect_set(trunc(day, 'month')) AS months)"
    )
    markets_df = (
        past_df.select("market")
        .distinct()
        .withColumn("shop", past_df.select(shop_calendar).scalar())
    )
    last_day = least(F.last_day("month"), lit(cutoff - timedelta(1)))
    days = explode(date_sequence(greatest("month", "shop.opened"), last_day)).alias(
        "day"
    )
    spine_df = markets_df.withColumn("month", explode("shop.months")).select(
        "market", days
    )
    joined_df = spine_df.join(
        past_df.withColumn("sales", least("sales", cap)), ["market", "day"], "left"
    )
    return materialize(
        _with_calendar_features(joined_df.fillna(0.0, ["sales"])), "history"
    )


def _seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Return smoothed mean sales per week of the year, relative to the overall daily mean."""
    kernel = (
        struct(lit(shift).alias("shift"), lit(weight).alias("weight"))
        for shift, weight in _SEASON_KERNEL.items()
    )
    weekly_df = history_df.groupBy("week").agg(
        F.sum("sales").alias("sales"), count("*").alias("days")
    )
    smoothed_mean = ratio(expr("sum(weight * sales)"), expr("sum(weight * days)"))
    return (
        weekly_df.select("*", inline(array(*kernel)))
        .groupBy(pmod(col("week") + col("shift"), lit(_WEEKS_PER_YEAR)).alias("week"))
        .agg(smoothed_mean.alias("season"))
        .withColumn(
            "season", ratio(col("season"), history_df.select(avg("sales")).scalar())
        )
    )


def _weekday_factors(history_df: DataFrame) -> DataFrame:
    """Return each market's weekday sales relative to its mean, shrunk towards shop-wide factors."""
    weekday_df = history_df.groupBy("market", "week_day").agg(
        avg("sales").alias("mean"), count_if(col("sales") > 0).alias("selling_days")
    )
    shop_df = weekday_df.groupBy("week_day").agg(F.sum("mean").alias("shop_mean"))
    market_window = Window.partitionBy("market")

    def normalize(col_name: str) -> Column:
        return ratio(col(col_name), avg(col_name).over(market_window))

    selling_days = F.sum("selling_days").over(market_window)
    market_weight = selling_days / (selling_days + _WEEK_PRIOR_DAYS)
    factor = market_weight * normalize("mean") + (1 - market_weight) * normalize(
        "shop_mean"
    )
    return weekday_df.join(shop_df, "week_day").select(
        "market", "week_day", factor.alias("rhythm")
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    week = least(floor((dayofyear("day") - 1) / 7), lit(_WEEKS_PER_YEAR - 1))
    return df.withColumns({"week": week, "week_day": week_day(col("day"))})
