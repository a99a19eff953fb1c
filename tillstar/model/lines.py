"""Invoice lines: validation rules for the transaction files, and derived columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, upper

from tillstar.functions.calendar import epoch_seconds, midnight, trunc_to_month
from tillstar.functions.money import PRICE_TYPE, line_amount
from tillstar.functions.text import parse_decimal, parse_integer, read_time
from tillstar.model.rules import Field, RowRules, text_field

LINE_RULES = RowRules(
    text_field("invoice_id", 50),
    text_field("stock_code", 50),
    text_field("description", 255),
    Field("quantity", lambda text: parse_integer(text, "int")),
    Field("invoice_date", read_time, required=True),
    Field("price", lambda text: parse_decimal(text, PRICE_TYPE)),
    Field(
        "customer_id", lambda text: parse_decimal(text, "decimal(18,0)").cast("bigint")
    ),
    text_field("country", 255),
)


def good_lines(staged: DataFrame) -> DataFrame:
    """Return the valid lines with typed values and derived columns."""
    return with_derived_columns(LINE_RULES.good(staged))


def validate_lines(staged: DataFrame) -> DataFrame:
    """Like :func:`good_lines`, but keep invalid lines and add an ``is_good`` flag."""
    return with_derived_columns(LINE_RULES.typed(staged))


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add ``day``, ``month``, ``date_id``, the GBP ``amount`` and the upper-cased ``market``."""
    invoice_date = col("invoice_date")
    return lines.withColumns(
        {
            "day": invoice_date.cast("date"),
            "month": trunc_to_month(invoice_date),
            "date_id": epoch_seconds(invoice_date),
            "amount": line_amount(col("price"), col("quantity")),
            "market": upper("country"),
        }
    )


def is_purchase() -> Column:
    return (col("price") > 0) & (col("quantity") > 0)


def is_return() -> Column:
    return (col("price") > 0) & (col("quantity") < 0)


def filter_purchases(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Return the purchase lines that have no nulls in ``required_cols``."""
    purchases = lines.filter(is_purchase())
    for name in required_cols:
        purchases = purchases.filter(col(name).isNotNull())
    return purchases


def billed_between(
    start: date, end: date, timestamp_col: str = "invoice_date"
) -> Column:
    """Return a ``[start, end)`` predicate that can be pushed down to skip Parquet files."""
    return (col(timestamp_col) >= midnight(lit(start))) & (
        col(timestamp_col) < midnight(lit(end))
    )


def prefilter_by_billing_time(staged: DataFrame, start: date, end: date) -> DataFrame:
    """Drop staged lines that cannot fall in ``[start, end)``, without parsing them.

    Valid timestamp strings sort chronologically unless they are padded. Unlike a filter on the
    parsed value, this one is pushed down to the Parquet scan and skips whole row groups.
    """
    raw_timestamp = col("invoice_date")
    in_range = (raw_timestamp >= start.isoformat()) & (raw_timestamp < end.isoformat())
    return staged.filter(in_range | raw_timestamp.startswith(" "))


def get_latest_deliveries(resent_lines: DataFrame) -> DataFrame:
    """Return the re-sent lines from the latest delivery for each ``file_date``."""
    latest = resent_lines.groupBy("file_date").agg(
        F.max("delivery_id").alias("delivery_id")
    )
    # There is only one row per date, so this is small enough to broadcast.
    return resent_lines.join(
        broadcast(latest), ["file_date", "delivery_id"], "left_semi"
    )
