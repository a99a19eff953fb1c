"""The date dimension: one row per distinct invoice timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, month, weekofyear, year

from tillstar.functions.calendar import epoch_seconds, week_day


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build calendar columns for each distinct timestamp in ``lines``, keyed by epoch seconds.

    ``week`` is the ISO week while ``year`` is the calendar year, so 2011-01-02 is in week 52.
    """
    timestamp = col("invoice_date")
    day = timestamp.cast("date")
    date_parts = {
        "hour": hour(timestamp),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "week_day": week_day(day),
    }
    return (
        lines.select("invoice_date")
        .distinct()
        .select(
            epoch_seconds(timestamp).alias("id"),
            timestamp.alias("date_time"),
            day.alias("date"),
            *(part.cast("smallint").alias(name) for name, part in date_parts.items()),
        )
    )
