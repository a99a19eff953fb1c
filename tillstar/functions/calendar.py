"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    unix_timestamp,
)

MAX_CALENDAR_DAYS = date.max.toordinal()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}."
            )

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, date_col: Column) -> Column:
        return date_col.between(_date_literal(self.first), _date_literal(self.last))

    def as_array(self) -> Column:
        return date_sequence(lit(self.first), lit(self.last))

    def frame(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return a DataFrame with one row per date."""
        return spark.range(1, numPartitions=1).select(
            explode(self.as_array()).alias(col_name)
        )


def create_daily_counts_df(
    spark: SparkSession,
    date_col: str,
    dates: Iterable[date],
    **daily_counts: Mapping[date, int],
) -> DataFrame:
    """Return one row per date and a bigint column per keyword, filling missing dates with 0."""
    dates = sorted(set(dates))
    columns = {date_col: pa.array(dates, pa.date32())}
    for col_name, counts in daily_counts.items():
        columns[col_name] = pa.array([counts.get(day, 0) for day in dates], pa.int64())
    return spark.createDataFrame(pa.table(columns))


def is_in_dates(expression: str, dates: Iterable[date]) -> Column:
    """Build an ``isin`` predicate as one SQL expression, avoiding a JVM call per date."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def collect_distinct_dates(df: DataFrame, date_col: str | Column) -> list[date]:
    """Collect sorted distinct non-null dates. The date span, not row count, bounds the result."""
    rows = df.select(date_col).distinct().collect()
    return sorted(value for (value,) in rows if value is not None)


def _date_literal(day: date) -> Column:
    return expr(f"DATE'{day.isoformat()}'")


def distinct_months(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=1) + timedelta(31)).replace(day=1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date``, inclusive."""
    return sequence(start_date, end_date, expr("INTERVAL 1 DAY"))


def midnight(date_col: Column) -> Column:
    return date_col.cast("timestamp_ntz")


def trunc_to_month(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def epoch_seconds(timestamp_col: Column) -> Column:
    """Convert a timestamp without a time zone to seconds since 1970-01-01 00:00."""
    return unix_timestamp(timestamp_col)


def week_day(date_col: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(date_col) - 1).cast("smallint")


def make_date_scoped_key(date_col: Column, seq_num: Column) -> Column:
    """Build a bigint surrogate key from a date and a sequence number unique within that date.

    Loads for different dates can generate keys without coordination. Each date supports
    2.5 trillion sequence numbers.
    """
    return seq_num.cast("bigint") * MAX_CALENDAR_DAYS + datediff(
        date_col, expr("DATE'0001-01-01'")
    )


def extract_key_sequence(key: int) -> int:
    """Extract the sequence number from a key built by :func:`make_date_scoped_key`."""
    return key // MAX_CALENDAR_DAYS
