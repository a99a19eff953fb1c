"""A batch of staged lines, with statistics collected in one pass for the downstream load steps."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tillstar.functions.calendar import DateRange, is_in_dates
from tillstar.model.lines import LINE_RULES
from tillstar.session import materialize, small_tasks


@dataclass(frozen=True)
class LineBatch:
    """Raw lines with a ``file_date``, the valid lines' invoice timestamps, and per-file statistics.

    File validation, the date dimension load and fact write sizing all use ``times`` and the
    per-file statistics. Only the facts need a second pass; the quarantine step reads only the dates
    that have invalid lines.
    """

    staged: DataFrame
    times: DataFrame
    line_counts: dict[date, int]
    bad_counts: dict[date, int]
    billed_days: dict[date, DateRange]
    busiest_second: int

    @classmethod
    def of(cls, staged: DataFrame) -> LineBatch:
        valid_timestamp = when(col("is_good"), col("invoice_date")).alias(
            "invoice_date"
        )
        with small_tasks(staged.sparkSession):
            counts = materialize(
                LINE_RULES.typed(staged).groupBy("file_date", valid_timestamp).count(),
                "tally",
            )
        is_invalid = col("invoice_date").isNull()
        stats_df = counts.groupBy("file_date").agg(
            F.sum("count").alias("lines"),
            F.sum(when(is_invalid, col("count"))).alias("bad"),
            F.max("count").alias("busiest"),
            F.min("invoice_date").cast("date").alias("first"),
            F.max("invoice_date").cast("date").alias("last"),
        )
        file_stats = stats_df.collect()
        return cls(
            staged,
            counts.filter(~is_invalid),
            {row.file_date: row.lines for row in file_stats},
            {row.file_date: row.bad for row in file_stats if row.bad},
            {
                row.file_date: DateRange(row.first, row.last)
                for row in file_stats
                if row.first
            },
            max((row.busiest for row in file_stats), default=0),
        )

    @property
    def dates(self) -> list[date]:
        """The file dates in this batch, sorted."""
        return sorted(self.line_counts)

    @property
    def days(self) -> DateRange:
        """A date range covering the invoice dates of all valid lines."""
        bounds = [
            day for span in self.billed_days.values() for day in (span.first, span.last)
        ]
        return DateRange(min(bounds, default=date.max), max(bounds, default=date.max))

    def on(self, dates: Collection[date]) -> LineBatch:
        """Return the batch filtered to the given file dates."""
        selected_dates = set(dates)
        date_filter = is_in_dates("file_date", dates)
        if selected_dates.issuperset(self.line_counts):
            return self
        filtered_stats = (
            {day: value for day, value in by_date.items() if day in selected_dates}
            for by_date in (self.line_counts, self.bad_counts, self.billed_days)
        )
        filtered_dfs = self.staged.filter(date_filter), self.times.filter(date_filter)
        return LineBatch(*filtered_dfs, *filtered_stats, self.busiest_second)

    def good_lines(self) -> DataFrame:
        """Return typed valid lines with ``file_date`` and, if read from a file, ``object_key``."""
        key_expr = (
            "object_key"
            if "object_key" in self.staged.columns
            else "string(NULL) AS object_key"
        )
        return LINE_RULES.good(self.staged).selectExpr(
            *LINE_RULES.names, "file_date", key_expr
        )

    def bad_lines(self) -> DataFrame:
        return build_quarantine_rows(
            self.staged.filter(is_in_dates("file_date", self.bad_counts))
        )


def build_quarantine_rows(staged: DataFrame) -> DataFrame:
    """Return invalid lines with their ``bad_columns``, which is null for malformed records."""
    invalid = LINE_RULES.bad(staged)
    if "malformed_record" not in invalid.columns:
        return invalid
    return invalid.withColumn(
        "bad_columns", when(isnull("malformed_record"), col("bad_columns"))
    )
