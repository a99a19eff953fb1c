"""Line-level checks: raw column profiles and duplicate, late-arriving or changed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    length,
    size,
    when,
)

from tillstar.functions.calendar import (
    collect_distinct_dates,
    is_in_dates,
    trunc_to_month,
)
from tillstar.functions.money import MONEY_TYPE, line_amount, total, sum_integers
from tillstar.functions.text import is_blank
from tillstar.model.lines import LINE_RULES, good_lines, get_latest_deliveries


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile blanks, padding, distinct values and maximum length per file month and text column.

    Pre-aggregating by value means each distinct string is checked once and distinct counts are exact.
    """
    with_month = staged.withColumn("file_month", trunc_to_month(col("file_date")))
    values = with_month.unpivot(
        "file_month", list(LINE_RULES.names), "column_name", "value"
    )
    value = col("value")
    has_value = ~is_blank(value)

    def count_lines(condition: Column) -> Column:
        return sum_integers(when(condition, col("count")))

    return (
        values.groupBy("file_month", "column_name", "value")
        .count()
        .groupBy("file_month", "column_name")
        .agg(
            sum_integers("count").alias("row_count"),
            count_lines(value.isNull()).alias("nulls"),
            count_lines(value == "").alias("empties"),
            count_lines(~has_value & (value != "")).alias("white_space"),
            count_lines(
                has_value & (value.startswith(" ") | value.endswith(" "))
            ).alias("padded"),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, length(value))).alias("max_length"),
        )
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines duplicated on all eight typed columns, with the excess revenue they add."""
    # collect_set is bounded by the number of calendar dates and avoids shuffling full rows twice.
    groups = lines.groupBy(*LINE_RULES.names).agg(
        count("*").alias("copies"), collect_set("file_date").alias("files")
    )
    extra_copies = (col("copies") - 1).cast("decimal(14,0)")
    excess_amount = line_amount(col("price"), col("quantity")) * extra_copies
    return groups.filter(col("copies") > 1).select(
        *LINE_RULES.names,
        "copies",
        size("files").cast("bigint").alias("file_dates"),
        array_min("files").alias("first_file_date"),
        excess_amount.cast(MONEY_TYPE).alias("excess_amount"),
    )


def find_misfiled_lines(lines: DataFrame) -> DataFrame:
    """Summarize lines whose file date differs from their invoice day, grouped by both dates."""
    subtotals = lines.groupBy("invoice_id", "file_date", "day").agg(
        count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    # Pre-aggregation limits each window partition to one row per date pair, even for large invoices.
    invoice_window = Window.partitionBy("invoice_id")
    spans_files = F.min("file_date").over(invoice_window) != F.max("file_date").over(
        invoice_window
    )
    return (
        subtotals.withColumn("is_split", col("invoice_id").isNotNull() & spans_files)
        .filter(col("file_date") != col("day"))
        .groupBy("file_date", "day", datediff("file_date", "day").alias("lag_days"))
        .agg(
            sum_integers("lines").alias("line_count"),
            count("invoice_id").alias("invoices"),
            count_if("is_split").alias("split_invoices"),
            total("amount").alias("base_total"),
        )
    )


def diff_resent_lines(staged: DataFrame, resent: DataFrame) -> DataFrame:
    """Return typed lines whose counts differ between staging and each date's latest delivery."""
    old = staged.filter(
        is_in_dates("file_date", collect_distinct_dates(resent, "file_date"))
    )
    combined = good_lines(
        get_latest_deliveries(resent).unionByName(old, allowMissingColumns=True)
    )
    is_new = col("delivery_id").isNotNull()
    return (
        combined.groupBy("file_date", *LINE_RULES.names)
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .filter(col("old_copies") != col("new_copies"))
    )
