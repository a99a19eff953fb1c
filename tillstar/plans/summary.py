"""A daily revenue summary table that is refreshed incrementally instead of being rebuilt."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillstar.functions.calendar import (
    collect_distinct_dates,
    is_in_dates,
    trunc_to_month,
)
from tillstar.functions.money import total
from tillstar.tables import Table, TableSpec
from tillstar.warehouse.store import Warehouse, with_extracted_at

REVENUE_SUMMARY = TableSpec(
    "revenue_summary",
    "day date, local_currency string, fact_rows bigint, base_total decimal(38,2), "
    "local_total decimal(38,2), extracted_at timestamp_ntz, month date",
    partition_by=("month",),
    sort_by=("day",),
)


def build_summary(summary: Table, facts: DataFrame, extracted_at: datetime) -> None:
    summary.replace(with_extracted_at(_daily_revenue(facts), extracted_at))


def refresh_summary(
    summary: Table,
    warehouse: Warehouse,
    file_dates: Collection[date],
    extracted_at: datetime,
) -> None:
    """Recompute the invoice days covered by the old and new files for ``file_dates``.

    Late-arriving lines are included. Only files with lines invoiced on an affected day are read.
    Groups with no remaining facts are deleted.
    """
    billed_days = warehouse.billed_days.snapshot(is_in_dates("file_date", file_dates))
    is_affected = col("day").isin(billed_days.select("day"))
    facts = warehouse.facts(warehouse.files_billing(is_affected)).filter(is_affected)
    months = collect_distinct_dates(billed_days, trunc_to_month(col("day")))
    summary.replace_where(
        with_extracted_at(_daily_revenue(facts), extracted_at), is_affected, only=months
    )


def _daily_revenue(facts: DataFrame) -> DataFrame:
    return facts.groupBy("month", "day", "local_currency").agg(
        count("*").alias("fact_rows"),
        total("amount").alias("base_total"),
        total("local_amount").alias("local_total"),
    )
