"""Load outcomes per run date, derived from the stored tables rather than from the input."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillstar.functions.calendar import DateRange, is_in_dates, create_daily_counts_df
from tillstar.functions.money import MONEY_TYPE, coalesce_zero, total, sum_integers
from tillstar.quality.has_rows import failed_tables
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.store import Warehouse


@dataclass(frozen=True)
class SourceAvailability:
    """The sources a run found for its dates and the transaction files it accepted."""

    dates: Collection[date]
    file_dates: Collection[date]
    accepted_dates: Collection[date]
    rate_dates: Collection[date]
    has_countries: bool


def build_date_outcomes(
    warehouse: Warehouse, availability: SourceAvailability, batch: LineBatch
) -> DataFrame:
    """Return one row per run date with its ``status``, load metrics and ``failed_checks``."""
    staged_counts = create_daily_counts_df(
        warehouse.spark,
        "run_date",
        availability.dates,
        staged_lines=batch.line_counts,
        bad_lines=batch.bad_counts,
    )
    rates_by_date = warehouse.rates().groupBy(col("file_date").alias("run_date"))
    metrics = (
        staged_counts.join(
            rates_by_date.agg(count("*").alias("rate_rows")), "run_date", "left"
        )
        .join(
            _summarise_stored_facts(warehouse, availability.accepted_dates, batch.days),
            "run_date",
            "left",
        )
        .fillna(0, ["rate_rows", "fact_rows", "rated_rows", "invoice_times"])
        .withColumns(
            {
                "base_total": coalesce_zero("base_total").cast(MONEY_TYPE),
                "country_rows": warehouse.countries().select(count("*")).scalar(),
                "has_countries": lit(availability.has_countries),
                "has_rates": is_in_dates("run_date", availability.rate_dates),
                "has_file": is_in_dates("run_date", availability.file_dates),
            }
        )
    )
    is_complete = col("fact_rows") >= col("staged_lines") - col("bad_lines")
    status = (
        when(~col("has_file"), "skipped")
        .when(
            is_in_dates("run_date", availability.accepted_dates) & is_complete, "loaded"
        )
        .otherwise("failed")
    )
    return metrics.withColumns({"status": status, "failed_checks": failed_tables()})


def _summarise_stored_facts(
    warehouse: Warehouse, file_dates: Collection[date], invoice_date_range: DateRange
) -> DataFrame:
    """Summarise facts per file date, pre-aggregating to avoid skew in the ``dim_date`` join."""
    totals_by_timestamp = (
        warehouse.fact_transaction.read(file_dates)
        .groupBy("file_date", "date_id")
        .agg(
            count("*").alias("facts"),
            count("fx_rate_id").alias("rated"),
            F.sum(col("price") * col("quantity")).alias("amount"),
        )
    )
    date_ids = (
        warehouse.dim_date.read()
        .filter(invoice_date_range.holds(col("date")))
        .select("id")
    )
    return (
        totals_by_timestamp.join(date_ids, col("date_id") == col("id"), "left")
        .groupBy(col("file_date").alias("run_date"))
        .agg(
            sum_integers("facts").alias("fact_rows"),
            sum_integers("rated").alias("rated_rows"),
            count("id").alias("invoice_times"),
            total("amount").alias("base_total"),
        )
    )
