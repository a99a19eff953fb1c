"""Row count check for every run: a table must receive rows if its source was present."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    make_dt_interval,
    sort_array,
    struct,
    when,
)

from tillstar.functions.calendar import DateRange, midnight
from tillstar.quality import DataQualityError
from tillstar.session import materialize, small_tasks
from tillstar.sources.extracts import Extracts
from tillstar.sources.listing import list_daily_files, has_country_file
from tillstar.sources.responses import get_current_responses
from tillstar.warehouse.store import Warehouse

DEADLINE = time(7)

_RUN_DATE = "file_date AS run_date"

# Maps each table to its per-date metric columns: (source presence flag, row count).
_CHECK_COLUMNS_BY_TABLE = {
    "dim_country": ("has_countries", "country_rows"),
    "dim_date": ("has_file", "invoice_times"),
    "dim_fx_rate": ("has_rates", "rate_rows"),
    "fact_transaction": ("has_file", "fact_rows"),
}


def evaluate_row_checks(metrics: DataFrame) -> DataFrame:
    """Return a status (passed, failed or skipped) per ``run_date`` and table from the metrics."""
    return metrics.select("run_date", inline(_verdicts()))


def failed_tables() -> Column:
    """Return an array column of failed table names, evaluated against the per-date metrics."""
    return F.filter(_verdicts(), lambda check: check["status"] == "failed")[
        "table_name"
    ]


def require_passed(checks: DataFrame) -> None:
    """Raise ``DataQualityError`` listing every failed table and date if any check failed."""
    failed = checks.filter("status = 'failed'").groupBy("table_name")
    dates = array_join(sort_array(collect_list("run_date")).cast("array<string>"), ", ")
    errors = sorted(failed.agg(dates).collect())
    if errors:
        raise DataQualityError(
            "; ".join(f"{name} got no rows on {days}" for name, days in errors)
        )


def listed_sources(extracts: Extracts, dates: DateRange) -> DataFrame:
    """Flag source presence per ``run_date``: ``has_countries``, ``has_file`` and ``has_rates``."""
    objects = extracts.source_objects()
    responses = get_current_responses(extracts.responses())
    return (
        dates.frame(extracts.spark, "run_date")
        .withColumn("has_countries", lit(has_country_file(objects)))
        .join(
            list_daily_files(objects).selectExpr(_RUN_DATE, "true AS has_file"),
            "run_date",
            "left",
        )
        .join(
            responses.selectExpr("request_date run_date", "true has_rates"),
            "run_date",
            "left",
        )
        .fillna(False)
    )


def logged_sources(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Flag the sources that any run found for each ``run_date``, using only the load log."""
    flags = (
        bool_or(name).alias(name) for name in ("has_countries", "has_file", "has_rates")
    )
    logged = warehouse.load_log.read().groupBy("run_date").agg(*flags)
    return (
        dates.frame(warehouse.spark, "run_date")
        .join(logged, "run_date", "left")
        .fillna(False)
    )


def compute_expected_metrics(extracts: Extracts, dates: DateRange) -> DataFrame:
    """Compute the metrics that a load which quarantines bad rows would give, without running it."""
    counts = (
        extracts.unpriced_facts()
        .groupBy("file_date", col("date_id").alias("id"))
        .count()
    )
    return _compute_metrics(listed_sources(extracts, dates), extracts, counts)


def check_stored_rows(
    warehouse: Warehouse,
    dates: DateRange,
    sources: DataFrame | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check the tables' current row counts, regardless of what was logged. Nothing is loaded.

    ``sources`` gives source presence per date and defaults to the load log. ``enforce`` raises an
    error listing every failed table and date.
    """
    facts = warehouse.fact_transaction.read(dates.dates())
    fact_counts = facts.groupBy("file_date", "date_id").count()
    date_ids = warehouse.dim_date.read().select("id").distinct()
    counts = fact_counts.join(date_ids, col("date_id") == col("id"), "left")
    sources = logged_sources(warehouse, dates) if sources is None else sources
    metrics = _compute_metrics(
        sources.filter(dates.holds(col("run_date"))), warehouse, counts
    )
    with small_tasks(warehouse.spark, facts.count()):
        checks = materialize(evaluate_row_checks(metrics), "checks")
    if enforce:
        require_passed(checks)
    return checks


def _compute_metrics(
    sources: DataFrame, dataset: Extracts | Warehouse, counts: DataFrame
) -> DataFrame:
    """Add row counts per run date. ``counts`` has a fact ``count`` per file date and date ``id``."""
    rates = dataset.rates().groupBy(expr(_RUN_DATE)).agg(count("*").alias("rate_rows"))
    facts = counts.groupBy(expr(_RUN_DATE)).agg(
        F.sum("count").alias("fact_rows"), count("id").alias("invoice_times")
    )
    metrics = sources.withColumn(
        "country_rows", lit(dataset.countries().count()).cast("bigint")
    )
    return (
        metrics.join(rates, "run_date", "left")
        .join(facts, "run_date", "left")
        .fillna(0)
    )


def check_file_arrivals(
    objects: DataFrame, staged: DataFrame, dates: DateRange, deadline: time = DEADLINE
) -> DataFrame:
    """Report file presence, arrival by the next-day deadline and line count per run date."""
    files = list_daily_files(objects).join(
        staged.groupBy("file_date").count(), "file_date", "left"
    )
    grace_period = make_dt_interval(
        *map(lit, (1, deadline.hour, deadline.minute, deadline.second))
    )
    run_dates = dates.frame(objects.sparkSession, "run_date")
    return run_dates.join(files, col("run_date") == col("file_date"), "left").select(
        "run_date",
        col("file_date").isNotNull().alias("present"),
        "landed_at",
        (col("landed_at") <= midnight(col("run_date")) + grace_period).alias("on_time"),
        coalesce("count", lit(0)).alias("line_count"),
    )


def _verdicts() -> Column:
    def build_check(table: str, is_present: Column, row_count: Column) -> Column:
        status = (
            when(~is_present, "skipped")
            .when(row_count > 0, "passed")
            .otherwise("failed")
        )
        return struct(
            lit(table).alias("table_name"),
            is_present.alias("source_present"),
            when(is_present, row_count).otherwise(0).cast("bigint").alias("row_count"),
            status.alias("status"),
        )

    return array(
        *(
            build_check(table, *map(col, names))
            for table, names in _CHECK_COLUMNS_BY_TABLE.items()
        )
    )
