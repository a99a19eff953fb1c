"""Bulk loads from sources that are already durable tables, skipping landing, staging and the log.

Invalid rows are quarantined and all other rows are stored.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstar.functions.calendar import collect_distinct_dates, utc_now
from tillstar.plans.feed import Feed
from tillstar.session import run_concurrently, materialize
from tillstar.sources.extracts import Extracts
from tillstar.sources.responses import parse_responses, explode_rate_entries
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.dimensions import (
    is_country_list_current,
    merge_dates,
    replace_countries,
    replace_rates,
)
from tillstar.warehouse.facts import append_facts, reset_deliveries, replace_facts
from tillstar.warehouse.store import Warehouse


def run_full_load(
    warehouse: Warehouse,
    feed: Feed,
    dates: Collection[date] | None = None,
    extracted_at: datetime | None = None,
) -> LineBatch:
    """Load the entire feed, overwriting ``dates`` (by default, the file dates of its lines)."""
    extracted_at = extracted_at or utc_now()
    warehouse.create()
    batch, _ = run_concurrently(
        warehouse.spark,
        lambda: LineBatch.of(feed.lines),
        lambda: load_lookups(warehouse, feed, extracted_at),
    )
    dates = batch.dates if dates is None else dates
    reset_deliveries(warehouse, dates)
    replace_lines(warehouse, batch, dates, extracted_at)
    return batch


def build_scratch_warehouse(extracts: Extracts) -> Warehouse:
    """Build a scratch warehouse containing all valid rows from the extracts."""
    warehouse = Warehouse.scratch(extracts.spark)
    run_full_load(warehouse, Feed.of(extracts))
    return warehouse


def load_lookups(
    warehouse: Warehouse, feed: Feed, extracted_at: datetime | None = None
) -> None:
    """Load the feed's countries and rates, which supply the foreign keys for facts."""
    extracted_at = extracted_at or utc_now()
    jobs = []
    if feed.countries is not None:
        jobs.append(lambda: load_countries(warehouse, feed.countries, extracted_at))
    if feed.responses is not None:
        jobs.append(lambda: load_responses(warehouse, feed.responses, extracted_at))
    run_concurrently(warehouse.spark, *jobs)


def load_countries(
    warehouse: Warehouse, countries: DataFrame, extracted_at: datetime
) -> None:
    """Replace the country dimension if the country list has changed."""
    if not is_country_list_current(warehouse, countries):
        replace_countries(warehouse, countries, extracted_at)


def load_responses(
    warehouse: Warehouse, responses: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Overwrite the rates for each date with a usable response, and return the responses used."""
    parsed = materialize(parse_responses(responses), "responses")
    current = parsed.filter("status = 'current'")
    dates = collect_distinct_dates(current, "request_date")
    run_concurrently(
        warehouse.spark,
        lambda: replace_rates(
            warehouse, explode_rate_entries(current), dates, extracted_at
        ),
        lambda: warehouse.lake.set_aside(parsed.filter("status = 'unusable'")),
    )
    return current


def replace_lines(
    warehouse: Warehouse,
    batch: LineBatch,
    dates: Collection[date],
    extracted_at: datetime,
) -> None:
    """Overwrite ``dates`` with ``batch``.

    ``dim_date`` is updated first, so a fact is never visible before the timestamp it references.
    """
    run_concurrently(
        warehouse.spark,
        lambda: merge_dates(warehouse, batch, extracted_at),
        lambda: replace_quarantine(warehouse, batch, dates),
    )
    replace_facts(warehouse, batch, dates, extracted_at)


def replace_quarantine(
    warehouse: Warehouse, batch: LineBatch, dates: Collection[date]
) -> None:
    if batch.bad_counts or warehouse.quarantined_lines.has_files(dates):
        warehouse.quarantined_lines.replace(batch.bad_lines(), only=dates)


def append_lines(
    warehouse: Warehouse,
    lines: DataFrame | None,
    batch_name: str,
    extracted_at: datetime | None = None,
    is_previous_attempt: Column | None = None,
) -> None:
    """Append raw lines under a single load timestamp. ``lines`` is None if the source is missing.

    Lines are not deduplicated, so a line sent twice is stored twice. Appends are idempotent per
    ``batch_name``: a retry with the same name stores the batch once. ``is_previous_attempt``
    optionally identifies an earlier attempt's rows by a condition other than the batch name.
    """
    extracted_at = extracted_at or utc_now()
    warehouse.create()
    if lines is None:
        return
    batch = LineBatch.of(lines)
    is_previous_attempt = (
        col("batch") == batch_name
        if is_previous_attempt is None
        else is_previous_attempt
    )

    def quarantine_bad_lines() -> None:
        if dates := batch.bad_counts:
            warehouse.quarantined_lines.append_batch(
                batch.bad_lines(), batch_name, dates, is_previous_attempt
            )

    run_concurrently(
        warehouse.spark,
        lambda: merge_dates(warehouse, batch, extracted_at),
        quarantine_bad_lines,
    )
    append_facts(warehouse, batch, batch_name, is_previous_attempt, extracted_at)
