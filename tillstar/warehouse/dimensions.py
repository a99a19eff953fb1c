"""Idempotent writers for the country, date and FX rate dimensions."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, year

from tillstar.functions.calendar import collect_distinct_dates, is_in_dates
from tillstar.model.countries import COUNTRY_RULES, build_country_dimension
from tillstar.model.dates import build_date_dimension
from tillstar.model.rates import (
    RATE_KEY,
    RATE_RULES,
    build_rate_dimension,
    resolve_rate_corrections,
)
from tillstar.session import run_concurrently, materialize, small_tasks
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.facts import rekey_facts, relink_rates
from tillstar.warehouse.store import Warehouse, with_extracted_at


def is_country_list_current(warehouse: Warehouse, staged: DataFrame) -> bool:
    """Return whether the staged country list matches the stored valid and quarantined rows."""
    if not warehouse.dim_country.has_files():
        return False

    def to_signed_rows(
        valid_df: DataFrame, invalid_df: DataFrame, sign: int
    ) -> DataFrame:
        json_dfs = (
            df.select(to_json(struct(*COUNTRY_RULES.names)))
            for df in (valid_df, invalid_df)
        )
        return DataFrame.union(*json_dfs).toDF("row").withColumn("sign", lit(sign))

    incoming = to_signed_rows(COUNTRY_RULES.good(staged), COUNTRY_RULES.bad(staged), 1)
    with warehouse.writing_facts():
        stored = to_signed_rows(
            warehouse.countries(), warehouse.quarantined_countries.read(), -1
        )
        count_diffs = (
            incoming.union(stored).groupBy("row").agg(F.sum("sign").alias("surplus"))
        )
        return count_diffs.filter("surplus != 0").isEmpty()


def replace_countries(
    warehouse: Warehouse, staged: DataFrame, extracted_at: datetime
) -> None:
    """Overwrite the country dimension with the valid staged rows and quarantine the rest.

    Ids are positions in the list, so existing facts must be rekeyed. Rekeying runs first so that
    an interrupted call leaves the old list in place and the next load detects the pending change.
    """
    countries = build_country_dimension(staged)
    with warehouse.writing_facts():
        rekey_facts(warehouse, countries)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dim_country.replace(
                with_extracted_at(countries, extracted_at)
            ),
            lambda: warehouse.quarantined_countries.replace(COUNTRY_RULES.bad(staged)),
        )


def merge_dates(warehouse: Warehouse, batch: LineBatch, extracted_at: datetime) -> None:
    """Insert the invoice timestamps that are missing from the date dimension.

    Late-arriving lines can repeat existing timestamps, and a duplicate would fan out report joins.
    Only the batch's days are compared; the table's sort order lets the scan skip the rest.
    """
    date_rows = with_extracted_at(build_date_dimension(batch.times), extracted_at)
    with small_tasks(date_rows.sparkSession, sum(batch.line_counts.values())):
        warehouse.dim_date.insert_missing(
            date_rows, ["id"], among=batch.days.holds(col("date"))
        )


def replace_rates(
    warehouse: Warehouse,
    staged: DataFrame,
    dates: Collection[date],
    extracted_at: datetime,
) -> None:
    """Overwrite the rates for ``dates`` with the valid staged rows and quarantine the rest.

    Corrections take precedence. Facts for those days are relinked to reflect added or removed rates.
    """
    rates = with_extracted_at(
        build_rate_dimension(staged).select("id", *RATE_RULES.names), extracted_at
    )
    is_stale = is_in_dates("date(file_date)", dates)
    years = {day.year for day in dates}
    with _lock_rates(warehouse):
        if warehouse.rate_corrections.has_files():
            corrections = warehouse.rate_corrections.read().filter(
                is_in_dates("file_date", dates)
            )
            rates = rates.join(corrections, RATE_KEY, "left_anti")
            rates = rates.unionByName(corrections.drop("delivery_id"))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dim_fx_rate.replace_where(
                _with_file_year(rates), is_stale, years
            ),
            lambda: quarantine_rates(warehouse, staged),
        )
    relink_rates(warehouse, dates)


def merge_rates(
    warehouse: Warehouse, resent_rates: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Upsert the highest-precedence re-sent rate for each key, preserving existing ids.

    Corrections from earlier calls are also considered, so call order does not matter.
    Returns the resolved rates with ``previous_rates`` and an ``action``: inserted, updated or kept.
    """
    corrections = warehouse.rate_corrections
    is_unchanged = col("rates").eqNullSafe(col("old.rates")) & (
        col("date") == col("old.date")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    with _lock_rates(warehouse):
        resolved = resolve_rate_corrections(
            with_extracted_at(resent_rates, extracted_at), corrections.read()
        )
        stored = warehouse.rates().select(
            *RATE_KEY, struct("rates", "date").alias("old")
        )
        joined = resolved.join(stored, RATE_KEY, "left")
        merge_plan = joined.withColumns(
            {"previous_rates": col("old.rates"), "action": action}
        )
        merge_result, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(merge_plan.drop("old"), "rate-changes"),
            lambda: quarantine_rates(warehouse, resent_rates),
        )
        corrections.upsert(merge_result, RATE_KEY)
        changes = merge_result.filter("action != 'kept'")
        years = {day.year for day in collect_distinct_dates(changes, "file_date")}
        warehouse.dim_fx_rate.upsert(_with_file_year(changes), RATE_KEY, years)
    return merge_result


def quarantine_rates(warehouse: Warehouse, staged: DataFrame) -> None:
    warehouse.quarantined_rates.insert_missing(RATE_RULES.bad(staged), RATE_RULES.names)


def _lock_rates(warehouse: Warehouse) -> AbstractContextManager:
    """Return the lock that stops a load from overwriting a concurrent correction with stale rates."""
    return warehouse.folder.child("rate-changes").lock()


def _with_file_year(rates: DataFrame) -> DataFrame:
    return rates.withColumn("file_year", year("file_date"))
