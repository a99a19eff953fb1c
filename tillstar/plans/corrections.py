"""Apply post-load corrections: re-sent files, corrected rates, country lists and aliases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, upper

from tillstar.functions.calendar import collect_distinct_dates, utc_now
from tillstar.functions.money import MONEY_TYPE, convert, total
from tillstar.model.lines import get_latest_deliveries
from tillstar.plans.bulk import replace_lines
from tillstar.session import materialize
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.dimensions import merge_rates, replace_countries
from tillstar.warehouse.facts import rekey_facts, relink_rates
from tillstar.warehouse.store import Warehouse


def apply_resent_files(warehouse: Warehouse, resent_lines: DataFrame) -> list[date]:
    """Overwrite each re-sent date with its latest delivery, and return the overwritten dates.

    Deliveries that are not newer than the current one are ignored. A delivery is recorded as
    current only after its facts are written, so an interrupted call is safe to retry.
    """
    current_deliveries = warehouse.deliveries.snapshot().withColumnRenamed(
        "delivery_id", "in_force"
    )
    is_newer = col("in_force").isNull() | (col("delivery_id") > col("in_force"))
    newer_lines = (
        get_latest_deliveries(resent_lines)
        .join(current_deliveries, "file_date", "left")
        .filter(is_newer)
    )
    batch = LineBatch.of(newer_lines)
    replace_lines(warehouse, batch, batch.dates, utc_now())
    warehouse.deliveries.upsert(
        newer_lines.select("file_date", "delivery_id").distinct(), ["file_date"]
    )
    return batch.dates


def apply_rate_corrections(warehouse: Warehouse, resent_rates: DataFrame) -> DataFrame:
    """Upsert re-sent rates, link the facts that were missing them, and return the merged rates.

    Facts reference a rate by ID, so updating its value requires no fact scan. Dates of unchanged
    rates are also relinked, since an interrupted call may have inserted those rates.
    """
    merged_rates = merge_rates(warehouse, resent_rates, utc_now())
    relink_rates(
        warehouse,
        collect_distinct_dates(merged_rates.filter("action != 'updated'"), "file_date"),
    )
    return merged_rates


def compute_revaluation(facts: DataFrame, merged_rates: DataFrame) -> DataFrame:
    """Compute the change in local-currency revenue caused by each applied rate correction."""
    rate_changes = merged_rates.selectExpr(
        "id AS fx_rate_id",
        "action = 'inserted' AS newly_rated",
        "previous_rates AS old_rates",
    )
    return (
        facts.join(rate_changes, "fx_rate_id")
        .groupBy(
            "alpha_code",
            "day",
            "newly_rated",
            "old_rates",
            col("rates").alias("new_rates"),
        )
        .agg(
            count("*").alias("fact_rows"),
            total(convert(col("amount"), col("old_rates"))).alias("old_local"),
            total("local_amount").alias("new_local"),
        )
        .select(
            "alpha_code",
            "day",
            "fact_rows",
            "newly_rated",
            "old_rates",
            "new_rates",
            "old_local",
            "new_local",
            (col("new_local") - col("old_local")).cast(MONEY_TYPE).alias("difference"),
        )
    )


def apply_country_list(warehouse: Warehouse, countries: DataFrame) -> None:
    """Replace the country dimension and rekey all facts, since country IDs are positional.

    Facts retain the country name, so an interrupted call is safe to retry.
    """
    replace_countries(warehouse, countries, utc_now())


def apply_aliases(warehouse: Warehouse, aliases: DataFrame) -> None:
    """Persist aliases that map a ``market`` missing from the country list to a listed ``entity``.

    Existing facts for these markets are rekeyed to that country's rows and rates; other facts are
    unchanged. Markets are case-insensitive. A new alias for a market replaces the previous one.
    """
    normalized = (
        aliases.select(upper("market").alias("market"), "entity").dropna().distinct()
    )
    normalized = materialize(normalized, "aliases")
    if conflict := normalized.groupBy("market").count().filter("count > 1").first():
        raise ValueError(f"{conflict.market!r} is given for more than one country.")
    with warehouse.writing_facts():
        warehouse.country_aliases.upsert(normalized, ["market"])
        listed_markets = warehouse.countries().select(col("entity").alias("market"))
        rekey_facts(
            warehouse,
            warehouse.countries(),
            normalized.select("market").subtract(listed_markets),
        )
