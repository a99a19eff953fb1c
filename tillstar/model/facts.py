"""Facts: invoice lines joined to their country and daily exchange rate.

Neither lookup has a broadcast hint. Both scale with countries and dates rather than sales, so Spark
broadcasts them automatically and the lines are not shuffled. Above the broadcast threshold they
fall back to shuffle joins, where adaptive query execution splits skewed markets.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstar.functions.money import convert


def build_facts(lines: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one fact per line and matching country row, converted to its currency if possible."""
    return with_rate(with_country(lines, countries), rates)


def with_country(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_id``, ``alpha_code`` and ``minor_unit``; they are null for an unmatched market.

    The join fans out when a country has several rows. ``country_place`` indexes the matches from
    0, and ``is_extra`` flags the duplicates, so that the lines can be recovered from the facts.
    """
    first_id = F.min("id").over(Window.partitionBy("entity"))
    lookup = countries.select(
        col("entity").alias("market"),
        col("id").alias("country_id"),
        "alpha_code",
        "minor_unit",
        (col("id") - first_id).alias("country_place"),
    )
    joined = lines.join(lookup, "market", "left")
    return joined.withColumn("is_extra", coalesce(col("country_place") > 0, lit(False)))


def with_rate(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_rate_id``, ``local_currency``, ``rates`` and ``local_amount``.

    Only the rate requested for the fact's ``day`` is used, regardless of the line's source file.
    """
    lookup = rates.select(
        col("exchange").alias("alpha_code"),
        col("file_date").alias("day"),
        col("id").alias("fx_rate_id"),
        col("exchange").alias("local_currency"),
        "rates",
    )
    return facts.join(lookup, ["alpha_code", "day"], "left").select("*", local_amount())


@cache
def local_amount() -> Column:
    """Convert ``amount`` to local currency using ``rates``, rounding once to two decimal places."""
    return convert(col("amount"), col("rates")).alias("local_amount")


def filter_rated_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that matched a rate row, even if the rate is null."""
    return facts.filter(col("local_currency").isNotNull())
