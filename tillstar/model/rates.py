"""Exchange rates: validation rules for the daily rate files, and the rate dimension.

``file_date`` is the date requested from the rate service and ``date`` is the date it returned.
They differ on weekends and holidays, so the natural key is ``exchange`` and ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    desc,
    desc_nulls_last,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillstar.functions.calendar import make_date_scoped_key
from tillstar.functions.money import BASE_CURRENCY, RATE_TYPE
from tillstar.functions.text import read_date, parse_decimal
from tillstar.model.rules import Field, RowRules, text_field

RATE_RULES = RowRules(
    text_field("exchange", 3, required=True),
    Field("base", lambda text: when(text == BASE_CURRENCY, text), required=True),
    Field("rates", lambda text: parse_decimal(text, RATE_TYPE)),
    Field("date", read_date, required=True),
    Field("file_date", read_date, required=True),
)

RATE_KEY = ["exchange", "file_date"]


def build_rate_dimension(staged: DataFrame) -> DataFrame:
    """Return the valid rates with their ``id``. The input must be unique by currency and date."""
    return RATE_RULES.good(staged).withColumn(
        "id", rate_id(col("exchange"), col("file_date"))
    )


def rate_id(exchange: Column, file_date: Column) -> Column:
    """Derive a deterministic id from the natural key, so reloads never break a fact's foreign key.

    Codes of up to three bytes are encoded directly; longer ones are hashed into a higher range.
    """
    encoded = conv(concat(lit("1"), F.hex(exchange)), 16, 10).cast("bigint")
    hashed = pmod(xxhash64(exchange), lit(2**40)) + 2**25
    return make_date_scoped_key(
        file_date, when(octet_length(exchange) <= 3, encoded).otherwise(hashed)
    )


def deduplicate_rates(staged: DataFrame) -> DataFrame:
    """Deduplicate valid rows on their parsed values; ``source_rows`` counts the occurrences."""
    valid_rates = RATE_RULES.good(staged)
    return valid_rates.groupBy(*RATE_RULES.names).agg(count("*").alias("source_rows"))


def resolve_rate_corrections(
    resent_rates: DataFrame, previous_corrections: DataFrame | None = None
) -> DataFrame:
    """Select one rate per re-sent key, by latest delivery, then highest rate, then latest date."""
    corrections = build_rate_dimension(resent_rates)
    if previous_corrections is not None:
        overlapping = previous_corrections.join(corrections, RATE_KEY, "left_semi")
        corrections = corrections.select(*overlapping.columns).union(overlapping)
    window = Window.partitionBy(*RATE_KEY).orderBy(
        desc("delivery_id"), desc_nulls_last("rates"), desc("date")
    )
    ranked = corrections.withColumn("preference", row_number().over(window))
    return ranked.filter(col("preference") == 1).drop("preference")


def filter_positive_rates(rates: DataFrame) -> DataFrame:
    """Return the positive rates, which are the only ones usable for conversion."""
    return rates.filter(col("rates") > 0).select("exchange", "file_date", "rates")
