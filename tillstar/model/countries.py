"""The country dimension: one row per country and currency, with a surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillstar.functions.text import parse_integer
from tillstar.model.rules import Field, RowRules, text_field

COUNTRY_RULES = RowRules(
    text_field("entity", 100),
    text_field("currency", 100),
    text_field("alpha_code", 3),
    Field("numeric_code", lambda text: parse_integer(text, "smallint")),
    Field("minor_unit", lambda text: parse_integer(text, "smallint")),
)

# An alias maps a market name missing from the country list to its canonical country.
ALIAS_RULES = RowRules(text_field("market", 255), text_field("entity", 100))

_ID_SORT_COLUMNS = ("entity", "alpha_code", "currency", "numeric_code", "minor_unit")


def build_country_dimension(staged: DataFrame) -> DataFrame:
    """Assign ids from 1 to the valid rows, keeping duplicates and every currency of a country.

    Sorting on all columns makes the ids independent of file order. The country list has a few
    hundred rows regardless of sales volume, so an unpartitioned window is safe.
    """
    window = Window.orderBy(*(col(name).asc_nulls_last() for name in _ID_SORT_COLUMNS))
    surrogate_key = row_number().over(window).cast("bigint")
    return COUNTRY_RULES.good(staged).select(
        surrogate_key.alias("id"), *COUNTRY_RULES.names
    )
