"""Parse JSON responses from the exchange rate service into daily rate file rows."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    desc,
    explode,
    from_json,
    inline,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    row_number,
    size,
    when,
)

from tillstar.functions.money import BASE_CURRENCY
from tillstar.functions.text import read_date

RESPONSE_SCHEMA = "response_id bigint, request_date date, json_text string"

_BODY_SCHEMA = "base string, rates map<string,string>, date string"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` (current, replaced or unusable), ``rate_date`` and ``entries``.

    A response is usable if it is a single JSON object with the base currency, a valid date and a
    rates object. The usable response with the highest ID is current for its request date.
    ``entries`` holds the ``key`` and ``value`` of each rate as strings, and is null for an unusable
    response.
    """
    parsed = _with_entries(responses)
    is_usable = col("entries").isNotNull()
    current_id = F.max(when(is_usable, col("response_id"))).over(
        Window.partitionBy("request_date")
    )
    status = when(~is_usable, "unusable").when(
        col("response_id") == current_id, "current"
    )
    return parsed.withColumn("status", status.otherwise("replaced"))


def get_current_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response for each request date that has one."""
    latest_first = Window.partitionBy("request_date").orderBy(desc("response_id"))
    usable = _with_entries(responses).filter(col("entries").isNotNull())
    ranked = usable.withColumn("recency", row_number().over(latest_first))
    return ranked.filter(col("recency") == 1).drop("recency")


def unusable_responses(responses: DataFrame) -> DataFrame:
    return (
        _with_entries(responses)
        .filter(col("entries").isNull())
        .select(*responses.columns)
    )


def explode_rate_entries(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per entry: the five string columns of a rate file, then ``extra_cols``."""
    return parsed.select("*", inline("entries")).select(
        col("key").alias("exchange"),
        lit(BASE_CURRENCY).alias("base"),
        col("value").alias("rates"),
        col("rate_date").cast("string").alias("date"),
        col("request_date").cast("string").alias("file_date"),
        *extra_cols,
    )


def _with_entries(responses: DataFrame) -> DataFrame:
    return responses.select("*", _parse_body()).select(
        *responses.columns, *_usable_content()
    )


@cache
def _parse_body() -> Column:
    text = col("json_text")
    schema = f"{_BODY_SCHEMA}, _corrupt_record string"
    body = when(
        _is_single_json_value(text),
        from_json(_quote_numbers(text), schema, _STRICT_JSON),
    )
    # The explode stops downstream filters from re-parsing the JSON for each field they reference.
    return explode(array(body)).alias("body")


@cache
def _usable_content() -> tuple[Column, Column]:
    rate_date = read_date(col("body.date"))
    is_usable = (
        col("body._corrupt_record").isNull()
        & (col("body.base") == BASE_CURRENCY)
        & col("body.rates").isNotNull()
        & rate_date.isNotNull()
    )
    entries = _deduplicate_map_entries(col("body.rates"))
    return when(is_usable, rate_date).alias("rate_date"), when(
        is_usable, entries
    ).alias("entries")


def _is_single_json_value(text: Column) -> Column:
    """Wrap the text in an array to detect trailing content, which ``from_json`` would ignore."""
    return json_array_length(concat(lit("["), text, lit(",0]"))) == 2


def _quote_numbers(text: Column) -> Column:
    """Quote JSON numbers so that ``from_json`` does not round high-precision rates to a double."""
    return regexp_replace(text, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$1$2"')


def _deduplicate_map_entries(map_col: Column) -> Column:
    keys = map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    return F.filter(map_entries(map_col), is_last_occurrence)
