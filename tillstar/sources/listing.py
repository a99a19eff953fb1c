"""Discover source files from an object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from tillstar.functions.text import read_date

# Object keys of the shop's exports: one country list, and one transaction file per date.
COUNTRY_FILE_KEY = "countries/country_currency.gz"
DAILY_FILE_KEY_PATTERN = (
    r"\Atransactions/([0-9]{4})/(\1-[0-9]{2}-[0-9]{2})__transactions\.gz\z"
)


def list_daily_files(objects: DataFrame) -> DataFrame:
    """Return ``file_date`` and ``landed_at`` for each transaction file, ignoring other keys."""
    file_date = read_date(regexp_extract("object_key", DAILY_FILE_KEY_PATTERN, 2))
    files = objects.select(file_date.alias("file_date"), "landed_at")
    return files.filter(col("file_date").isNotNull())


def has_country_file(objects: DataFrame) -> bool:
    return not objects.filter(col("object_key") == COUNTRY_FILE_KEY).isEmpty()
