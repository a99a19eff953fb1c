"""The daily rate and transaction CSV files that this library writes for downstream loads."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tillstar.functions.calendar import collect_distinct_dates
from tillstar.model.lines import LINE_RULES
from tillstar.model.rates import RATE_RULES
from tillstar.session import run_concurrently, materialize
from tillstar.sources.csv_files import CSV_DIALECT
from tillstar.sources.responses import (
    RESPONSE_SCHEMA,
    parse_responses,
    explode_rate_entries,
)
from tillstar.tables import Table, TableSpec

RATE_FILES = TableSpec(
    "fx_rates",
    f"{RATE_RULES.text_schema}, year int, request_date date",
    partition_by=("year", "request_date"),
    file_format="csv",
    options=CSV_DIALECT,
)

TRANSACTION_FILES = TableSpec(
    "transactions",
    f"{LINE_RULES.text_schema}, year int, file_date date",
    partition_by=("year", "file_date"),
    file_format="csv",
    options={**CSV_DIALECT, "compression": "gzip"},
)

UNUSABLE_RESPONSES = TableSpec("unusable_responses", RESPONSE_SCHEMA)


class Lake:
    """Flat files under ``location``, partitioned by year and date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.rate_files = Table(spark, location, RATE_FILES)
        self.transaction_files = Table(spark, location, TRANSACTION_FILES)
        self.unusable_responses = Table(spark, location, UNUSABLE_RESPONSES)

    def land_rates(self, responses: DataFrame) -> list[date]:
        """Overwrite each date's rate file with the unrounded rates from its current response.

        Unusable responses are quarantined and do not affect rate files. Returns the dates written.
        """
        parsed = materialize(parse_responses(responses), "responses")
        current = parsed.filter("status = 'current'")
        unusable = parsed.filter("status = 'unusable'")
        dates = collect_distinct_dates(current, "request_date")
        rates = explode_rate_entries(current, "request_date").withColumn(
            "year", year("request_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.rate_files.replace(rates, only=dates),
            lambda: self.set_aside(unusable),
        )
        return dates

    def set_aside(self, unusable: DataFrame) -> None:
        self.unusable_responses.insert_missing(
            unusable, ["request_date", "response_id"]
        )

    def rates(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the five string columns of the rate files for ``dates`` (default: all dates)."""
        # The CSV reader returns an empty currency code as null.
        return (
            self.rate_files.read(dates)
            .select(*RATE_RULES.names)
            .fillna({"exchange": ""})
        )

    def split_by_day(self, lines: DataFrame) -> None:
        """Partition raw lines into daily gzip files, overwriting existing files for those dates."""
        df = lines.withColumn("year", year("file_date"))
        self.transaction_files.replace(
            df, only=collect_distinct_dates(lines, "file_date")
        )

    def transactions(self, dates: Collection[date] | None = None) -> DataFrame:
        return self.transaction_files.read(dates).drop("year")
