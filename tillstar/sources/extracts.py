"""Read a directory of raw Parquet extracts and compute the model directly from them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.calendar import DateRange, collect_distinct_dates
from tillstar.model.countries import COUNTRY_RULES, build_country_dimension
from tillstar.model.facts import build_facts, with_country
from tillstar.model.lines import LINE_RULES, good_lines, is_return
from tillstar.model.rates import build_rate_dimension
from tillstar.sources.listing import list_daily_files
from tillstar.sources.responses import (
    RESPONSE_SCHEMA,
    get_current_responses,
    explode_rate_entries,
)

# The shop's trading history, used as the default date range for every job.
HISTORY = DateRange(date(2009, 12, 1), date(2011, 12, 9))

LINES_SCHEMA = f"{LINE_RULES.text_schema}, file_date date"
RESENT_LINES_SCHEMA = f"{LINES_SCHEMA}, delivery_id bigint"

_RESENT_RATES_SCHEMA = (
    "exchange_code string, base string, rates string, rate_date string, file_date string, "
    "delivery_id bigint"
)


@dataclass(frozen=True)
class Extracts:
    """The raw tables in ``location``, each at ``<name>.parquet`` and read with an explicit schema.

    ``lines``, ``countries``, ``rates``, ``facts``, ``unpriced_facts`` and ``returns`` have the same
    columns as their warehouse counterparts, so every report can run against either source.
    """

    spark: SparkSession
    location: str

    def transaction_lines(self) -> DataFrame:
        return self._read("transaction_lines", LINES_SCHEMA)

    def resent_lines(self) -> DataFrame:
        return self._read("resent_lines", RESENT_LINES_SCHEMA)

    def source_objects(self) -> DataFrame:
        return self._read(
            "source_objects", "object_key string, landed_at timestamp_ntz"
        )

    def country_list(self) -> DataFrame:
        return self._read("country_list", COUNTRY_RULES.text_schema)

    def next_country_list(self) -> DataFrame:
        return self._read("country_list_next", COUNTRY_RULES.text_schema)

    def responses(self) -> DataFrame:
        return self._read("fx_responses", RESPONSE_SCHEMA)

    def resent_rates(self) -> DataFrame:
        """Return corrected rates with rate file column names, plus their ``delivery_id``."""
        df = self._read("resent_rates", _RESENT_RATES_SCHEMA)
        return df.withColumnsRenamed({"exchange_code": "exchange", "rate_date": "date"})

    def delivered_dates(self) -> list[date]:
        """Return the dates that have a transaction file in the source listing."""
        return collect_distinct_dates(
            list_daily_files(self.source_objects()), "file_date"
        )

    def lines(self) -> DataFrame:
        return good_lines(self.transaction_lines())

    def countries(self) -> DataFrame:
        return build_country_dimension(self.country_list())

    def rates(self) -> DataFrame:
        return build_rate_dimension(
            explode_rate_entries(get_current_responses(self.responses()))
        )

    def facts(self) -> DataFrame:
        return self.facts_of(self.transaction_lines())

    def unpriced_facts(self) -> DataFrame:
        """Return facts joined only to countries, for jobs that do not need the rate lookup."""
        return with_country(self.lines(), self.countries())

    def returns(self) -> DataFrame:
        """Build the facts for returns, filtering out lines without a minus sign before parsing."""
        negative_lines = self.transaction_lines().filter(col("quantity").contains("-"))
        return self.facts_of(negative_lines).filter(is_return())

    def facts_of(self, staged: DataFrame) -> DataFrame:
        """Build facts from the given staged lines, using these extracts' countries and rates."""
        return build_facts(good_lines(staged), self.countries(), self.rates())

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")
