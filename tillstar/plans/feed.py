"""Raw input data for a load."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillstar.functions.calendar import is_in_dates
from tillstar.sources.extracts import Extracts


@dataclass(frozen=True)
class Feed:
    """Raw transaction lines with a ``file_date``, the country list and the rate responses.

    A source set to None is missing, and a load leaves its table unchanged. ``delivered`` lists the
    dates that have a transaction file; if omitted, a file is assumed for each date that has lines.

    Lines from landed files have an ``object_key``, and ``listed_at`` is when those files were
    listed. For re-sent files, ``delivery_ids`` maps each date to its delivery ID.
    """

    lines: DataFrame
    countries: DataFrame | None = None
    responses: DataFrame | None = None
    delivered: Collection[date] | None = None
    listed_at: datetime | None = None
    delivery_ids: Mapping[date, int] | None = None

    @classmethod
    def of(cls, extracts: Extracts) -> Feed:
        return cls(
            extracts.transaction_lines(), extracts.country_list(), extracts.responses()
        )

    @classmethod
    def as_listed(cls, extracts: Extracts) -> Feed:
        """Build a feed that uses the source listing to determine which transaction files exist."""
        return replace(cls.of(extracts), delivered=extracts.delivered_dates())

    def with_rates_of(self, dates: Collection[date]) -> Feed:
        if self.responses is None:
            return self
        return replace(
            self, responses=self.responses.filter(is_in_dates("request_date", dates))
        )

    def without_lookups(self) -> Feed:
        return replace(self, countries=None, responses=None)
