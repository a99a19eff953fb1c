"""Staging tables that hold a run's raw source data until the load has been verified."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.folders import OwnedFolder
from tillstar.functions.calendar import is_in_dates
from tillstar.model.countries import COUNTRY_RULES
from tillstar.model.lines import LINE_RULES
from tillstar.model.rates import RATE_RULES
from tillstar.session import small_scans
from tillstar.tables import WriteDistribution, Table, TableSpec
from tillstar.warehouse.store import Warehouse

STAGED_COUNTRIES = TableSpec(
    "staged_countries", COUNTRY_RULES.text_schema, spread=WriteDistribution.AS_GIVEN
)
STAGED_RATES = TableSpec(
    "staged_rates", RATE_RULES.text_schema, spread=WriteDistribution.AS_GIVEN
)
# Lines already arrive grouped by date, so they are staged without a shuffle.
STAGED_LINES = TableSpec(
    "staged_lines",
    f"{LINE_RULES.text_schema}, malformed_record string, object_key string, parsed struct<quantity: int, "
    "invoice_date: timestamp_ntz, price: decimal(12,2), customer_id: bigint, is_good: boolean>, "
    "file_date date",
    partition_by=("file_date",),
    spread=WriteDistribution.AS_GIVEN,
    optional=("malformed_record", "object_key"),
)
# Records from each sender's files. Malformed records are quarantined in a separate partition.
STAGED_RECORDS = TableSpec(
    "staged_records",
    f"object_key string, file_date date, {LINE_RULES.text_schema}, malformed_record string, "
    "is_malformed boolean, sender string",
    partition_by=("is_malformed", "sender"),
    spread=WriteDistribution.AS_GIVEN,
)
STAGED_FILES = TableSpec(
    "staged_files",
    f"object_key string, file_date date, {LINE_RULES.text_schema}",
    spread=WriteDistribution.AS_GIVEN,
)
MALFORMED_RECORDS = TableSpec(
    "malformed_records", "object_key string, file_date date, malformed_record string"
)


class Staging:
    """Staging tables for a single run, in a new folder isolated from other runs."""

    def __init__(self, warehouse: Warehouse, label: str = "run") -> None:
        self.folder = OwnedFolder(warehouse.folder.child("staging"), label)
        self.countries = Table(warehouse.spark, self.folder.path, STAGED_COUNTRIES)
        self.rates = Table(warehouse.spark, self.folder.path, STAGED_RATES)
        self.lines = Table(warehouse.spark, self.folder.path, STAGED_LINES)

    def stage_countries(self, df: DataFrame) -> DataFrame:
        self.countries.replace(COUNTRY_RULES.staged(df))
        return self.countries.read()

    def stage_rates(self, df: DataFrame) -> DataFrame:
        self.rates.replace(RATE_RULES.staged(df))
        return self.rates.read()

    def stage_lines(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        with small_scans(df.sparkSession):
            self.lines.replace(
                LINE_RULES.staged_and_parsed(df.filter(is_in_dates("file_date", dates)))
            )
        return self.lines.read()

    def drop_dates(self, dates: Iterable[date]) -> None:
        """Drop the staged line partitions for ``dates``, ignoring any that do not exist."""
        for day in dates:
            self.folder.remove(f"{STAGED_LINES.name}/file_date={day.isoformat()}")

    def drop(self) -> None:
        self.folder.remove_all()


class IntakeBackedStaging(Staging):
    """Staging for a run whose lines were already staged by an ``intake`` shared across runs."""

    def __init__(self, run_staging: Staging, intake: Staging) -> None:
        self.folder = run_staging.folder
        self.countries = run_staging.countries
        self.rates = run_staging.rates
        self.lines = run_staging.lines
        self.intake = intake

    def stage_lines(self, df: DataFrame, dates: Collection[date]) -> DataFrame:
        """Move the partitions for ``dates`` from the intake instead of reading ``df``. Idempotent."""
        self.lines.create()
        for day in dates:
            self.intake.folder.hand_over(
                f"{STAGED_LINES.name}/file_date={day}", self.folder
            )
        return self.lines.read()


def get_retained_staging(warehouse: Warehouse) -> Table:
    """Return the staged lines retained for inspection from each failed date's last attempt."""
    return Table(warehouse.spark, f"{warehouse.folder.path}/staging/held", STAGED_LINES)


def restage(
    table: Table, lines: DataFrame, run_date: date, delivered_dates: Collection[date]
) -> None:
    """Truncate the staging table, then load the lines for ``run_date`` if its file was delivered."""
    table.truncate()
    if run_date in delivered_dates:
        table.append(
            LINE_RULES.staged_and_parsed(lines.filter(col("file_date") == run_date))
        )
