"""Access to a warehouse's tables and the DataFrames that reports are built on."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillstar.folders import Folder
from tillstar.functions.calendar import (
    DateRange,
    collect_distinct_dates,
    timestamp_literal,
)
from tillstar.functions.money import total, sum_integers
from tillstar.model.facts import local_amount
from tillstar.model.lines import LINE_RULES, is_return, with_derived_columns
from tillstar.session import (
    run_concurrently,
    materialize,
    scratch_location,
    small_tasks,
    estimate_task_count,
)
from tillstar.sources.lake import Lake
from tillstar.tables import Table, TableSpec
from tillstar.warehouse import schema

_locked_warehouses: ContextVar[frozenset[str]] = ContextVar(
    "locked_warehouses", default=frozenset()
)


class Warehouse:
    """The star schema under ``location``, with its lake, quarantine tables and load log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.lake = Lake(spark, f"{self.folder.path}/lake")
        self.dim_country = self.table(schema.DIM_COUNTRY)
        self.dim_date = self.table(schema.DIM_DATE)
        self.dim_fx_rate = self.table(schema.DIM_FX_RATE)
        self.fact_transaction = self.table(schema.FACT_TRANSACTION)
        self.fact_by_month = self.table(schema.FACT_BY_MONTH)
        self.billed_days = self.table(schema.BILLED_DAYS)
        self.compactions = self.table(schema.COMPACTIONS)
        self.rate_corrections = self.table(schema.RATE_CORRECTIONS)
        self.country_aliases = self.table(schema.COUNTRY_ALIASES)
        self.loaded_files = self.table(schema.LOADED_FILES)
        self.quarantined_lines = self.table(schema.QUARANTINED_LINES)
        self.quarantined_countries = self.table(schema.QUARANTINED_COUNTRIES)
        self.quarantined_rates = self.table(schema.QUARANTINED_RATES)
        self.deliveries = self.table(schema.DELIVERIES)
        self.load_log = self.table(schema.LOAD_LOG)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse scoped to the Spark session."""
        return cls(spark, scratch_location(spark, "warehouse")).create()

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder.path, spec)

    def model_tables(self) -> tuple[Table, ...]:
        return self.dim_country, self.dim_date, self.dim_fx_rate, self.fact_transaction

    def exists(self) -> bool:
        return self.fact_transaction.exists()

    def create(self) -> Warehouse:
        """Create the model tables if they do not exist."""
        for table in self.model_tables():
            table.create()
        return self

    def register_views(self) -> None:
        """Register the current model tables, load log and quarantined lines as temporary views."""
        for table in (*self.model_tables(), self.load_log, self.quarantined_lines):
            table.read().createOrReplaceTempView(table.spec.name)

    def next_attempt(self) -> int:
        """Allocate the next attempt number. It is never reused, even if the run logs nothing."""
        attempts = self.folder.child("attempts")
        with attempts.lock():
            attempt_number = 1 + max(map(int, attempts.matching("[0-9]*")), default=0)
            attempts.touch(str(attempt_number))
        return attempt_number

    def countries(self) -> DataFrame:
        return self.dim_country.read().drop("extracted_at")

    def rates(self) -> DataFrame:
        return _cast_rate_dates(self.dim_fx_rate.read())

    def lookups(
        self, date_range: DateRange | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return country and rate snapshots that are unaffected by concurrent overwrites.

        Limiting the rates to ``date_range`` keeps a daily run's lookup small as history grows.
        """
        countries, rates = run_concurrently(
            self.spark,
            lambda: self.under_all_names(self.dim_country.snapshot()),
            lambda: self.rates_snapshot(date_range),
        )
        return countries, rates

    def rates_snapshot(self, date_range: DateRange | None = None) -> DataFrame:
        date_filter = (
            None
            if date_range is None
            else date_range.holds(col("file_date").cast("date"))
        )
        return _cast_rate_dates(self.dim_fx_rate.snapshot(date_filter))

    def under_all_names(self, countries: DataFrame) -> DataFrame:
        """Add a copy of each country row per alias, skipping aliases already listed as entities."""
        if not self.country_aliases.has_files():
            return countries
        entity_names = countries.select(col("entity").alias("market"))
        aliases = self.country_aliases.snapshot().join(
            entity_names, "market", "left_anti"
        )
        alias_rows = countries.join(aliases, "entity").withColumn(
            "entity", col("market")
        )
        return countries.unionByName(alias_rows.drop("market"))

    @contextmanager
    def writing_facts(self) -> Iterator[None]:
        """Hold the fact table's exclusive write lock from a job's first read to its last write.

        The lock is reentrant, so a job that holds it may call others that acquire it.
        """
        if self.folder.path in _locked_warehouses.get():
            yield
            return
        with self.folder.child("appends").lock():
            token = _locked_warehouses.set(
                _locked_warehouses.get() | {self.folder.path}
            )
            try:
                yield
            finally:
                _locked_warehouses.reset(token)

    def files_billing(self, day_filter: Column) -> list[date]:
        """Return the file dates that may contain a fact whose ``day`` matches ``day_filter``."""
        partition_dates = set(
            map(date.fromisoformat, self.fact_transaction.partitions())
        )
        if not partition_dates:
            return []
        billed_days = self.billed_days.read()
        unmatched = billed_days.join(
            billed_days.filter(day_filter), "file_date", "left_anti"
        )
        return sorted(
            partition_dates.difference(collect_distinct_dates(unmatched, "file_date"))
        )

    def lines(self, file_dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per stored line, regardless of how many facts it produced."""
        primary_facts = self.fact_transaction.read(file_dates).filter(~col("is_extra"))
        return with_derived_columns(
            primary_facts.select(*LINE_RULES.names, "file_date")
        )

    def facts(self, file_dates: Collection[date] | None = None) -> DataFrame:
        """Return the stored facts joined to the country and rate dimensions."""
        return self._with_rate(self.unpriced_facts(file_dates))

    def unpriced_facts(self, file_dates: Collection[date] | None = None) -> DataFrame:
        """Return the facts joined to the country dimension only, for jobs that do not need rates."""
        return self._with_country(self.fact_transaction.read(file_dates))

    def logged_facts(self) -> int:
        """Sum the fact counts in the load log. Replays count again; direct loads are excluded."""
        return self.load_log.read().agg(sum_integers("fact_rows")).first()[0]

    def summarized(
        self, metrics: DataFrame, expected_fact_count: int | None = None
    ) -> DataFrame:
        """Materialize ``metrics`` that group all facts by id or time, scaling tasks to fact count.

        ``expected_fact_count`` avoids a count job. It only affects task sizing, not the results.
        """
        with small_tasks(
            self.spark, expected_fact_count or self.fact_transaction.read().count()
        ):
            return materialize(metrics, "figures")

    def fact_tallies(self, expected_fact_count: int | None = None) -> DataFrame:
        """Return fact, distinct id and ``dim_date`` join counts and the total amount per file date.

        Facts are pre-aggregated by timestamp before the ``dim_date`` join to avoid skew. Only ids
        are shuffled row by row, into partitions that no session setting can coalesce.
        See :meth:`summarized` for ``expected_fact_count``.
        """
        grouped_facts = self.facts().groupBy("file_date", "date_id")
        timestamp_totals = grouped_facts.agg(
            count("*").alias("facts"), F.sum("amount").alias("amount")
        )
        date_id_counts = (
            self.dim_date.read().groupBy(col("id").alias("date_id")).count()
        )
        joined = timestamp_totals.join(date_id_counts, "date_id", "left").groupBy(
            "file_date"
        )
        daily_totals = joined.agg(
            sum_integers("facts").alias("fact_rows"),
            sum_integers(col("facts") * col("count")).alias("joined_rows"),
            total("amount").alias("base_total"),
        )
        ids = self.fact_transaction.read().select("file_date", "id")
        num_tasks = estimate_task_count(self.spark, expected_fact_count or ids.count())
        ids = ids.repartition(num_tasks, "file_date", "id")
        distinct_counts = ids.groupBy("file_date").agg(
            count_distinct("id").alias("distinct_ids")
        )
        return daily_totals.join(distinct_counts, "file_date").select(
            "file_date", "fact_rows", "distinct_ids", "joined_rows", "base_total"
        )

    def returns(self) -> DataFrame:
        return self.facts().filter(is_return())

    def compacted_facts(self, months: Collection[date] | None = None) -> DataFrame:
        """Like :meth:`facts`, but read from the monthly table as of the last compaction."""
        if not self.fact_by_month.exists():
            raise FileNotFoundError(
                f"The facts in {self.folder.path} were never compacted."
            )
        return self._with_rate(self._with_country(self.fact_by_month.read(months)))

    def _with_country(self, facts: DataFrame) -> DataFrame:
        countries = self.countries().selectExpr(
            "id AS country_id", "alpha_code", "minor_unit"
        )
        return with_derived_columns(facts).join(countries, "country_id", "left")

    def _with_rate(self, facts: DataFrame) -> DataFrame:
        rates = self.rates().selectExpr(
            "id AS fx_rate_id", "exchange AS local_currency", "rates"
        )
        return facts.join(rates, "fx_rate_id", "left").select("*", local_amount())


def _cast_rate_dates(rates: DataFrame) -> DataFrame:
    """Select the ``dim_fx_rate`` columns, casting its two midnight timestamps to dates."""
    return rates.selectExpr(
        "id",
        "exchange",
        "base",
        "rates",
        "date(date) AS date",
        "date(file_date) AS file_date",
    )


def with_extracted_at(df: DataFrame, extracted_at: datetime) -> DataFrame:
    return df.withColumn("extracted_at", timestamp_literal(extracted_at))
