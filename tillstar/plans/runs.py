"""Scheduled loads: land, stage, write, validate, log and clean up, for one or more dates.

All dates in a load share one set of Spark jobs, with the date as a column. Every step is
idempotent, which makes retries, replays and restarts safe.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import Enum
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, size

from tillstar.functions.calendar import (
    DateRange,
    collect_distinct_dates,
    is_in_dates,
    create_daily_counts_df,
    utc_now,
)
from tillstar.model.lines import get_latest_deliveries
from tillstar.plans.bulk import load_lookups, replace_quarantine
from tillstar.plans.feed import Feed
from tillstar.plans.outcomes import SourceAvailability, build_date_outcomes
from tillstar.session import (
    run_concurrently,
    divided_scans,
    materialize,
    scratch_scope,
    small_scans,
    small_tasks,
)
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.dimensions import (
    is_country_list_current,
    merge_dates,
    replace_countries,
    replace_rates,
)
from tillstar.warehouse.facts import reset_deliveries, replace_facts
from tillstar.warehouse.loaded_files import note_loaded, require_none_since
from tillstar.warehouse.staging import (
    Staging,
    IntakeBackedStaging,
    get_retained_staging,
)
from tillstar.warehouse.store import Warehouse, with_extracted_at

log = logging.getLogger(__name__)


class BadLines(Enum):
    """Whether a bad line fails its entire daily file. The line is quarantined either way."""

    FAIL_FILE = "fail-file"
    SET_ASIDE = "set-aside"


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failing step, and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 5.0

    def __call__(self, step: Callable[[], Any]) -> Any:
        for retries_left in range(self.times, 0, -1):
            try:
                return step()
            except Exception:
                log.warning(
                    "A load step failed; %d retries left.", retries_left, exc_info=True
                )
                time.sleep(self.delay_seconds)
        return step()


class LoadRun:
    """A numbered load attempt with a single load timestamp. It may load several sets of dates."""

    def __init__(
        self,
        warehouse: Warehouse,
        bad_lines: BadLines = BadLines.FAIL_FILE,
        retry: RetryPolicy = RetryPolicy(),
        extracted_at: datetime | None = None,
    ) -> None:
        self.warehouse = warehouse.create()
        self.bad_lines = bad_lines
        self.retry = retry
        self.extracted_at = extracted_at or utc_now()
        self.attempt = warehouse.next_attempt()

    def load(self, feed: Feed, dates: Collection[date]) -> DataFrame:
        """Load the feed's lookups and the files for ``dates``, and return the new load log rows.

        A failed file changes no facts, so a previously loaded date keeps its data. Staged lines of
        failed files and aborted runs are retained for inspection until the date is retried.
        Existing facts are updated for country list changes and late-arriving rates.
        """
        staging = Staging(self.warehouse, f"attempt-{self.attempt}")
        try:
            outcomes = self._load(feed, dates, staging)
        except Exception:
            with suppress(Exception):
                staged_dates = list(map(date.fromisoformat, staging.lines.partitions()))
                self._clean_up(staging, tried=staged_dates, failed=staged_dates)
            raise
        status_by_date = dict(
            outcomes.filter("has_file").select("run_date", "status").collect()
        )
        failed_dates = [
            day for day, status in status_by_date.items() if status == "failed"
        ]
        self.retry(lambda: self._clean_up(staging, status_by_date, failed_dates))
        return outcomes

    def _load(self, feed: Feed, dates: Collection[date], staging: Staging) -> DataFrame:
        (batch, file_dates, accepted_batch), rate_dates, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._judge_files(feed, dates, staging),
            partial(self.retry, lambda: self._load_rates(feed.responses, staging)),
            partial(self.retry, lambda: self._load_countries(feed.countries, staging)),
        )
        self._store_facts(feed, accepted_batch)
        availability = SourceAvailability(
            dates,
            file_dates,
            accepted_batch.dates,
            rate_dates,
            feed.countries is not None,
        )
        return self.retry(lambda: self._check_and_log(feed, availability, batch))

    def _judge_files(
        self, feed: Feed, dates: Collection[date], staging: Staging
    ) -> tuple[LineBatch, Collection[date], LineBatch]:
        """Run the steps that need no lookups: stage, validate, merge dates and quarantine.

        Returns the staged batch, the dates that have a file, and the accepted batch.
        """
        expected_dates = (
            set(dates) if feed.delivered is None else set(dates) & set(feed.delivered)
        )
        batch = self.retry(
            lambda: LineBatch.of(staging.stage_lines(feed.lines, expected_dates))
        )
        file_dates = batch.dates if feed.delivered is None else expected_dates
        accepted_batch = batch.on(
            [day for day in batch.dates if self._accepts(batch, day)]
        )
        self._steps(
            lambda: merge_dates(self.warehouse, accepted_batch, self.extracted_at),
            lambda: replace_quarantine(self.warehouse, batch, file_dates),
        )
        return batch, file_dates, accepted_batch

    def _store_facts(self, feed: Feed, batch: LineBatch) -> None:
        """Write the facts, then record the landed files or deliveries they came from."""
        warehouse = self.warehouse
        with warehouse.writing_facts():
            if feed.listed_at:
                require_none_since(warehouse, feed.listed_at, batch.dates, batch.staged)
            self.retry(lambda: reset_deliveries(warehouse, batch.dates))
            self.retry(
                lambda: replace_facts(warehouse, batch, batch.dates, self.extracted_at)
            )
            if feed.listed_at:
                self.retry(lambda: note_loaded(warehouse, batch.staged))
        if feed.delivery_ids:
            current_deliveries = self._deliveries(feed, batch.dates, "file_date")
            self.retry(
                lambda: warehouse.deliveries.upsert(current_deliveries, ["file_date"])
            )

    def _deliveries(self, feed: Feed, dates: Collection[date], name: str) -> DataFrame:
        return create_daily_counts_df(
            self.warehouse.spark, name, dates, delivery_id=feed.delivery_ids
        )

    def _steps(self, *steps: Callable[[], Any]) -> list[Any]:
        return run_concurrently(
            self.warehouse.spark, *(partial(self.retry, step) for step in steps)
        )

    def _accepts(self, batch: LineBatch, day: date) -> bool:
        return self.bad_lines is BadLines.SET_ASIDE or day not in batch.bad_counts

    def _load_countries(self, countries: DataFrame | None, staging: Staging) -> None:
        if countries is not None and not is_country_list_current(
            self.warehouse, countries
        ):
            replace_countries(
                self.warehouse, staging.stage_countries(countries), self.extracted_at
            )

    def _load_rates(self, responses: DataFrame | None, staging: Staging) -> list[date]:
        if responses is None:
            return []
        lake = self.warehouse.lake
        dates = lake.land_rates(responses)
        staged_rates = staging.stage_rates(lake.rates(dates))
        replace_rates(self.warehouse, staged_rates, dates, self.extracted_at)
        return dates

    def _check_and_log(
        self, feed: Feed, availability: SourceAvailability, batch: LineBatch
    ) -> DataFrame:
        outcomes = build_date_outcomes(self.warehouse, availability, batch)
        if feed.delivery_ids:
            outcomes = outcomes.join(
                self._deliveries(feed, availability.dates, "run_date"), "run_date"
            )
        log_entries = with_extracted_at(outcomes, self.extracted_at).withColumn(
            "attempt", lit(self.attempt)
        )
        with small_tasks(self.warehouse.spark, sum(batch.line_counts.values())):
            log_entries = materialize(log_entries, "outcomes")
        self.warehouse.load_log.insert_missing(log_entries, ["run_date", "attempt"])
        return log_entries

    def _clean_up(
        self, staging: Staging, tried: Collection[date], failed: Collection[date]
    ) -> None:
        """Retain the staged lines of the ``failed`` dates, then drop the run's staging.

        Any lines previously retained for the ``tried`` dates are discarded.
        """
        retained_table = get_retained_staging(self.warehouse)
        if failed or retained_table.has_files(tried):
            with small_scans(self.warehouse.spark):
                retained_table.replace(staging.lines.read(failed), only=tried)
        staging.drop()


class _PrestagedLoadRun(LoadRun):
    """A run whose lines are already staged in an ``intake`` area shared with other runs."""

    def __init__(
        self, warehouse: Warehouse, bad_lines: BadLines, intake: Staging
    ) -> None:
        super().__init__(warehouse, bad_lines)
        self.intake = intake

    def _load(self, feed: Feed, dates: Collection[date], staging: Staging) -> DataFrame:
        return super()._load(feed, dates, IntakeBackedStaging(staging, self.intake))


def load_date(run: LoadRun, feed: Feed, run_date: date) -> DataFrame:
    """Run the daily load: the country list, the rates requested on ``run_date``, and its file."""
    return load_dates(run, feed, [run_date])


def load_dates(run: LoadRun, feed: Feed, dates: Collection[date]) -> DataFrame:
    """Load or reload ``dates``, leaving the rates and facts of other dates unchanged."""
    return run.load(feed.with_rates_of(dates), dates)


def load_range(run: LoadRun, feed: Feed, first: date, last: date) -> DataFrame:
    """Backfill a date range without changing stored rates outside it.

    Late-arriving lines need rates from other dates, so those are also loaded if missing.
    """
    date_range = DateRange(first, last)
    return run.load(
        _without_stored_rates(run.warehouse, feed, but=date_range), date_range.dates()
    )


def reload_failed(run: LoadRun, feed: Feed, check_results: DataFrame) -> list[date]:
    """Reload and return the dates on which a table failed the has-rows check."""
    if failed_dates := collect_distinct_dates(
        check_results.filter("status = 'failed'"), "run_date"
    ):
        load_dates(run, feed, failed_dates)
    return failed_dates


def retry_from_resent(run: LoadRun, resent_lines: DataFrame) -> list[date]:
    """Retry the dates logged as failed or skipped, using their latest re-sent files.

    Each delivery is attempted only once. Returns the retried dates.
    """
    unloaded = get_latest_outcomes(run.warehouse).filter("status != 'loaded'")
    last_attempted = unloaded.selectExpr(
        "run_date AS file_date", "delivery_id AS tried"
    )
    latest_available = resent_lines.groupBy("file_date").agg(
        F.max("delivery_id").alias("offered")
    )
    pending = latest_available.join(last_attempted, "file_date").filter(
        "tried IS NULL OR offered > tried"
    )
    if delivery_ids := dict(pending.select("file_date", "offered").collect()):
        lines = get_latest_deliveries(
            resent_lines.filter(is_in_dates("file_date", delivery_ids))
        )
        run.load(Feed(lines, delivery_ids=delivery_ids), delivery_ids)
    return sorted(delivery_ids)


def resume(
    run: LoadRun, feed: Feed, dates: Collection[date], dates_per_step: int = 400
) -> None:
    """Load the ``dates`` not yet logged as loaded, oldest first.

    Progress is logged after every ``dates_per_step`` dates, so a crash loses at most one step.
    The first step also loads the country list and any rates not yet stored.
    """
    warehouse = run.warehouse
    loaded_entries = warehouse.load_log.read().filter("status = 'loaded'")
    pending_dates = sorted(
        set(dates) - set(collect_distinct_dates(loaded_entries, "run_date"))
    )
    step_feed = _without_stored_rates(warehouse, feed)
    for start in range(0, len(pending_dates), dates_per_step):
        with scratch_scope(warehouse.spark):
            run.load(step_feed, pending_dates[start : start + dates_per_step])
        step_feed = feed.without_lookups()


def load_in_parallel(
    warehouse: Warehouse,
    feed: Feed,
    date_groups: Iterable[Collection[date]],
    bad_lines: BadLines = BadLines.FAIL_FILE,
) -> None:
    """Load the lookups, then load the date groups concurrently, one run per group.

    The lines are read once for all runs, and each run moves its dates to its own staging area.
    """
    date_groups = [set(group) for group in date_groups]
    if sum(map(len, date_groups)) != len(set().union(*date_groups)):
        raise ValueError("Two runs cannot load the same date at the same time.")
    load_lookups(warehouse, feed)
    lines_feed = feed.without_lookups()
    intake = Staging(warehouse, "intake")
    try:
        is_staged = _try_bulk_stage(intake, lines_feed, date_groups)
        create_run = partial(_PrestagedLoadRun, intake=intake) if is_staged else LoadRun
        tasks = [
            partial(create_run(warehouse, bad_lines).load, lines_feed, group)
            for group in date_groups
        ]
        run_concurrently(warehouse.spark, *tasks)
    finally:
        intake.drop()


def get_latest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest load log entry for each run date."""
    latest_first = Window.partitionBy("run_date").orderBy(desc("attempt"))
    ranked = warehouse.load_log.read().withColumn(
        "recency", row_number().over(latest_first)
    )
    return ranked.filter("recency = 1").drop("recency")


def needs_attention() -> Column:
    """Return a predicate for log entries with a failed file or a table that received no rows."""
    return (col("status") == "failed") | (size("failed_checks") > 0)


def _try_bulk_stage(intake: Staging, feed: Feed, date_groups: list[set[date]]) -> bool:
    """Try to stage all date groups in one pass, and return whether it succeeded.

    Errors are logged rather than raised so that an unreadable file fails only its own run.
    """
    dates = set().union(*date_groups)
    expected_dates = dates if feed.delivered is None else dates & set(feed.delivered)
    try:
        # Each task sorts the lines of every group, not just one, so it needs a smaller input split.
        with divided_scans(
            feed.lines.filter(is_in_dates("file_date", expected_dates)),
            len(date_groups),
        ):
            intake.stage_lines(feed.lines, expected_dates)
    except Exception:
        log.warning(
            "Staging for all runs failed; each will read its own dates.", exc_info=True
        )
        return False
    return True


def _without_stored_rates(
    warehouse: Warehouse, feed: Feed, but: DateRange | None = None
) -> Feed:
    """Filter out responses for dates whose rates are already loaded, except those in ``but``."""
    if feed.responses is None or not warehouse.dim_fx_rate.has_files():
        return feed
    loaded_rates = warehouse.rates().join(
        warehouse.rate_corrections.read(), "id", "left_anti"
    )
    skip_dates = set(collect_distinct_dates(loaded_rates, "file_date")).difference(
        but.dates() if but else ()
    )
    return replace(
        feed, responses=feed.responses.filter(~is_in_dates("request_date", skip_dates))
    )
