"""Data quality checks on a directory of extracts. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.calendar import DateRange
from tillstar.model.countries import build_country_dimension
from tillstar.plans.bulk import build_scratch_warehouse
from tillstar.quality import files, has_rows, invoices, keys, lines, lookups
from tillstar.session import materialize
from tillstar.sources.extracts import HISTORY, Extracts
from tillstar.sources.listing import list_daily_files
from tillstar.warehouse.batches import build_quarantine_rows
from tillstar.warehouse.store import Warehouse


def source_presence(
    spark: SparkSession, data_dir: str, dates: DateRange = HISTORY
) -> DataFrame:
    """Check that each run date's transaction file exists, arrived by 07:00 next day and has lines."""
    extracts = Extracts(spark, data_dir)
    return has_rows.check_file_arrivals(
        extracts.source_objects(), extracts.transaction_lines(), dates
    )


def check_has_rows(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = HISTORY,
    enforce: bool = False,
) -> DataFrame:
    """Check that each model table would get rows per run date. ``enforce`` raises on any failure."""
    checks = has_rows.evaluate_row_checks(
        has_rows.compute_expected_metrics(Extracts(spark, data_dir), dates)
    )
    if enforce:
        checks = materialize(checks, "checks")
        has_rows.require_passed(checks)
    return checks


def check_file_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily file's line count with the typical volume for that day of the week."""
    extracts = Extracts(spark, data_dir)
    return files.check_volumes(
        extracts.transaction_lines(), list_daily_files(extracts.source_objects())
    )


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily files staged in full more than once, with the excess revenue they add."""
    return files.find_duplicated_files(Extracts(spark, data_dir).lines())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily files for blank or unparseable timestamps that would break the date dimension."""
    return keys.count_missing_timestamps(Extracts(spark, data_dir).transaction_lines())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys that append-only loads would duplicate."""
    extracts = Extracts(spark, data_dir)
    return keys.find_append_key_conflicts(
        extracts.lines(), extracts.responses(), extracts.countries()
    )


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then check every primary, unique and foreign key of the stored tables."""
    return keys.count_constraint_violations(
        build_scratch_warehouse(Extracts(spark, data_dir))
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with the columns that failed validation."""
    quarantine = Warehouse.scratch(spark).quarantined_lines
    quarantine.replace(
        build_quarantine_rows(Extracts(spark, data_dir).transaction_lines())
    )
    return quarantine.read().drop(*quarantine.spec.optional)


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blank strings, padding and lengths for each raw column by month."""
    return lines.profile_columns(Extracts(spark, data_dir).transaction_lines())


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staged lines, with the excess revenue they add."""
    return lines.find_duplicate_lines(Extracts(spark, data_dir).lines())


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines that arrived in another day's file, counting invoices split across files."""
    return lines.find_misfiled_lines(Extracts(spark, data_dir).lines())


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of invoice numbers missing from the daily files."""
    return invoices.find_number_gaps(Extracts(spark, data_dir).transaction_lines())


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose lines disagree on customer, market or day, or have the wrong sign."""
    return invoices.find_inconsistent_invoices(Extracts(spark, data_dir).lines())


def diff_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that each re-sent daily file would add or remove."""
    extracts = Extracts(spark, data_dir)
    return lines.diff_resent_lines(
        extracts.transaction_lines(), extracts.resent_lines()
    )


def reconcile_source_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file with the report, showing dropped and duplicated rows and revenue."""
    extracts = Extracts(spark, data_dir)
    staged = extracts.transaction_lines()
    return lookups.reconcile_staged_lines(
        staged, extracts.countries(), extracts.rates()
    )


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country names missing from the currency lookup, with the closest listed name."""
    extracts = Extracts(spark, data_dir)
    return lookups.find_unmatched_markets(extracts.lines(), extracts.countries())


def country_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries whose lines are duplicated by joining to multiple dimension rows."""
    return lookups.find_fan_out_markets(Extracts(spark, data_dir).unpriced_facts())


def country_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the next country list would remap the country ids of existing facts."""
    extracts = Extracts(spark, data_dir)
    next_countries = build_country_dimension(extracts.next_country_list())
    return lookups.compute_country_id_drift(
        extracts.unpriced_facts(), extracts.countries(), next_countries
    )


def audit_fx_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rate service response is current, superseded or unusable."""
    return lookups.audit_responses(Extracts(spark, data_dir).responses())
