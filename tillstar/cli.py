"""The command line, for a scheduler or a shell: ``python -m tillstar --help``.

A command ends with status 1 if a date failed to load or a check found a violation.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.folders import Folder
from tillstar.functions.calendar import DateRange, distinct_months
from tillstar.learning import queries as learning_queries
from tillstar.model.countries import ALIAS_RULES, COUNTRY_RULES
from tillstar.plans import compaction, corrections, exports, files, runs
from tillstar.plans import queries as plan_queries
from tillstar.plans.feed import Feed
from tillstar.quality import queries as quality_queries
from tillstar.quality.has_rows import check_stored_rows
from tillstar.quality.keys import count_constraint_violations
from tillstar.reports import queries as report_queries
from tillstar.reports.transactions import warehouse_report
from tillstar.session import build_session
from tillstar.sources.csv_files import FILE_EXTENSIONS, FileOptions
from tillstar.sources.extracts import Extracts
from tillstar.streaming.loads import append_arriving_files
from tillstar.streaming.runner import drain, run_stream
from tillstar.warehouse import catalog
from tillstar.warehouse.facts import relink_rates
from tillstar.warehouse.store import Warehouse

log = logging.getLogger("tillstar")

_MAX_DISPLAY_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query of a folder of extracts."""
    return {
        name: query
        for module in (plan_queries, quality_queries, report_queries, learning_queries)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(query).parameters
    }


def load(spark: SparkSession, options: Namespace) -> int:
    """Load one date or a range: land, stage, store, check and clean up."""
    warehouse = Warehouse(spark, options.warehouse)
    dates = DateRange(options.first, options.last or options.first)
    if options.extracts:
        feed = Feed.as_listed(Extracts(spark, options.extracts))
    else:
        zone = files.LandingZone.under(options.landed, _file_options(options))
        feed = files.landed_feed(warehouse, zone, dates, all_rates=bool(options.last))
    run = runs.LoadRun(warehouse, runs.BadLines(options.bad_lines))
    if options.resume:
        runs.resume(run, feed, dates.dates())
    elif options.repair:
        runs.reload_failed(run, feed, check_stored_rows(warehouse, dates))
    elif options.last:
        runs.load_range(run, feed, dates.first, dates.last)
    else:
        runs.load_date(run, feed, dates.first)
    outcomes = runs.get_latest_outcomes(warehouse).filter(dates.holds(col("run_date")))
    _output_result(outcomes.orderBy("run_date"), options)
    return int(not outcomes.filter(runs.needs_attention()).isEmpty())


def follow(spark: SparkSession, options: Namespace) -> None:
    """Append the files not stored yet: a source folder's, with its rates, or a plain inbox's."""
    warehouse = _open_existing_warehouse(spark, options)
    zone = files.LandingZone.under(options.folder, _file_options(options))
    parts = zone.transactions, zone.rates, zone.country_file
    present = [part for part in parts if Folder(spark, part).exists()]
    folder = zone.transactions if present else options.folder
    rates = zone.rates if zone.rates in present else None
    job = append_arriving_files(
        folder, warehouse, options.files_per_batch, zone.options, rates
    )
    if options.every:
        run_stream(job.trigger(processingTime=f"{options.every} seconds"))
    else:
        drain(job)


def retry(spark: SparkSession, options: Namespace) -> int:
    """Try the failed and skipped dates again with their latest re-sent files."""
    warehouse = _open_existing_warehouse(spark, options)
    resent = Extracts(spark, options.extracts).resent_lines()
    run = runs.LoadRun(warehouse)
    runs.retry_from_resent(run, resent)
    outcomes = warehouse.load_log.read().filter(col("attempt") == run.attempt)
    _output_result(outcomes.orderBy("run_date"), options)
    return int(not outcomes.filter(runs.needs_attention()).isEmpty())


def apply_resent_files(spark: SparkSession, options: Namespace) -> None:
    """Replace loaded dates with their latest re-sent files."""
    resent = Extracts(spark, options.extracts).resent_lines()
    replaced = corrections.apply_resent_files(
        _open_existing_warehouse(spark, options), resent
    )
    log.info("Replaced %d dates.", len(replaced))


def apply_resent_rates(spark: SparkSession, options: Namespace) -> None:
    """Merge corrected rates, link the facts that lacked them, and show the change in revenue."""
    warehouse = _open_existing_warehouse(spark, options)
    resent = Extracts(spark, options.extracts).resent_rates()
    winners = corrections.apply_rate_corrections(warehouse, resent)
    _output_result(corrections.compute_revaluation(warehouse.facts(), winners), options)


def relink(spark: SparkSession, options: Namespace) -> None:
    """Link stored facts to the rates that later runs have loaded."""
    log.info(
        "Rewrote %d dates.", len(relink_rates(_open_existing_warehouse(spark, options)))
    )


def apply_countries(spark: SparkSession, options: Namespace) -> None:
    """Move to a new country list and key all stored facts again."""
    warehouse = _open_existing_warehouse(spark, options)
    edition = files.lookup_rows(warehouse, options.file, COUNTRY_RULES)
    if edition is None:
        raise FileNotFoundError(options.file)
    corrections.apply_country_list(warehouse, edition)


def apply_aliases(spark: SparkSession, options: Namespace) -> None:
    """Map unlisted spellings to listed countries, from a CSV file of market and entity."""
    warehouse = _open_existing_warehouse(spark, options)
    aliases = files.lookup_rows(warehouse, options.file, ALIAS_RULES)
    if aliases is None:
        raise FileNotFoundError(options.file)
    corrections.apply_aliases(warehouse, aliases)


def check_rows(spark: SparkSession, options: Namespace) -> int:
    """Test that each table still has rows for every date on which a load found its source."""
    checks = check_stored_rows(
        _open_existing_warehouse(spark, options), DateRange(options.first, options.last)
    )
    _output_result(
        checks.orderBy(col("status") != "failed", "run_date", "table_name"), options
    )
    return int(not checks.filter("status = 'failed'").isEmpty())


def check(spark: SparkSession, options: Namespace) -> int:
    """Test every primary, unique and foreign key of the stored tables."""
    results = count_constraint_violations(_open_existing_warehouse(spark, options))
    _output_result(results, options)
    return int(not results.filter("violations > 0").isEmpty())


def compact(spark: SparkSession, options: Namespace) -> None:
    """Bring the monthly, time-ordered copy of the fact table up to date."""
    months = compaction.compact_facts(
        _open_existing_warehouse(spark, options),
        distinct_months(options.months) or None,
    )
    log.info("Rewrote %d months.", len(months))


def report(spark: SparkSession, options: Namespace) -> None:
    """List the lines from START until before END, in GBP and in the local currency."""
    warehouse = _open_existing_warehouse(spark, options)
    _output_result(
        warehouse_report(warehouse, options.start, options.end, options.compacted),
        options,
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Publish the report for all history as CSV by currency and month, with control totals."""
    published = exports.export_reports(
        _open_existing_warehouse(spark, options).facts(), options.folder
    )
    _output_result(exports.compute_control_totals(published), options)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Enter the model tables in a schema of the cluster's catalog, or add their new dates."""
    catalog.register_tables(_open_existing_warehouse(spark, options), options.schema)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the model tables, load_log and quarantined_lines."""
    _open_existing_warehouse(spark, options).register_views()
    _output_result(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of extracts, or a report or model on a warehouse."""
    chosen = named_queries()[options.name]
    dates = _date_arguments(chosen, options.dates) if options.dates else {}
    _output_result(chosen(spark, options.folder, **dates), options)


def _date_arguments(
    chosen: Callable, given: Sequence[date]
) -> dict[str, date | DateRange]:
    """A first and last date, in whichever form the query takes its dates."""
    span = DateRange(given[0], given[-1])
    forms = {
        **dict.fromkeys(("dates", "horizon"), span),
        **dict.fromkeys(("run_date", "cutoff", "start"), span.first),
        "end": span.last + timedelta(1),
    }
    taken = {
        name: forms[name]
        for name in inspect.signature(chosen).parameters
        if name in forms
    }
    if not taken:
        raise SystemExit(f"{chosen.__name__} takes no dates.")
    return taken


def _file_options(options: Namespace) -> FileOptions:
    return FileOptions(options.delimiter, options.header_rows, options.compression)


def _open_existing_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """A mistyped location must not pass for an empty warehouse, in which every check holds."""
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists():
        raise SystemExit(
            f"There is no warehouse at {options.warehouse}; 'load' makes one."
        )
    return warehouse


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillstar", description="A multi-currency retail warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *positionals: str, has_result: bool = True
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        purpose = handler.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=handler)
        for positional in positionals:
            options.add_argument(positional)
        if has_result:
            options.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
        return options

    loading = command(load, "warehouse")
    loading.add_argument(
        "first", type=date.fromisoformat, help="the run date, or a range's first"
    )
    loading.add_argument(
        "last", type=date.fromisoformat, nargs="?", help="a range's last date"
    )
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="a folder of gzip CSV and JSON files")
    source.add_argument("--extracts", help="a folder of Parquet extracts")
    loading.add_argument(
        "--bad-lines",
        choices=[policy.value for policy in runs.BadLines],
        default=runs.BadLines.FAIL_FILE.value,
        help="whether a bad line fails its date (the default) or is only quarantined",
    )
    some = loading.add_mutually_exclusive_group()
    some.add_argument(
        "--resume", action="store_true", help="skip dates that are loaded"
    )
    some.add_argument(
        "--repair", action="store_true", help="load only dates that fail check-rows"
    )
    following = command(follow, "warehouse", "folder", has_result=False)
    following.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep watching the folder"
    )
    following.add_argument("--files-per-batch", type=int)
    for reading in (loading, following):
        _add_file_options(reading)
    command(retry, "warehouse", "extracts")
    command(apply_resent_files, "warehouse", "extracts", has_result=False)
    command(apply_resent_rates, "warehouse", "extracts")
    command(relink, "warehouse", has_result=False)
    command(apply_countries, "warehouse", "file", has_result=False)
    command(apply_aliases, "warehouse", "file", has_result=False)
    command(check, "warehouse")
    checking = command(check_rows, "warehouse")
    checking.add_argument("first", type=date.fromisoformat)
    checking.add_argument("last", type=date.fromisoformat)
    compacting = command(compact, "warehouse", has_result=False)
    compacting.add_argument(
        "months",
        type=date.fromisoformat,
        nargs="*",
        help="a date in each month (default: all)",
    )
    reporting = command(report, "warehouse")
    reporting.add_argument("start", type=date.fromisoformat)
    reporting.add_argument("end", type=date.fromisoformat)
    reporting.add_argument(
        "--compacted", action="store_true", help="read the monthly copy"
    )
    command(export, "warehouse", "folder")
    command(publish, "warehouse", "schema", has_result=False)
    command(sql, "warehouse", "statement")
    querying = command(query)
    names = sorted(named_queries())
    querying.add_argument("name", choices=names, metavar="name", help="%(choices)s")
    querying.add_argument("folder")
    querying.add_argument(
        "dates",
        type=date.fromisoformat,
        nargs="*",
        help="a date or cutoff, or a first and a last",
    )
    return parser


def _add_file_options(command: ArgumentParser) -> None:
    usual = FileOptions()
    group = command.add_argument_group("transaction files")
    group.add_argument("--delimiter", default=usual.delimiter)
    group.add_argument("--header-rows", type=int, default=usual.header_rows)
    group.add_argument(
        "--compression", choices=list(FILE_EXTENSIONS), default=usual.compression
    )
