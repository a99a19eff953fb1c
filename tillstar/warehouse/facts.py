"""Fact table writers: id assignment, partition overwrites, appends and rekeying.

A fact id encodes the file date, the line number and the index of the matched row among that
country's dimension rows. Line numbers depend only on the values in that date's file, so a replay
produces the same ids regardless of input partitioning or intervening country list changes.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    raise_error,
    row_number,
    upper,
    when,
    xxhash64,
)

from tillstar.functions.calendar import (
    MAX_CALENDAR_DAYS,
    make_date_scoped_key,
    collect_distinct_dates,
    is_in_dates,
    extract_key_sequence,
    create_daily_counts_df,
)
from tillstar.model.facts import build_facts
from tillstar.model.lines import LINE_RULES, with_derived_columns
from tillstar.session import run_concurrently, materialize, small_scans
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.store import Warehouse, with_extracted_at

LINES_PER_SHARD = 25_000
# Each task buffers its lines in two sorts at once: one for numbering, one for time-ordered writes.
LINES_PER_TASK = 500_000
# Ids reserved per line: one for each country dimension row that the line could match.
IDS_PER_LINE = 256


def replace_facts(
    warehouse: Warehouse,
    batch: LineBatch,
    dates: Collection[date],
    extracted_at: datetime,
) -> None:
    """Overwrite the fact partitions for ``dates`` with ``batch``, atomically per date."""
    with warehouse.writing_facts():
        facts = _build_new_facts(warehouse, batch, {})
        warehouse.fact_transaction.replace(
            with_extracted_at(facts, extracted_at), only=dates
        )


def append_facts(
    warehouse: Warehouse,
    batch: LineBatch,
    batch_name: str,
    is_prior_attempt: Column,
    extracted_at: datetime,
) -> None:
    """Append the facts of ``batch`` with new ids, replacing rows matching ``is_prior_attempt``."""
    table = warehouse.fact_transaction
    with warehouse.writing_facts():
        retained = table.read(batch.dates).filter(~is_prior_attempt.eqNullSafe(True))
        facts = with_extracted_at(
            _build_new_facts(warehouse, batch, _get_next_line_numbers(retained)),
            extracted_at,
        )
        table.append_batch(facts, batch_name, batch.dates, is_prior_attempt)


def rekey_facts(
    warehouse: Warehouse, countries: DataFrame, markets: DataFrame | None = None
) -> None:
    """Recompute the dimension keys of stored facts from ``countries`` and the current rates.

    If ``markets`` is given, rekey only their lines and rewrite only the affected partitions.
    """
    table = warehouse.fact_transaction
    with warehouse.writing_facts():
        if not table.has_files():
            return
        lookups = warehouse.under_all_names(countries), warehouse.rates_snapshot()
        if markets is None:
            with small_scans(warehouse.spark):
                table.replace(
                    _join_dimension_keys(_facts_to_lines(table.read()), *lookups)
                )
            return
        matches_market = upper("country") == col("market")
        dates = collect_distinct_dates(
            table.read().join(markets, matches_market, "left_semi"), "file_date"
        )
        stored = table.read(dates)
        rekeyed = _join_dimension_keys(
            _facts_to_lines(stored.join(markets, matches_market, "left_semi")), *lookups
        )
        facts = stored.join(markets, matches_market, "left_anti").union(
            rekeyed.select(*stored.columns)
        )
        table.replace(facts.hint("rebalance", "file_date"), only=dates)


def relink_rates(
    warehouse: Warehouse, invoice_dates: Collection[date] | None = None
) -> list[date]:
    """Update ``fx_rate_id`` to reflect rates added or removed since the facts were loaded.

    Scans only the partitions that may contain ``invoice_dates``, or all partitions by default.
    Rewrites only those with an outdated rate key and returns their file dates.
    """
    table = warehouse.fact_transaction
    with warehouse.writing_facts():
        candidate_dates = (
            None
            if invoice_dates is None
            else warehouse.files_billing(is_in_dates("day", invoice_dates))
        )
        if not table.has_files(candidate_dates):
            return []
        rates = warehouse.rates_snapshot()
        rates = rates.selectExpr(
            "exchange AS alpha_code", "file_date AS day", "id AS due"
        )

        def join_current_rates(dates: Collection[date] | None) -> DataFrame:
            return warehouse.unpriced_facts(dates).join(
                rates, ["alpha_code", "day"], "left"
            )

        outdated = join_current_rates(candidate_dates).filter(
            "fx_rate_id IS DISTINCT FROM due"
        )
        if dates := collect_distinct_dates(outdated, "file_date"):
            relinked = join_current_rates(dates).withColumn("fx_rate_id", col("due"))
            relinked = relinked.select(*table.schema.names).hint(
                "rebalance", "file_date"
            )
            # Spark cannot split a skewed date more finely than its input partitions.
            with small_scans(warehouse.spark):
                table.replace(relinked, dates)
        return dates


def reset_deliveries(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Clear deliveries for dates reverting to their original files, so re-sends can be reapplied."""
    deliveries = warehouse.deliveries
    if deliveries.exists():
        deliveries.replace_where(deliveries.no_rows(), is_in_dates("file_date", dates))


def assign_fact_ids(
    batch: LineBatch,
    line_offsets: Mapping[date, int],
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Assign each valid line its first fact ``id`` and partition for writing in a single shuffle.

    Each file date is split into small shards by hashing the line values. Line numbers start at
    ``line_offsets``, are allocated round-robin across shards and follow value order within a shard.
    Duplicate lines share a shard, overflowing in chunks to subsequent shards if they exceed its size.

    Each task gets an equal-sized range of consecutive shards, so a high-volume date is spread over
    many tasks while a low-volume date stays in one file.
    """
    spark = batch.staged.sparkSession
    dates = batch.dates
    counts = batch.line_counts
    *date_offsets, total_lines = accumulate((counts[day] for day in dates), initial=0)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, ceil(total_lines / LINES_PER_TASK)
    )
    shard_plan = create_daily_counts_df(
        spark,
        "file_date",
        dates,
        _start=dict(zip(dates, date_offsets)),
        _shards={day: ceil(count / lines_per_shard) for day, count in counts.items()},
        _first=line_offsets,
    )
    shard_id = col("_shard")
    num_shards = col("_shards")
    task_id = (
        (col("_start") + shard_id * lines_per_shard) / max(total_lines, 1) * num_tasks
    )
    shard_window = Window.partitionBy("file_date", "_task", shard_id)
    row_index = (
        row_number().over(
            shard_window.orderBy("invoice_date", *LINE_RULES.names, "object_key")
        )
        - 1
    )
    line_number = col("_first") + row_index * num_shards + shard_id
    return (
        _chunk_duplicate_lines(batch, lines_per_shard)
        # Safe to broadcast: the plan has only one row per date.
        .join(broadcast(shard_plan), "file_date")
        .withColumn(
            "_shard",
            pmod(xxhash64(*LINE_RULES.names) % num_shards + col("_chunk"), num_shards),
        )
        .withColumn("_task", task_id.cast("int"))
        .repartitionById(num_tasks, "_task")
        .withColumn(
            "id", make_date_scoped_key(col("file_date"), line_number * IDS_PER_LINE)
        )
        .drop("_start", "_shards", "_first", "_chunk", "_shard", "_task")
    )


def _chunk_duplicate_lines(batch: LineBatch, chunk_size: int) -> DataFrame:
    """Salt valid lines with a ``_chunk`` index that increments from 0 every ``chunk_size`` copies.

    Duplicates share a timestamp, so only seconds with more than ``chunk_size`` lines need counting.
    """
    lines = batch.good_lines()
    join_keys = ["file_date", "invoice_date"]
    if batch.busiest_second <= chunk_size:
        return lines.withColumn("_chunk", lit(0))
    skewed_keys = materialize(
        batch.times.filter(col("count") > chunk_size).select(*join_keys), "busy-seconds"
    )
    chunks = (
        lines.join(skewed_keys, join_keys, "left_semi")
        .groupBy(*lines.columns)
        .count()
        .withColumn(
            "_chunk", expr(f"explode(sequence(0, (count - 1) DIV {chunk_size}))")
        )
        .repartition(ceil(sum(batch.line_counts.values()) / LINES_PER_TASK) or 1)
    )
    copy_index = expr(
        f"explode(sequence(1, least({chunk_size}, count - _chunk * {chunk_size})))"
    )
    unskewed_lines = lines.join(skewed_keys, join_keys, "left_anti").withColumn(
        "_chunk", lit(0)
    )
    return unskewed_lines.unionByName(
        chunks.withColumn("_copy", copy_index).drop("count", "_copy")
    )


def _build_new_facts(
    warehouse: Warehouse, batch: LineBatch, line_offsets: Mapping[date, int]
) -> DataFrame:
    """Build the batch's facts, updating ``billed_days`` first so partition pruning misses none."""
    billed_days = batch.times.selectExpr(
        "file_date", "date(invoice_date) AS day"
    ).distinct()
    lines, lookups, _ = run_concurrently(
        warehouse.spark,
        lambda: assign_fact_ids(batch, line_offsets),
        lambda: warehouse.lookups(batch.days),
        lambda: warehouse.billed_days.insert_missing(billed_days, billed_days.columns),
    )
    return _join_dimension_keys(lines, *lookups)


def _join_dimension_keys(
    lines: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    country_row_index = coalesce("country_place", lit(0))
    overflow_error = raise_error(
        f"The list has more than {IDS_PER_LINE} rows for one country."
    )
    id_offset = (
        when(country_row_index < IDS_PER_LINE, country_row_index).otherwise(
            overflow_error
        )
        * MAX_CALENDAR_DAYS
    )
    facts = build_facts(with_derived_columns(lines), countries, rates)
    return facts.withColumn("id", col("id") + id_offset)


def _facts_to_lines(facts: DataFrame) -> DataFrame:
    return facts.filter(~col("is_extra")).drop("country_id", "fx_rate_id", "is_extra")


def _get_next_line_numbers(facts: DataFrame) -> dict[date, int]:
    max_ids = facts.groupBy("file_date").agg(F.max("id")).collect()
    return {
        day: extract_key_sequence(max_id) // IDS_PER_LINE + 1 for day, max_id in max_ids
    }
