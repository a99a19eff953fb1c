"""Test scheduled and direct loads, including warehouse state after failures, replays and restarts.

All transaction lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by

from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    data_files,
    create_feed,
    line,
    rows,
    create_raw_lines_df,
    values,
)
from tillstar.plans import bulk, runs, sql_load
from tillstar.plans.runs import BadLines, LoadRun, RetryPolicy
from tillstar.warehouse.catalog import scratch_schema
from tillstar.warehouse.staging import get_retained_staging
from tillstar.warehouse.store import Warehouse

EXTRACTED_AT = datetime(2010, 3, 5, 7)


def snapshot_tables(warehouse: Warehouse) -> list[list[tuple]]:
    return [
        rows(table.read().drop("extracted_at")) for table in warehouse.model_tables()
    ]


def staged_dates(warehouse: Warehouse) -> list[str]:
    partition_dirs = Path(warehouse.folder.path).glob(
        "staging/*/staged_lines/file_date=*"
    )
    return sorted(path.name.removeprefix("file_date=") for path in partition_dirs)


def test_daily_run_loads_only_its_date_with_one_extraction_timestamp(spark, warehouse):
    late_line = line(TUESDAY, invoice_id="late", invoice_date=f"{MONDAY} 09:00")
    feed = create_feed(spark, line(MONDAY), line(TUESDAY), late_line)
    outcome_df = runs.load_date(
        LoadRun(warehouse, extracted_at=EXTRACTED_AT), feed, TUESDAY
    )

    assert rows(outcome_df, "run_date", "status", "failed_checks") == [
        (TUESDAY, "loaded", [])
    ]
    assert rows(warehouse.facts(), "invoice_id", "rates") == [("1", 11), ("late", None)]
    assert rows(warehouse.lake.rates(), "exchange", "rates") == [
        ("GBP", "1"),
        ("NOR", "11"),
    ]
    for table in warehouse.model_tables():
        assert set(values(table.read(), "extracted_at")) == {EXTRACTED_AT}
    assert staged_dates(warehouse) == []


def test_failed_file_loads_nothing_retains_staging_and_does_not_block_others(
    spark, warehouse
):
    lines = line(MONDAY), line(TUESDAY), line(TUESDAY, price="n/a"), line(THURSDAY)
    feed = create_feed(spark, *lines, delivered=[MONDAY, TUESDAY, WEDNESDAY])
    runs.load_range(LoadRun(warehouse), feed, MONDAY, THURSDAY)

    empty_tables = ["dim_date", "fact_transaction"]
    assert rows(
        warehouse.load_log.read(), "run_date", "status", "bad_lines", "failed_checks"
    ) == [
        (MONDAY, "loaded", 0, []),
        (TUESDAY, "failed", 1, empty_tables),
        (WEDNESDAY, "failed", 0, empty_tables),
        (THURSDAY, "skipped", 0, []),
    ]
    assert values(warehouse.facts(), "file_date") == [MONDAY]
    assert values(warehouse.dim_date.read(), "date") == [MONDAY]
    assert rows(warehouse.quarantined_lines.read(), "price", "bad_columns") == [
        ("n/a", "price")
    ]
    assert staged_dates(warehouse) == [str(TUESDAY)]


def test_replay_is_idempotent_and_failed_replay_leaves_tables_unchanged(
    spark, warehouse
):
    late_line = line(TUESDAY, invoice_date=f"{MONDAY} 10:00")
    feed = create_feed(spark, line(), line(), line(country="Twinland"), late_line)
    bulk.run_full_load(warehouse, feed)
    initial_snapshot = snapshot_tables(warehouse)

    runs.load_date(LoadRun(warehouse), feed, MONDAY)
    assert snapshot_tables(warehouse) == initial_snapshot
    runs.load_date(LoadRun(warehouse), create_feed(spark, line(quantity="two")), MONDAY)
    assert snapshot_tables(warehouse) == initial_snapshot
    assert rows(runs.get_latest_outcomes(warehouse), "attempt", "status") == [
        (2, "failed")
    ]


def test_daily_runs_link_early_arriving_lines_and_match_range_load(spark, warehouse):
    early_line = line(MONDAY, invoice_date=f"{TUESDAY} 10:00")
    feed = create_feed(
        spark, line(MONDAY), early_line, line(TUESDAY, invoice_date=f"{MONDAY} 10:00")
    )
    for day in (MONDAY, TUESDAY):
        runs.load_date(LoadRun(warehouse), feed, day)

    range_warehouse = Warehouse.scratch(spark)
    runs.load_range(LoadRun(range_warehouse), feed, MONDAY, TUESDAY)
    assert snapshot_tables(warehouse) == snapshot_tables(range_warehouse)


def test_resume_completes_interrupted_date_and_skips_completed_dates(
    spark, warehouse, monkeypatch
):
    feed = create_feed(spark, line(MONDAY), line(TUESDAY), line(TUESDAY, price="n/a"))
    original_replace_facts = runs.replace_facts

    def fail_on_tuesday(target, batch, dates, extracted_at):
        if TUESDAY in dates:
            raise OSError("The cluster is gone.")
        original_replace_facts(target, batch, dates, extracted_at)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(runs, "replace_facts", fail_on_tuesday)
        failing_run = LoadRun(
            warehouse, BadLines.SET_ASIDE, RetryPolicy(delay_seconds=0)
        )
        runs.resume(failing_run, feed, [MONDAY, TUESDAY], dates_per_step=1)
    completed_files = data_files(warehouse.fact_transaction.folder.path)
    assert values(warehouse.dim_date.read(), "date") == [MONDAY, TUESDAY]
    assert staged_dates(warehouse) == [str(TUESDAY)]

    restarted = Warehouse(spark, warehouse.folder.path)
    runs.resume(LoadRun(restarted, BadLines.SET_ASIDE), feed, [MONDAY, TUESDAY])
    assert rows(restarted.load_log.read(), "run_date", "attempt") == [
        (MONDAY, 1),
        (TUESDAY, 2),
    ]
    assert values(restarted.facts(), "file_date") == [MONDAY, TUESDAY]
    assert values(restarted.dim_date.read(), "date") == [MONDAY, TUESDAY]
    assert values(restarted.quarantined_lines.read(), "price") == ["n/a"]
    assert rows(get_retained_staging(restarted).read()) == []
    assert completed_files and completed_files < data_files(
        restarted.fact_transaction.folder.path
    )


def test_step_is_retried_at_most_three_times():
    def make_flaky_step(num_failures: int):
        divisors = iter([0] * num_failures + [1])
        return lambda: 1 / next(divisors)

    assert RetryPolicy(delay_seconds=0)(make_flaky_step(3)) == 1
    with pytest.raises(ZeroDivisionError):
        RetryPolicy(delay_seconds=0)(make_flaky_step(4))


def test_parallel_load_rejects_overlapping_dates(spark, warehouse):
    with pytest.raises(ValueError):
        runs.load_in_parallel(
            warehouse, create_feed(spark, line()), [[MONDAY], [TUESDAY, MONDAY]]
        )


def test_append_preserves_existing_rows_and_is_idempotent_per_batch(spark, warehouse):
    bulk.run_full_load(warehouse, create_feed(spark, line()))
    (existing_row,) = rows(warehouse.fact_transaction.read())
    for _ in range(2):
        bulk.append_lines(
            warehouse,
            create_raw_lines_df(spark, line(), line(), line(price="n/a")),
            "more",
        )
    bulk.append_lines(warehouse, None, "absent")

    assert existing_row in rows(warehouse.fact_transaction.read())
    assert rows(warehouse.facts(), "count(*)", "count(DISTINCT id)") == [(3, 3)]
    assert values(warehouse.quarantined_lines.read(), "batch") == ["more"]


def test_skewed_date_of_duplicate_lines_is_split_across_sorted_files(spark, warehouse):
    feed = create_feed(
        spark, line(MONDAY), line(TUESDAY, invoice_date=f"{TUESDAY} 11:00")
    )
    duplicates_df = spark.range(120_000, numPartitions=40).select(
        *map(lit, line(TUESDAY))
    )
    bulk.load_lookups(warehouse, feed)
    bulk.append_lines(warehouse, feed.lines.union(duplicates_df), "peak")

    facts_df = warehouse.fact_transaction.read()
    assert rows(facts_df, "count(*)", "count(DISTINCT id)") == [(120_002, 120_002)]
    file_stats_df = facts_df.groupBy("_metadata.file_path").agg(
        count("*").alias("facts"),
        (max_by("date_id", "_metadata.row_index") == F.max("date_id")).alias(
            "ends_last"
        ),
    )
    assert max(values(file_stats_df, "facts")) < 90_000
    assert all(values(file_stats_df, "ends_last"))


def test_sql_load_quotes_identifiers_and_preserves_other_braces(spark):
    statement = "INSERT INTO {schema}.{table} SELECT '{note}', :price"
    with scratch_schema(spark) as schema:
        spark.sql(
            f"CREATE TABLE {schema}.`order` (note string, price decimal(4,2)) USING parquet"
        )
        for price, truncate in ((1, False), (2, True), (3, False)):
            parameters = {"price": Decimal(price)}
            sql_load.load_table(spark, schema, "order", statement, truncate, parameters)
        assert rows(spark.table(f"{schema}.`order`")) == [("{note}", 2), ("{note}", 3)]
    assert not spark.catalog.databaseExists(schema)
