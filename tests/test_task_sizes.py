"""Tests that task sizes stay bounded as the input grows. All lines are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import broadcast, concat, format_string, lit, sha2

from tests.support import (
    MONDAY,
    create_feed,
    line,
    max_tasks_per_stage,
    rows,
    create_raw_lines_df,
    write_extracts,
)
from tillstar import session
from tillstar.functions.calendar import DateRange, utc_now
from tillstar.operators import partners
from tillstar.plans import bulk, compaction, queries, runs
from tillstar.plans.feed import Feed
from tillstar.quality.has_rows import check_stored_rows
from tillstar.quality.keys import count_constraint_violations
from tillstar.session import default_setting, materialize
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.dimensions import merge_dates
from tillstar.warehouse.facts import assign_fact_ids, rekey_facts
from tillstar.warehouse.staging import Staging, get_retained_staging

SAME_TIMESTAMP_LINES = [line(invoice_id=str(n)) for n in range(600)]
TWO_MONTHS = DateRange(MONDAY, MONDAY + timedelta(59))
LATE_LINES = [
    line(day, invoice_date=f"{MONDAY} 10:00:00") for day in TWO_MONTHS.dates()
] * 10


@pytest.fixture
def bulky_day(spark):
    """Yield over 20 MB of lines for one day, scanned as if no cores were free for extra tasks."""
    padding = concat(*(sha2(format_string(f"%d-{n}", "id"), 256) for n in range(3)))
    lines_df = spark.range(120_000, numPartitions=8).crossJoin(
        broadcast(create_raw_lines_df(spark, line()))
    )
    with default_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield materialize(
            lines_df.withColumn("description", padding).drop("id"), "bulky"
        )


def test_assign_fact_ids_handles_at_most_500k_lines_per_task(spark):
    num_tasks = 10 * spark.sparkContext.defaultParallelism
    batch = replace(
        LineBatch.of(create_raw_lines_df(spark, line())),
        line_counts={MONDAY: num_tasks * 500_000},
    )
    assert assign_fact_ids(batch, {}).rdd.getNumPartitions() >= num_tasks


def test_compaction_tasks_scale_with_row_count(spark, warehouse, monkeypatch):
    bulk.run_full_load(
        warehouse, create_feed(spark, *(line(invoice_id=str(n)) for n in range(200)))
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr("tillstar.tables._SMALLEST_TASK", "tillstar.test.unused")
    with (
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", "10000"
        ),
    ):
        compaction.compact_facts(warehouse)
    assert len(warehouse.fact_by_month.data_files()) == 20
    assert warehouse.fact_by_month.read().count() == 200


def test_rekey_facts_uses_small_partitions(spark, warehouse, bulky_day, monkeypatch):
    monkeypatch.setattr("tillstar.warehouse.facts.LINES_PER_TASK", 15_000)
    bulk.run_full_load(warehouse, replace(create_feed(spark), lines=bulky_day))
    rekey_facts(warehouse, warehouse.countries())
    assert len(warehouse.fact_transaction.data_files()) >= 3
    assert warehouse.fact_transaction.read().count() == bulky_day.count()


def test_stage_lines_uses_small_partitions(warehouse, bulky_day):
    staging = Staging(warehouse)
    assert staging.stage_lines(bulky_day, [MONDAY]).count() == bulky_day.count()
    assert len(staging.lines.data_files()) >= 3


def test_retained_staging_for_failed_date_uses_small_partitions(warehouse, bulky_day):
    runs.load_date(
        runs.LoadRun(warehouse), Feed(bulky_day.withColumn("price", lit("?"))), MONDAY
    )
    assert len(get_retained_staging(warehouse).data_files()) >= 3
    assert get_retained_staging(warehouse).read().count() == bulky_day.count()


def test_basket_pairing_tasks_scale_with_pair_count(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        if label == "near":
            df.explain()
        return materialize(df, label)

    monkeypatch.setattr(partners, "materialize", explain_and_materialize)
    monkeypatch.setattr(partners, "PAIRS_PER_TASK", 10)
    items_df = spark.range(150).selectExpr("id DIV 3 AS basket", "id % 3 AS item")
    top_pairs = rows(
        partners.top_cooccurring_items(items_df, 1), "item", "other", "shared"
    )
    assert top_pairs == [(0, 1, 50), (1, 0, 50), (2, 0, 50)]
    assert re.search(r"hashpartitioning\(basket#\w+, 30\)", capsys.readouterr().out)


def test_constraint_check_tasks_scale_with_fact_count(spark, warehouse):
    bulk.run_full_load(warehouse, create_feed(spark, *SAME_TIMESTAMP_LINES))
    assert (
        max_tasks_per_stage(
            spark, lambda: count_constraint_violations(warehouse).collect()
        )
        >= 50
    )


def test_line_timestamp_aggregation_uses_small_partitions(spark, bulky_day):
    assert max_tasks_per_stage(spark, lambda: LineBatch.of(bulky_day)) >= 3


def test_stored_row_check_tasks_scale_with_fact_count(spark, warehouse):
    bulk.run_full_load(warehouse, create_feed(spark, *LATE_LINES))
    assert (
        max_tasks_per_stage(spark, lambda: check_stored_rows(warehouse, TWO_MONTHS))
        >= 30
    )


def test_replay_id_counting_tasks_scale_with_row_count(spark, tmp_path):
    folder = write_extracts(tmp_path, {"transaction_lines": SAME_TIMESTAMP_LINES})
    assert (
        max_tasks_per_stage(
            spark, lambda: queries.replay_dates(spark, folder).collect()
        )
        >= 50
    )


def test_relinking_late_arriving_rates_uses_small_partitions(
    spark, warehouse, bulky_day, monkeypatch
):
    monkeypatch.setattr("tillstar.warehouse.facts.LINES_PER_TASK", 15_000)
    bulk.run_full_load(
        warehouse, replace(create_feed(spark), lines=bulky_day, responses=None)
    )
    bulk.load_lookups(warehouse, create_feed(spark))
    assert len(warehouse.fact_transaction.data_files()) >= 3
    assert warehouse.facts().filter("rates = 10").count() == bulky_day.count()


def test_append_id_comparison_tasks_scale_with_row_count(spark, tmp_path):
    folder = write_extracts(
        tmp_path, {"resent_lines": [(*record, 1) for record in SAME_TIMESTAMP_LINES]}
    )
    assert (
        max_tasks_per_stage(spark, lambda: queries.append_load(spark, folder).collect())
        >= 50
    )


def test_load_validation_tasks_scale_with_line_count(spark, warehouse):
    run = runs.LoadRun(warehouse)
    feed = create_feed(spark, *LATE_LINES)
    assert max_tasks_per_stage(spark, lambda: run.load(feed, TWO_MONTHS.dates())) >= 30


def test_merge_dates_tasks_scale_with_line_count(spark, warehouse):
    timestamps = (f"{MONDAY} 10:{n // 60:02}:{n % 60:02}" for n in range(600))
    batch = LineBatch.of(
        create_raw_lines_df(spark, *(line(invoice_date=ts) for ts in timestamps))
    )
    assert (
        max_tasks_per_stage(spark, lambda: merge_dates(warehouse, batch, utc_now()))
        >= 50
    )
    assert warehouse.dim_date.read().count() == 600


def test_skewed_timestamp_is_aggregated_before_join_and_duplicates_are_counted(
    spark, warehouse, capsys
):
    bulk.run_full_load(warehouse, create_feed(spark, *SAME_TIMESTAMP_LINES))
    for table in (warehouse.dim_date, warehouse.fact_transaction):
        table.append(table.snapshot())
    counts_df = warehouse.fact_tallies()
    assert rows(counts_df, "fact_rows", "distinct_ids", "joined_rows") == [
        (1200, 600, 2400)
    ]
    counts_df.explain()
    plan_below_join = capsys.readouterr().out.partition("Join [date_id")[2]
    assert re.search(r"keys=\[file_date#\w+, date_id#\w+\]", plan_below_join)
