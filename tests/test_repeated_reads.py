"""Tests that jobs avoid redundant reads. All lines, including invalid ones, are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.support import (
    COUNTRIES,
    MONDAY,
    TUESDAY,
    assert_matches_sql,
    create_feed,
    line,
    make_fx_response,
    rows,
    values,
    write_extracts,
)
from tillstar.plain_sql import to_plain_sql
from tillstar.plans import queries, runs
from tillstar.plans.queries import PEAK_DAY, PEAK_MONTH
from tillstar.session import divided_scans, materialize
from tillstar.warehouse.staging import get_retained_staging

NEXT_YEAR = date(2011, 2, 1)
EDGE_CASE_LINES = [
    line(day, **overrides)
    for day in (MONDAY, PEAK_DAY, NEXT_YEAR)
    for overrides in ({}, {}, {"country": None, "price": None}, {"invoice_date": None})
]


def write_edge_case_extracts(folder, countries=COUNTRIES) -> str:
    tables = {
        "transaction_lines": EDGE_CASE_LINES,
        "country_list": countries,
        "country_list_next": countries,
        "fx_responses": [make_fx_response(1, PEAK_DAY, NOR=10)],
    }
    return write_extracts(folder, tables)


def test_materializes_only_replayed_ids_and_detects_changes_on_any_date(
    spark, tmp_path, monkeypatch
):
    original_load_range = runs.load_range
    materialized_counts = {}

    def load_and_negate_ids(run, feed, first, last):
        original_load_range(run, feed, first, last)
        if first == PEAK_MONTH.first:
            facts = run.warehouse.fact_transaction
            dates = [MONDAY, PEAK_DAY]
            facts.replace(facts.read(dates).withColumn("id", -col("id")), only=dates)

    def count_and_materialize(df, label):
        materialized_counts[label] = df.count()
        return materialize(df, label)

    monkeypatch.setattr(runs, "load_range", load_and_negate_ids)
    monkeypatch.setattr(queries, "materialize", count_and_materialize)
    by_month = queries.extend_warehouse(
        spark, write_edge_case_extracts(tmp_path)
    ).groupBy("month")
    monthly_totals = rows(by_month.sum("fact_rows", "changed_ids"))
    assert monthly_totals == [
        (MONDAY, 3, 3),
        (PEAK_MONTH.first, 3, 3),
        (NEXT_YEAR, 3, 0),
    ]
    assert materialized_counts == {"ids": 3}


def test_replay_with_empty_country_list_preserves_ids(spark, tmp_path):
    folder = write_edge_case_extracts(tmp_path, countries=[])
    query = queries.extend_warehouse
    assert_matches_sql(query(spark, folder), folder, to_plain_sql(query))


def test_parallel_runs_read_each_line_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines = [
        *EDGE_CASE_LINES,
        line(TUESDAY),
        line(TUESDAY),
        line(TUESDAY, country=None, price=None),
    ]
    feed = create_feed(spark, *lines, delivered=[MONDAY, TUESDAY, NEXT_YEAR])
    feed = replace(
        feed, lines=feed.lines.coalesce(1).mapInArrow(count_rows, feed.lines.schema)
    )
    runs.load_in_parallel(
        warehouse, feed.without_lookups(), [[MONDAY], [TUESDAY], [PEAK_DAY]]
    )

    assert rows_read.value == len(lines)
    log_rows = rows(warehouse.load_log.read(), "attempt", "status", "staged_lines")
    assert log_rows == [(1, "failed", 4), (2, "loaded", 3), (3, "skipped", 0)]
    assert values(warehouse.fact_transaction.read(), "file_date") == [TUESDAY] * 3
    assert values(warehouse.quarantined_lines.read(), "file_date") == [MONDAY]
    assert values(get_retained_staging(warehouse).read(), "file_date") == [MONDAY] * 4
    assert warehouse.folder.matching("staging/*") == ["staging/held"]


def test_corrupt_partition_fails_only_its_own_run(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = create_feed(spark, line(MONDAY), line(TUESDAY)).without_lookups()
    source_dir = tmp_path / "lines"
    feed.lines.write.partitionBy("file_date").parquet(str(source_dir))
    # Simulate a corrupt Parquet file.
    (source_dir / f"file_date={TUESDAY}" / "part-broken.parquet").write_text(
        "not a Parquet file"
    )
    feed = replace(
        feed, lines=spark.read.schema(feed.lines.schema).parquet(str(source_dir))
    )
    monkeypatch.setattr(runs.RetryPolicy, "__call__", lambda _, step: step())

    with pytest.raises(Exception, match="part-broken"):
        runs.load_in_parallel(warehouse, feed, [[MONDAY], [TUESDAY]])
    assert rows(warehouse.load_log.read(), "run_date", "status") == [(MONDAY, "loaded")]


def test_divided_scans_use_smaller_partitions_than_session_config(spark):
    df = materialize(
        spark.range(500_000, numPartitions=1).select(xxhash64("id")), "noise"
    )
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "200k")
    try:
        with divided_scans(df, 4):
            assert df.select("*").rdd.getNumPartitions() >= 4 * 19
    finally:
        spark.conf.unset(key)


def test_fact_counts_come_from_fact_table_not_load_log(spark, warehouse):
    assert warehouse.logged_facts() == 0
    run = runs.LoadRun(warehouse, runs.BadLines.SET_ASIDE)
    run.load(create_feed(spark, *EDGE_CASE_LINES).without_lookups(), [MONDAY])
    warehouse.fact_transaction.append(warehouse.fact_transaction.snapshot())

    logged_count = warehouse.logged_facts()
    counts_df = warehouse.summarized(warehouse.fact_tallies(logged_count), logged_count)
    assert (logged_count, rows(counts_df, "fact_rows", "distinct_ids")) == (3, [(6, 3)])
