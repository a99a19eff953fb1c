"""Tests that later runs keep a populated warehouse consistent. Lines and rates are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    COUNTRIES,
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    data_files,
    create_feed,
    frame,
    line,
    make_fx_response,
    rows,
    create_raw_lines_df,
    values,
)
from tillstar.functions.calendar import DateRange, utc_now
from tillstar.model.lines import LINE_RULES
from tillstar.plans import bulk, compaction, corrections, runs, summary
from tillstar.plans.runs import LoadRun
from tillstar.quality import DataQualityError
from tillstar.quality.has_rows import check_stored_rows
from tillstar.quality.keys import with_foreign_key_mismatches
from tillstar.reports.transactions import warehouse_report
from tillstar.warehouse.batches import LineBatch
from tillstar.warehouse.facts import assign_fact_ids, relink_rates
from tillstar.warehouse.staging import get_retained_staging
from tillstar.warehouse.store import Warehouse

APRIL, MAY = date(2010, 4, 1), date(2010, 5, 1)


def apply_corrected_rates(warehouse: Warehouse, delivery_id: int, **rates: str) -> None:
    resent_rates = [
        (code, "GBP", rate, *[str(MONDAY)] * 2, delivery_id)
        for code, rate in rates.items()
    ]
    resent_rates = frame(warehouse.spark, "resent_rates", resent_rates)
    column_mapping = {"exchange_code": "exchange", "rate_date": "date"}
    corrections.apply_rate_corrections(
        warehouse, resent_rates.withColumnsRenamed(column_mapping)
    )


def find_mismatched_keys(warehouse: Warehouse) -> list[str]:
    return values(
        with_foreign_key_mismatches(warehouse, warehouse.facts()),
        "explode(misdirected)",
    )


def test_fact_ids_for_large_day_are_independent_of_partitioning(spark):
    lines_df = spark.range(60_000).select("id", *map(lit, line()))
    lines_df = lines_df.toDF("n", *LINE_RULES.names, "file_date")
    lines_df = lines_df.withColumn(
        "invoice_id", expr("string(if(n % 2 = 0, 0, n DIV 4))")
    ).drop("n")

    def compute_digest(df: DataFrame) -> tuple:
        with_ids_df = assign_fact_ids(LineBatch.of(df), {})
        return rows(
            with_ids_df, "count(DISTINCT id)", "bit_xor(xxhash64(id, invoice_id))"
        )[0]

    assert (
        compute_digest(lines_df.coalesce(1))
        == compute_digest(lines_df.repartition(7))
        == (60_000, compute_digest(lines_df)[1])
    )


def test_counting_duplicates_for_skewed_timestamp_preserves_ids(spark):
    batch = LineBatch.of(
        create_raw_lines_df(spark, *(line(invoice_id=str(n // 2)) for n in range(40)))
    )
    with_skew_handling, without_skew_handling = (
        rows(assign_fact_ids(variant, {}, lines_per_shard=5), "id", "invoice_id")
        for variant in (batch, replace(batch, busiest_second=0))
    )
    assert with_skew_handling == without_skew_handling


def test_country_list_change_rekeys_existing_facts_and_replay_preserves_ids(
    spark, warehouse
):
    feed = create_feed(spark, line(MONDAY), line(MONDAY, invoice_id="2"), line(TUESDAY))
    new_countries = [
        ("ALAND", "Pound", "GBP", "826", "2"),
        ("NORLAND", "Pound", "GBP", "826", "2"),
    ]
    updated_feed = replace(
        feed, countries=frame(spark, "country_list", new_countries + COUNTRIES)
    )
    runs.load_date(LoadRun(warehouse), feed, MONDAY)
    runs.load_date(LoadRun(warehouse), updated_feed, TUESDAY)
    assert rows(
        warehouse.facts([MONDAY]), "invoice_id", "local_currency", "local_amount"
    ) == [
        (invoice_id, *currency_amount)
        for invoice_id in "12"
        for currency_amount in (("GBP", 3), ("NOR", 30))
    ]
    assert find_mismatched_keys(warehouse) == []

    facts_before = rows(warehouse.fact_transaction.read().drop("extracted_at"))
    country_files = data_files(warehouse.dim_country.folder.path)
    runs.load_date(LoadRun(warehouse), updated_feed, MONDAY)
    assert rows(warehouse.fact_transaction.read().drop("extracted_at")) == facts_before
    assert data_files(warehouse.dim_country.folder.path) == country_files

    shifted_ids_df = warehouse.dim_country.snapshot().withColumn("id", col("id") + 2)
    warehouse.dim_country.replace(shifted_ids_df)
    assert "country_id" in find_mismatched_keys(warehouse)


def test_rate_corrections_persist_across_loads_and_replays(spark, warehouse):
    feed = create_feed(spark, line(MONDAY, country="Twinland"), line(TUESDAY))
    runs.load_date(LoadRun(warehouse), feed, MONDAY)
    apply_corrected_rates(warehouse, 2, NOR="4", TWI="5")
    apply_corrected_rates(warehouse, 1, NOR="9")
    responses_df = frame(
        spark, "fx_responses", [make_fx_response(7, MONDAY, GBP=2, NOR=10)]
    )

    runs.load_range(
        LoadRun(warehouse), replace(feed, responses=responses_df), TUESDAY, TUESDAY
    )
    assert rows(warehouse.rates(), "exchange", "rates") == [
        ("GBP", 1),
        ("NOR", 4),
        ("TWI", 5),
    ]
    runs.load_range(
        LoadRun(warehouse), replace(feed, responses=responses_df), MONDAY, MONDAY
    )
    assert rows(warehouse.rates(), "exchange", "rates") == [
        ("GBP", 2),
        ("NOR", 4),
        ("TWI", 5),
    ]
    assert values(warehouse.facts([MONDAY]), "local_amount") == [12, 15]
    assert find_mismatched_keys(warehouse) == []


def test_alias_links_rates_to_existing_and_new_lines_without_changing_other_facts(
    spark, warehouse
):
    spellings = "Twin Land", "twin land ", "Norland", None
    bulk.run_full_load(
        warehouse, create_feed(spark, *(line(country=name) for name in spellings))
    )
    unaffected_filter = "country IS DISTINCT FROM 'Twin Land'"
    facts_before = rows(warehouse.fact_transaction.read().filter(unaffected_filter))

    def apply_aliases(*aliases: tuple[str, str]) -> list[tuple]:
        corrections.apply_aliases(
            warehouse, spark.createDataFrame(aliases, ["market", "entity"])
        )
        return rows(warehouse.fact_transaction.read())

    alias_rows = ("twin LAND", "TWINLAND"), ("Norland", "HOMELAND")
    assert apply_aliases(*alias_rows) == apply_aliases(*alias_rows)
    assert (
        rows(warehouse.fact_transaction.read().filter(unaffected_filter))
        == facts_before
    )
    bulk.append_lines(
        warehouse, create_raw_lines_df(spark, line(country="Twin Land")), "later"
    )
    assert values(warehouse.facts().filter(f"NOT ({unaffected_filter})"), "rates") == [
        None,
        None,
        10,
        10,
    ]
    assert values(warehouse.facts(), "count(DISTINCT id)") == [
        7
    ] and not find_mismatched_keys(warehouse)
    with pytest.raises(ValueError, match="more than one"):
        apply_aliases(("x", "NORLAND"), ("X", "HOMELAND"))


def test_retry_loads_corrected_dates_and_retains_only_latest_failure(spark, warehouse):
    invalid_lines = line(TUESDAY, price="n/a"), line(WEDNESDAY, price="n/a")
    runs.load_range(
        LoadRun(warehouse),
        create_feed(spark, line(MONDAY), *invalid_lines),
        MONDAY,
        THURSDAY,
    )
    resent_lines = [
        line(MONDAY, quantity="9"),
        line(TUESDAY),
        line(WEDNESDAY, price="?"),
        line(THURSDAY),
    ]
    resent_lines = frame(
        spark, "resent_lines", [(*record, 5) for record in resent_lines]
    )

    assert runs.retry_from_resent(LoadRun(warehouse), resent_lines) == [
        TUESDAY,
        WEDNESDAY,
        THURSDAY,
    ]
    assert runs.retry_from_resent(LoadRun(warehouse), resent_lines) == []
    fact_rows = rows(warehouse.facts(), "file_date", "quantity")
    assert fact_rows == [(MONDAY, 2), (TUESDAY, 2), (THURSDAY, 2)]
    assert rows(get_retained_staging(warehouse).read(), "file_date", "price") == [
        (WEDNESDAY, "?")
    ]
    assert warehouse.folder.matching("staging/*") == ["staging/held"]
    assert rows(warehouse.deliveries.read()) == [(TUESDAY, 5), (THURSDAY, 5)]


def test_detects_missing_rows_and_reloads_only_affected_dates(spark, warehouse):
    feed = create_feed(spark, line(MONDAY), line(TUESDAY))
    dates = DateRange(MONDAY, WEDNESDAY)
    runs.load_range(LoadRun(warehouse), feed, dates.first, dates.last)
    facts = warehouse.fact_transaction
    facts.replace(facts.no_rows(), only=[TUESDAY])
    untouched_files = facts.data_files([MONDAY])

    with pytest.raises(
        DataQualityError, match=f"fact_transaction got no rows on {TUESDAY}$"
    ):
        check_stored_rows(warehouse, dates, enforce=True)
    checks_df = check_stored_rows(warehouse, dates)
    assert runs.reload_failed(LoadRun(warehouse), feed, checks_df) == [TUESDAY]
    check_stored_rows(warehouse, dates, enforce=True)
    assert facts.data_files([MONDAY]) == untouched_files


def test_date_scoped_jobs_read_only_partitions_with_matching_invoice_dates(
    spark, warehouse, monkeypatch
):
    early_line, late_line = (
        line(day, invoice_date=f"{TUESDAY} 09:00") for day in (MONDAY, MAY)
    )
    feed = create_feed(
        spark, early_line, line(TUESDAY), line(THURSDAY), line(APRIL), late_line
    )
    bulk.run_full_load(warehouse, feed)
    original_read = warehouse.fact_transaction.read
    scanned_partitions = set()

    def spy_read(only=None) -> DataFrame:
        scanned_partitions.update(
            path.split("file_date=")[1][:10]
            for path in original_read(only).inputFiles()
        )
        return original_read(only)

    monkeypatch.setattr(warehouse.fact_transaction, "read", spy_read)
    table = warehouse.table(summary.REVENUE_SUMMARY)
    assert warehouse_report(warehouse, TUESDAY, WEDNESDAY).count() == 3
    assert relink_rates(warehouse, [TUESDAY]) == []
    summary.refresh_summary(table, warehouse, [MAY], utc_now())
    assert rows(table.read(), "day", "fact_rows") == [(TUESDAY, 3)]
    assert scanned_partitions == {str(MONDAY), str(TUESDAY), str(MAY)}


def test_report_rejects_stale_month_and_compaction_rewrites_only_that_month(
    spark, warehouse
):
    bulk.run_full_load(warehouse, create_feed(spark, line(MONDAY), line(APRIL)))
    assert compaction.compact_facts(warehouse) == [MONDAY, APRIL]
    bulk.append_lines(
        warehouse,
        create_raw_lines_df(spark, line(MAY, invoice_date=str(MONDAY))),
        "late",
    )

    with pytest.raises(compaction.StaleCompactionError, match="2010-03"):
        warehouse_report(warehouse, MONDAY, APRIL, compacted=True)
    assert compaction.compact_facts(warehouse) == [MONDAY]
    assert warehouse_report(warehouse, MONDAY, APRIL, compacted=True).count() == 2
