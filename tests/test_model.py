"""Test lines, countries, rates and facts on synthetic rows against hand-calculated results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_feed,
    frame,
    line,
    rows,
    create_raw_lines_df,
    values,
)
from tillstar.model.countries import build_country_dimension
from tillstar.model.facts import build_facts
from tillstar.model.lines import LINE_RULES, good_lines, prefilter_by_billing_time
from tillstar.model.rates import build_rate_dimension, rate_id, resolve_rate_corrections
from tillstar.reports.transactions import transaction_report
from tillstar.sources.responses import get_current_responses, explode_rate_entries


def facts_of(spark, *lines, crown=None):
    feed = create_feed(spark, *lines)
    rates_df = build_rate_dimension(
        explode_rate_entries(get_current_responses(feed.responses))
    )
    if crown:
        rates_df = rates_df.withColumn("rates", lit(crown).cast("decimal(18,10)"))
    return build_facts(
        good_lines(feed.lines), build_country_dimension(feed.countries), rates_df
    )


def test_line_is_parsed_or_quarantined_with_all_invalid_columns(spark):
    staged_df = create_raw_lines_df(
        spark,
        line(description=" MUG ", quantity="\t", price="6.955", customer_id="30114.0"),
        line(quantity="12.0", price="NaN", country=" "),
        line(invoice_date=" ", description="x" * 256),
    )
    billed_at = datetime(2010, 3, 1, 10)
    assert rows(LINE_RULES.good(staged_df)) == [
        (
            "1",
            "MUG",
            " MUG ",
            None,
            billed_at,
            Decimal("6.96"),
            30114,
            "Norland",
            MONDAY,
        )
    ]
    assert rows(
        LINE_RULES.bad(staged_df),
        "bad_columns",
        "length(description)",
        "price",
        "country",
    ) == [
        ("description,invoice_date", 256, "1.50", "Norland"),
        ("quantity,price", 8, "NaN", None),
    ]


def test_country_ids_are_deterministic_regardless_of_input_order(spark):
    countries = [
        (" ", "None", "XXX", "1", "2"),
        ("B", "Zed", "AAA", "10", "2"),
        ("B", "Zed", "AAA", "9", "2"),
        ("B", "Abe", None, "1", "2"),
        ("A", "Abe", "AAA", "1", "N.A."),
        *[("a", "Abe", "AAA", "036", "")] * 2,
    ]
    for records in (countries, countries[::-1]):
        dim_country_df = build_country_dimension(frame(spark, "country_list", records))
        assert rows(dim_country_df, "id", "entity", "numeric_code") == [
            (1, "B", 9),
            (2, "B", 10),
            (3, "B", 1),
            (4, "a", 36),
            (5, "a", 36),
            (6, None, 1),
        ]


def test_line_produces_one_fact_per_currency_at_invoice_date_rate(spark):
    facts_df = facts_of(
        spark,
        line(invoice_id="twin", country="twinLAND"),
        line(invoice_id="padded", country=" Norland"),
        line(TUESDAY, invoice_id="late", invoice_date=str(MONDAY)),
        line(WEDNESDAY, invoice_id="unquoted"),
    )
    actual = rows(
        facts_df,
        "invoice_id",
        "country_id",
        "is_extra",
        "local_currency",
        "local_amount",
    )
    assert actual == [
        ("late", 2, False, "NOR", 30),
        ("padded", None, False, None, None),
        ("twin", 3, False, "NOR", 30),
        ("twin", 4, True, None, None),
        ("unquoted", 2, False, None, None),
    ]


def test_report_excludes_end_date_and_rounds_totals_once(spark):
    facts_df = facts_of(
        spark,
        line(invoice_date=f"{MONDAY} 00:00", price="0.10", quantity="-100"),
        line(invoice_date=f"{TUESDAY} 00:00"),
        line(country="Nowhere"),
        crown="1.2345",
    )
    report_df = transaction_report(facts_df, MONDAY, TUESDAY)
    assert rows(
        report_df, "local_unit_price", "total_base_price", "total_local_price"
    ) == [(Decimal("0.12"), Decimal("-10.00"), Decimal("-12.35"))]


def test_billing_time_prefilter_handles_all_timestamp_formats(spark):
    included = [f"  {MONDAY} 23:59", f"{MONDAY}", f"{MONDAY}T00:00 "]
    excluded = [f"{TUESDAY}", "2010-02-28 23:59:59"]
    staged_df = create_raw_lines_df(
        spark, *(line(invoice_date=ts) for ts in included + excluded)
    )
    assert (
        values(prefilter_by_billing_time(staged_df, MONDAY, TUESDAY), "invoice_date")
        == included
    )


def test_rate_id_is_unique_per_currency_and_date(spark):
    codes = [
        "A",
        "\0A",
        "A\0",
        "a",
        " A",
        "AAA",
        "é",
        "éé",
        "€€€",
        "\N{WRAPPED PRESENT}" * 3,
    ]
    keys = [(code, day) for code in codes for day in (MONDAY, TUESDAY)]
    source_df = spark.createDataFrame(keys, "exchange string, file_date date")
    ids = rows(source_df.select(rate_id(col("exchange"), col("file_date"))))
    assert len(set(ids)) == len(keys) and ids[0] >= (0,)


def test_rate_corrections_prefer_latest_valid_delivery_then_highest_rate_then_latest_date(
    spark,
):
    candidates = [
        ("AAA", "9", MONDAY, 1),
        ("AAA", " ", MONDAY, 2),
        ("AAA", "n/a", MONDAY, 3),
        ("BBB", None, WEDNESDAY, 1),
        ("BBB", "-1", MONDAY, 1),
        ("BBB", "-1.0", TUESDAY, 1),
    ]
    resent_df = spark.createDataFrame(
        [
            (code, "GBP", rate, str(day), str(MONDAY), version)
            for code, rate, day, version in candidates
        ],
        ["exchange", "base", "rates", "date", "file_date", "delivery_id"],
    )
    resolved_rates = rows(
        resolve_rate_corrections(resent_df), "exchange", "rates", "date"
    )
    assert resolved_rates == [("AAA", None, MONDAY), ("BBB", -1, TUESDAY)]
