"""Test checks and reports against hand-calculated results on synthetic, fault-injected lines."""

from __future__ import annotations

from datetime import date, timedelta

from tests.support import (
    COUNTRIES,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    frame,
    line,
    rows,
    create_raw_lines_df,
)
from tillstar.model.countries import build_country_dimension
from tillstar.model.facts import with_country
from tillstar.model.lines import good_lines
from tillstar.quality import files, invoices, lookups
from tillstar.reports import revenue


def test_detects_duplicated_file_despite_extra_line(spark):
    def make_lines(day: date, count: int) -> list[tuple]:
        return [line(day, invoice_id=str(i)) for i in range(count)]

    duplicated = (make_lines(MONDAY, 19) + make_lines(MONDAY, 1)) * 2 + [
        line(MONDAY, invoice_id="added")
    ]
    valid = make_lines(TUESDAY, 10) + make_lines(TUESDAY, 3)
    lines_df = good_lines(
        create_raw_lines_df(spark, *duplicated, *valid, *make_lines(WEDNESDAY, 1) * 4)
    )
    assert rows(files.find_duplicated_files(lines_df)) == [
        (MONDAY, 2, 20, 0.95, 20, 60),
        (WEDNESDAY, 4, 1, 1.0, 3, 9),
    ]


def test_volume_check_flags_low_high_and_empty_files(spark):
    mondays = [MONDAY + timedelta(7 * week) for week in range(7)]
    row_counts = dict(zip(mondays, [10, 12, 8, 4, 21, 0, 9]))
    staged_df = create_raw_lines_df(
        spark, *(line(day) for day, n in row_counts.items() for _ in range(n))
    )
    manifest_df = create_raw_lines_df(spark, *map(line, mondays[3:]))
    assert [
        row[1:]
        for row in rows(files.check_volumes(staged_df, manifest_df).drop("ratio"))
    ] == [
        *((count, None, "unknown") for count in (10, 12, 8)),
        (4, 10, "low"),
        (21, 9, "high"),
        (0, 10, "empty"),
        (9, 9, "usual"),
    ]


def test_detects_number_gaps_across_all_invoice_types(spark):
    monday_lines = [
        line(invoice_id=invoice_id) for invoice_id in ("10", "C11", "11", "note")
    ]
    later_lines = line(TUESDAY, invoice_id="A14", price="n/a"), line(
        WEDNESDAY, invoice_id="16"
    )
    assert rows(
        invoices.find_number_gaps(
            create_raw_lines_df(spark, *monday_lines, *later_lines)
        )
    ) == [
        (12, 13, 2, MONDAY, TUESDAY),
        (15, 15, 1, TUESDAY, WEDNESDAY),
    ]


def test_reports_each_invoice_inconsistency(spark):
    second_lines = {
        "1": {"country": "NORLAND", "customer_id": "7"},
        "2": {"customer_id": None},
        "3": {"country": "Homeland", "invoice_date": str(TUESDAY)},
        "4": {"quantity": "-2"},
        "C5": {"quantity": "-2"},
    }
    lines = (
        line(invoice_id=n, **fields)
        for n, overrides in second_lines.items()
        for fields in ({}, overrides)
    )
    result_df = invoices.find_inconsistent_invoices(
        good_lines(create_raw_lines_df(spark, *lines))
    )
    expected = {"2": "customer_id", "3": "market,day", "4": "sign", "C5": "sign"}
    assert dict(rows(result_df, "invoice_id", "faults")) == expected


def test_join_fan_out_doubles_revenue_for_country_with_two_currencies(spark):
    lines_df = good_lines(
        create_raw_lines_df(spark, line(), *[line(country="Twinland")] * 3)
    )
    facts_df = with_country(
        lines_df, build_country_dimension(frame(spark, "country_list", COUNTRIES))
    )
    assert rows(lookups.find_fan_out_markets(facts_df)) == [("TWINLAND", 2, 3, 9, 3, 9)]


def test_only_late_arriving_lines_restate_a_month(spark):
    april, june = date(2010, 4, 1), date(2010, 6, 1)
    file_dates = date(2010, 2, 26), MONDAY, april, june, june
    raw_df = create_raw_lines_df(
        spark, *(line(day, invoice_date=str(TUESDAY)) for day in file_dates)
    )
    assert rows(revenue.restatements(good_lines(raw_df))) == [
        (MONDAY, MONDAY, 2, 6, 6, 0),
        (MONDAY, april, 1, 3, 9, 3),
        (MONDAY, june, 2, 6, 15, 9),
    ]


def test_growth_bridge_reconciles_includes_empty_month_and_flags_partial_month(spark):
    sales = [
        (date(2010, 3, 1), "MUG", "10", "2"),
        (date(2010, 3, 9), "OLD", "1", "5"),
        (date(2010, 4, 9), "MUG", "4", "2"),
        (date(2010, 5, 20), "MUG", "4", "2"),
        (date(2010, 6, 20), "MUG", "4", "2"),
        (date(2011, 3, 9), "MUG", "12", "3"),
        (date(2011, 3, 9), "NEW", "1", "7"),
        (date(2011, 5, 9), "MUG", "1", "2"),
    ]
    lines = (
        line(day, stock_code=code, quantity=n, price=price)
        for day, code, n, price in sales
    )
    assert rows(
        revenue.growth_bridge(good_lines(create_raw_lines_df(spark, *lines)))
    ) == [
        (date(2011, 3, 1), 25, 4, 12, 7, -5, 43, False),
        (date(2011, 4, 1), 8, 0, 0, 0, -8, 0, False),
        (date(2011, 5, 1), 8, -6, 0, 0, 0, 2, True),
    ]
