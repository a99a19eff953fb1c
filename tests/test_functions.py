"""Tests comparing text parsing, exact currency arithmetic and calendar functions with plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from tests.support import rows, values
from tillstar.functions import calendar, money, text
from tillstar.model.dates import build_date_dimension


def parse_texts(spark, parser, texts) -> dict:
    source_df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(source_df.select("text", parser(col("text"))).collect())


def test_only_spaces_tabs_and_line_breaks_are_blank(spark):
    blank = [None, "", " ", "\t \r\n"]
    non_blank = [" a ", "\N{NO-BREAK SPACE}", "\x0b", "\0", "NULL"]
    expected = dict.fromkeys(blank) | dict(zip(non_blank, non_blank))
    assert parse_texts(spark, text.blank_to_null, expected) == expected


def test_length_check_counts_code_points(spark):
    expected = {
        "abc": True,
        "abcd": False,
        "\N{WRAPPED PRESENT}" * 3: True,
        "éééé": False,
    }
    assert (
        parse_texts(spark, lambda value: text.is_within_length(value, 3), expected)
        == expected
    )


def test_parse_integer_accepts_only_valid_in_range_values(spark):
    valid = {"036": 36, " +7 ": 7, "-0": 0, "-32768": -32768, "0" * 60 + "1": 1}
    invalid = [
        "32768",
        "12.0",
        "1e2",
        "\t1",
        "1\n",
        "+",
        "1 1",
        "\N{FULLWIDTH DIGIT ONE}",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    actual = parse_texts(
        spark, lambda value: text.parse_integer(value, "smallint"), expected
    )
    assert actual == expected


def test_parse_decimal_rounds_half_away_from_zero_before_overflow_check(spark):
    valid = {
        "6.955": "6.96",
        "-6.955": "-6.96",
        " .5 ": "0.5",
        "2.": "2",
        "+1.5E+2": "150",
        "5e-3": "0.01",
        "9999999999.994": "9999999999.99",
        "0.00" + "4" + "9" * 60: "0",
        "0" * 60 + "1.5": "1.5",
        "1" + "0" * 60 + "e-60": "1",
        "0." + "0" * 400 + "25e401": "2.5",
        "0e99": "0",
        "1e-99999999": "0",
    }
    invalid = [
        "9999999999.995",
        "1e99999999",
        "NaN",
        "Infinity",
        "3,75",
        "1d",
        ".",
        "e5",
        "1e",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        parse_texts(
            spark, lambda raw: text.parse_decimal(raw, money.PRICE_TYPE), expected
        )
        == expected
    )


def test_read_time_accepts_only_valid_timestamps_without_time_zone(spark):
    valid = {
        "2010-10-17": datetime(2010, 10, 17),
        " 2012-02-29T23:59 ": datetime(2012, 2, 29, 23, 59),
        "1582-10-10 00:00:01": datetime(1582, 10, 10, 0, 0, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2010-02-30",
        "2010-1-1",
        "2010-01",
        "0000-01-01",
        "1/12/2009 07:45",
        "now",
    ]
    invalid += [
        f"2010-01-01{suffix}"
        for suffix in " 24:00| 10:60| 23:59:60| 10|T|  10:00| 10:00Z| 1:00:00.5".split(
            "|"
        )
    ]
    expected = valid | dict.fromkeys(invalid)
    assert parse_texts(spark, text.read_time, expected) == expected


def rounded_sum(factors, places: int = 2) -> Decimal:
    with localcontext(prec=80):
        exact_total = sum(amount * rate for amount, rate in factors)
        return exact_total.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def factors() -> list[tuple[Decimal, Decimal]]:
    """Return (amount, rate) pairs of all magnitudes, with ties and near-ties that expose double rounding."""
    rng = random.Random(1)

    def generate_decimal(max_digits: int, places: int) -> Decimal:
        bound = 10 ** rng.randint(1, max_digits)
        return Decimal(rng.randrange(1 - bound, bound)).scaleb(-places)

    edge_cases = [
        (sign * Decimal(amount), Decimal(rate))
        for sign in (1, -1)
        for amount in (
            "0.01",
            "1.00",
            "100000000000000000.01",
            "21474836479978525163.52",
        )
        for rate in ("0.5", "0.4999999999", "0.0049999999", "99999999.9999999999", "0")
    ]
    return edge_cases + [
        (generate_decimal(21, 2), generate_decimal(18, 10)) for _ in range(1000)
    ]


def test_conversion_rounds_once_at_any_magnitude(spark, factors):
    cases = [(*pair, index % 5) for index, pair in enumerate(factors + factors[1:])]
    source_df = spark.createDataFrame(
        cases, f"amount decimal(23,2), rate {money.RATE_TYPE}, places int"
    )
    amount, rate, places = map(col, source_df.columns)
    converted_df = source_df.select(
        "*", money.convert(amount, rate), money.convert_and_round(amount, rate, places)
    )
    for (
        *pair,
        scale,
        default_scale_amount,
        custom_scale_amount,
    ) in converted_df.collect():
        assert (default_scale_amount, custom_scale_amount) == (
            rounded_sum([pair]),
            rounded_sum([pair], scale),
        )


def test_sum_converted_rounds_only_after_aggregation(spark, factors):
    groups = [factors[start : start + 3] for start in range(len(factors))]
    ten_billion = Decimal("1e10")
    half = Decimal("0.5")
    groups += [
        [(sign * ten_billion, half), (sign * Decimal("-0.01"), half)]
        for sign in (1, -1)
    ]
    records = [(index, *pair) for index, group in enumerate(groups) for pair in group]
    source_df = spark.createDataFrame(
        records, f"id int, amount decimal(33,2), rate {money.RATE_TYPE}"
    )
    totals_df = source_df.groupBy("id").agg(
        money.sum_converted(col("amount"), col("rate"))
    )
    assert rows(totals_df) == list(enumerate(map(rounded_sum, groups)))


def test_date_parts_match_the_standard_library(spark):
    start = datetime(2009, 12, 25, 0, 30)
    timestamps = [datetime(1969, 12, 31, 23, 59, 59)] + [
        start + timedelta(n / 2) for n in range(900)
    ]
    lines_df = spark.createDataFrame(zip(timestamps * 2), "invoice_date timestamp_ntz")
    assert rows(build_date_dimension(lines_df)) == [
        (
            int((timestamp - datetime(1970, 1, 1)).total_seconds()),
            timestamp,
            timestamp.date(),
            timestamp.hour,
            timestamp.day,
            timestamp.isocalendar().week,
            timestamp.month,
            timestamp.year,
            timestamp.isoweekday() % 7,
        )
        for timestamp in timestamps
    ]


def test_date_range_contains_each_date_once_across_dst_transitions(spark):
    date_range = calendar.DateRange(date(2010, 1, 1), date(2011, 3, 1))
    assert values(date_range.frame(spark, "day"), "day") == date_range.dates()
    with pytest.raises(ValueError, match="before it starts"):
        calendar.DateRange(date_range.last, date_range.first)


def test_date_scoped_keys_are_unique_and_preserve_sequence_number(spark):
    pairs = [
        (day, n)
        for day in (date.min, date(2010, 1, 1), date.max)
        for n in (0, 1, 2 * 10**12)
    ]
    source_df = spark.createDataFrame(pairs, "day date, number bigint")
    keys = rows(
        source_df.select(
            calendar.make_date_scoped_key(col("day"), col("number")), "number"
        )
    )
    assert len(dict(keys)) == len(pairs)
    assert all(
        key >= 0 and calendar.extract_key_sequence(key) == sequence
        for key, sequence in keys
    )
