"""Tests for CSV files, FX rate responses and the data lake. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

import pytest

from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    data_files,
    frame,
    make_fx_response,
    rows,
    values,
)
from tillstar.sources.lake import Lake
from tillstar.sources.listing import list_daily_files
from tillstar.sources.responses import (
    get_current_responses,
    parse_responses,
    explode_rate_entries,
)


def test_list_daily_files_requires_exact_object_key(spark):
    keys = [
        "transactions/2010/2010-03-01__transactions.gz",
        "transactions/2010/2010-03-02__transactions.gz.tmp",
        "transactions/2011/2010-03-03__transactions.gz",
        "transactions/2010/2010-02-30__transactions.gz",
        "old/transactions/2010/2010-03-04__transactions.gz",
    ]
    listing_df = frame(
        spark, "source_objects", [(key, datetime(2010, 3, 5)) for key in keys]
    )
    assert values(list_daily_files(listing_df), "file_date") == [MONDAY]


def test_response_must_be_single_valid_json_object_matching_schema(spark):
    valid_body = '{"base":"GBP","rates":{"NOR":1},"date":"2010-03-01"}'
    invalid_bodies = [
        None,
        "",
        "null",
        valid_body[:-1],
        f"{valid_body}x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    invalid_bodies += [
        valid_body.replace(*replacement)
        for replacement in [
            ('"', "'"),
            ("GBP", "gbp"),
            ("03-01", "02-30"),
            (":1}", ":NaN}"),
            (":1}", ":01}"),
            (":1}", ":1,}"),
            ('{"NOR":1}', "[1]"),
            ('{"NOR":1}', "null"),
            ('{"NOR":1}', '""'),
            ('"base"', '"BASE"'),
        ]
    ]
    responses = [
        (response_id, MONDAY, body)
        for response_id, body in enumerate([valid_body, valid_body, *invalid_bodies])
    ]
    statuses = rows(
        parse_responses(frame(spark, "fx_responses", responses)),
        "response_id",
        "status",
    )
    assert statuses == list(
        enumerate(["replaced", "current", *["unusable"] * len(invalid_bodies)])
    )


def test_rate_entries_preserve_precision_and_keep_last_duplicate_key(spark):
    members = '"A":1, "B":0.12345678904999999999, "A":"2", "C\\"1":null, "D":1E-5'
    body = f'{{"date":"2010-02-26", "note":[1], "rates":{{{members}}}, "base":"GBP"}}'
    entries_df = explode_rate_entries(
        get_current_responses(frame(spark, "fx_responses", [(1, MONDAY, body)]))
    )
    assert dict(rows(entries_df, "exchange", "rates")) == {
        "A": "2",
        "B": "0.12345678904999999999",
        'C"1': None,
        "D": "1E-5",
    }
    assert rows(entries_df, "date", "file_date") == [("2010-02-26", "2010-03-01")] * 4


def test_relanding_rates_overwrites_only_affected_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    initial_responses = [
        make_fx_response(day.day, day, NOR=1.5, TWI=2)
        for day in (MONDAY, TUESDAY, WEDNESDAY)
    ]
    lake.land_rates(frame(spark, "fx_responses", initial_responses))
    (untouched_file,) = data_files(
        tmp_path / f"fx_rates/year=2010/request_date={WEDNESDAY}"
    )
    new_responses = [
        make_fx_response(4, MONDAY, NOR=3),
        make_fx_response(5, TUESDAY),
        (6, WEDNESDAY, "Bad Gateway"),
    ]
    assert lake.land_rates(frame(spark, "fx_responses", new_responses)) == [
        MONDAY,
        TUESDAY,
    ]
    assert rows(lake.rates([MONDAY, TUESDAY]), "exchange", "rates") == [("NOR", "3")]
    assert untouched_file.read_text().splitlines()[:2] == [
        "exchange,base,rates,date,file_date",
        "NOR,GBP,1.5,2010-03-03,2010-03-03",
    ]
    assert values(lake.unusable_responses.read(), "response_id") == [6]
