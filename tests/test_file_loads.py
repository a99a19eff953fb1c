"""Tests for batch and streaming file ingestion. All files, including malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from threading import Event

import pytest

from tests.support import (
    MONDAY,
    create_feed,
    line,
    rows,
    create_raw_lines_df,
    values,
)
from tillstar.functions.calendar import DateRange
from tillstar.plans import bulk
from tillstar.session import run_concurrently
from tillstar.warehouse.facts import relink_rates

ONE_DAY = DateRange(MONDAY, MONDAY)


def test_concurrent_append_during_relink_loses_no_rows(spark, warehouse, monkeypatch):
    bulk.run_full_load(warehouse, create_feed(spark, line()))
    warehouse.dim_fx_rate.truncate()
    original_replace = warehouse.fact_transaction.replace
    read_done = Event()
    append_done = Event()

    def delayed_replace(*args) -> None:
        read_done.set()
        append_done.wait(8)
        original_replace(*args)

    def append() -> None:
        read_done.wait(60)
        bulk.append_lines(
            warehouse, create_raw_lines_df(spark, line(invoice_id="2")), "meanwhile"
        )
        append_done.set()

    monkeypatch.setattr(warehouse.fact_transaction, "replace", delayed_replace)
    run_concurrently(spark, lambda: relink_rates(warehouse), append)
    assert rows(warehouse.facts(), "invoice_id", "fx_rate_id") == [
        ("1", None),
        ("2", None),
    ]
