"""End-to-end CLI tests, from landing zone files to a validated report. All files are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    COUNTRIES,
    MONDAY,
    TUESDAY,
    csv_text,
    write_source_file,
    line,
    make_fx_response,
    rows,
)
from tillstar.cli import main


def run(*args) -> int:
    return main([str(arg) for arg in args])


def daily_file(landing_zone: Path, day) -> Path:
    return landing_zone / f"transactions/{day.year}/{day}__transactions.gz"


@pytest.fixture
def zone(tmp_path) -> Path:
    root = tmp_path / "landed"
    write_source_file(root / "countries/country_currency.gz", csv_text(*COUNTRIES))
    for day, fx_rate in ((MONDAY, 10), (TUESDAY, 11)):
        write_source_file(
            root / f"fx_rates/{day}__fx_rates.json",
            make_fx_response(0, day, NOR=fx_rate)[2],
        )
        write_source_file(daily_file(root, day), csv_text(line(day)[:8]))
    return root


def test_resume_check_report_and_repair_after_failed_load(
    spark, warehouse, zone, tmp_path
):
    warehouse_path = warehouse.folder.path
    load_args = "load", warehouse_path, MONDAY, TUESDAY, "--landed", zone
    write_source_file(daily_file(zone, TUESDAY), csv_text(line(TUESDAY)[:7]))
    assert run(*load_args) == 1
    write_source_file(daily_file(zone, TUESDAY), csv_text(line(TUESDAY)[:8]))
    assert run(*load_args, "--resume") == 0
    assert run("check", warehouse_path) == 0

    assert (
        run(
            "report",
            warehouse_path,
            MONDAY,
            "2010-04-01",
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report_df, "invoice_date", "total_local_price") == [
        (MONDAY, 30),
        (TUESDAY, 33),
    ]
    assert rows(warehouse.quarantined_lines.read()) == []

    warehouse.dim_date.truncate()
    assert (
        run("check", warehouse_path)
        == run("check-rows", warehouse_path, MONDAY, TUESDAY)
        == 1
    )
    assert (
        run(*load_args, "--repair")
        == run("check-rows", warehouse_path, MONDAY, TUESDAY)
        == 0
    )


def test_follow_appends_each_dated_file_exactly_once(
    spark, warehouse, zone, tmp_path, capsys
):
    warehouse_path = warehouse.folder.path
    inbox = tmp_path / "inbox"
    assert run("load", warehouse_path, MONDAY, "--landed", zone) == 0
    write_source_file(
        inbox / f"{MONDAY}__more.gz",
        csv_text(line(quantity="1000")[:8], ["too", "short"]),
    )
    write_source_file(inbox / "undated.gz", csv_text(line()[:8]))
    for _ in range(2):
        assert run("follow", warehouse_path, inbox) == 0

    run("sql", warehouse_path, "SELECT sum(quantity) AS sold FROM fact_transaction")
    assert "|1002|" in capsys.readouterr().out
    quarantined = rows(
        warehouse.quarantined_lines.read(), "object_key", "malformed_record"
    )
    assert quarantined == [(f"{MONDAY}__more.gz", "too,short")]


def test_query_accepts_date_arguments_only_when_supported(
    spark, empty_extracts, tmp_path
):
    output_path = tmp_path / "presence"
    run(
        "query",
        "source_presence",
        empty_extracts,
        "2031-01-01",
        "2031-01-02",
        "--output",
        output_path,
    )
    assert rows(spark.read.parquet(str(output_path)), "day(run_date)") == [(1,), (2,)]
    with pytest.raises(SystemExit, match="takes no dates"):
        run("query", "late_lines", empty_extracts, "2031-01-01")


def test_check_fails_for_nonexistent_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("check", tmp_path / "nowhere")
