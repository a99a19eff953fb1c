"""Test maintenance of a loaded warehouse: corrections, compaction, exports and key checks."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    data_files,
    create_feed,
    frame,
    line,
    rows,
    create_raw_lines_df,
    values,
)
from tillstar.plans import bulk, compaction, corrections, exports, runs
from tillstar.quality.keys import count_constraint_violations
from tillstar.reports.transactions import warehouse_report
from tillstar.warehouse import catalog
from tillstar.warehouse.facts import relink_rates
from tillstar.warehouse.store import Warehouse

FEBRUARY, MARCH, APRIL = (date(2010, month, 1) for month in (2, 3, 4))
LINES = (
    line(MONDAY, invoice_id="crown"),
    line(MONDAY, invoice_id="old", invoice_date="2010-02-26"),
    line(
        TUESDAY, invoice_id="twin", country="Twinland", invoice_date=f"{MONDAY} 12:00"
    ),
    line(TUESDAY, invoice_id="unlisted", country="Newland"),
)


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    bulk.run_full_load(warehouse, create_feed(spark, *LINES))
    return warehouse


def fact_files(warehouse: Warehouse, file_date: date) -> set[Path]:
    return data_files(f"{warehouse.fact_transaction.folder.path}/file_date={file_date}")


def test_only_newer_delivery_overwrites_partition_and_replay_resets_deliveries(
    spark, loaded
):
    def resend(*delivery_ids: int) -> list[date]:
        records = [
            (*line(TUESDAY, invoice_id=f"v{version}"), version)
            for version in delivery_ids
        ]
        return corrections.apply_resent_files(
            loaded, frame(spark, "resent_lines", records)
        )

    monday_files = fact_files(loaded, MONDAY)
    assert resend(2, 3) == [TUESDAY]
    assert resend(1, 3) == []
    assert values(loaded.facts(), "invoice_id") == ["crown", "old", "v3"]
    assert fact_files(loaded, MONDAY) == monday_files

    runs.load_date(
        runs.LoadRun(loaded), create_feed(spark, *LINES).without_lookups(), TUESDAY
    )
    assert rows(loaded.deliveries.read()) == []


def test_rate_upserts_and_deletes_propagate_to_facts_and_preserve_ids(spark, loaded):
    fact_ids = values(loaded.facts(), "id")
    monday_files = fact_files(loaded, MONDAY)
    resent = [
        (code, "GBP", "4", str(MONDAY), str(MONDAY), 1)
        for code in ("NOR", "TWI", "LONG")
    ]
    resent = frame(spark, "resent_rates", resent)
    resent = resent.withColumnsRenamed(
        {"exchange_code": "exchange", "rate_date": "date"}
    )

    upserted_df = corrections.apply_rate_corrections(loaded, resent)
    assert rows(upserted_df, "exchange", "action") == [
        ("NOR", "updated"),
        ("TWI", "inserted"),
    ]
    assert values(loaded.facts(), "local_amount") == [None, None, 12, 12, 12]
    assert values(loaded.quarantined_rates.read(), "exchange") == ["LONG"]

    loaded.dim_fx_rate.replace(
        loaded.dim_fx_rate.snapshot().filter("exchange != 'TWI'")
    )
    assert relink_rates(loaded) == [TUESDAY]
    assert rows(loaded.facts(), "count(fx_rate_id)", "count(local_currency)") == [
        (2, 2)
    ]
    assert values(loaded.facts(), "id") == fact_ids
    assert fact_files(loaded, MONDAY) == monday_files


def test_country_list_update_adds_and_removes_extra_facts(spark, loaded):
    primary_facts = rows(loaded.facts().filter("NOT is_extra"), "invoice_id", "id")
    updated_countries = [
        ("NEWLAND", "Pound", "GBP", "826", "2"),
        ("NEWLAND", "Crown", "NOR", "036", "0"),
        ("TWINLAND", "Pound", "GBP", "826", "2"),
        ("NORLAND", "Crown", "NOR", "N.A.", "0"),
    ]
    corrections.apply_country_list(
        loaded, frame(spark, "country_list", updated_countries)
    )

    assert rows(loaded.facts(), "invoice_id", "country_id", "rates") == [
        ("crown", None, None),
        ("old", None, None),
        ("twin", 3, 1),
        ("unlisted", 1, 1),
        ("unlisted", 2, 11),
    ]
    assert (
        rows(loaded.facts().filter("NOT is_extra"), "invoice_id", "id") == primary_facts
    )
    assert values(loaded.facts(), "count(DISTINCT id)") == [5]
    assert values(loaded.quarantined_countries.read(), "bad_columns") == [
        "numeric_code"
    ]


def test_compacted_table_serves_report_and_is_refreshed_by_month(spark, loaded):
    with pytest.raises(FileNotFoundError):
        warehouse_report(loaded, MARCH, APRIL, compacted=True)
    compaction.compact_facts(loaded)
    february_files = data_files(f"{loaded.fact_by_month.folder.path}/month={FEBRUARY}")
    late_line = line(WEDNESDAY, invoice_date=f"{TUESDAY} 23:59:59")
    bulk.append_lines(loaded, create_raw_lines_df(spark, late_line), "late")
    compaction.compact_facts(loaded, [MARCH])

    report_df = warehouse_report(loaded, MARCH, APRIL, compacted=True)
    assert rows(report_df) == rows(warehouse_report(loaded, MARCH, APRIL))
    assert values(report_df, "total_local_price") == [30, 30, 33]
    assert not any(f"month={FEBRUARY}" in file for file in report_df.inputFiles())
    assert february_files and february_files < data_files(
        loaded.fact_by_month.folder.path
    )


def test_export_removes_files_from_previous_export(loaded, tmp_path):
    exports.export_reports(loaded.facts(), str(tmp_path))
    renamed_df = loaded.facts([MONDAY]).replace("NOR", "N/R", ["local_currency"])
    totals_df = exports.compute_control_totals(
        exports.export_reports(renamed_df, str(tmp_path))
    )
    assert rows(totals_df) == [("N/R", MARCH, 1, 3, 30, len("BLUE MUG"))]
    assert (
        sum(
            file.stat().st_size > 0
            for file in data_files(tmp_path / "currency_reports")
        )
        == 1
    )


def test_registered_tables_are_queryable_and_data_survives_schema_drop(
    spark, warehouse
):
    with catalog.scratch_schema(spark) as schema:
        statement = f"""
            SELECT entity, week_day, sum(price * quantity * rates)
            FROM {schema}.fact_transaction
            JOIN {schema}.dim_country ON dim_country.id = country_id
            JOIN {schema}.dim_date ON dim_date.id = date_id
            JOIN {schema}.dim_fx_rate ON dim_fx_rate.id = fx_rate_id
            GROUP BY ALL
        """
        catalog.register_tables(warehouse.create(), schema)
        assert rows(spark.sql(statement)) == []
        bulk.run_full_load(warehouse, create_feed(spark, *LINES))
        catalog.register_tables(warehouse, schema)
        assert rows(spark.sql(statement)) == [("NORLAND", 1, 30), ("TWINLAND", 1, 30)]
    assert warehouse.lines().count() == len(LINES)


def test_constraint_check_detects_duplicate_keys_and_orphaned_facts(loaded):
    loaded.dim_country.append(loaded.dim_country.snapshot().filter("id = 1"))
    loaded.dim_fx_rate.truncate()
    violations_df = count_constraint_violations(loaded).filter("violations > 0")
    assert rows(violations_df, "table_name", "constraint", "violations") == [
        ("dim_country", "primary key (id)", 2),
        ("fact_transaction", "foreign key (fx_rate_id)", 2),
        ("fact_transaction", "keys agree with the line", 2),
    ]
