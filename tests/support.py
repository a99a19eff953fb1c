"""Helpers for building small test inputs and comparing results. All names and figures are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillstar.model.countries import COUNTRY_RULES
from tillstar.model.lines import LINE_RULES
from tillstar.plans.feed import Feed

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2010, 3, day) for day in (1, 2, 3, 4))

COUNTRIES = [
    ("HOMELAND", "Pound", "GBP", "826", "2"),
    ("NORLAND", "Crown", "NOR", "036", "0"),
    ("TWINLAND", "Crown", "NOR", "036", "0"),
    ("TWINLAND", "Twin", "TWI", "002", "3"),
]


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_LINE_FIELDS = [*_string_fields(*LINE_RULES.names), ("file_date", pa.date32())]
_DELIVERY_ID_FIELD = ("delivery_id", pa.int64())

COLUMNS = {
    "transaction_lines": _LINE_FIELDS,
    "resent_lines": [*_LINE_FIELDS, _DELIVERY_ID_FIELD],
    "inbox_files": _string_fields("object_key", "csv_text"),
    "source_objects": [
        *_string_fields("object_key"),
        ("landed_at", pa.timestamp("us")),
    ],
    "country_list": _string_fields(*COUNTRY_RULES.names),
    "country_list_next": _string_fields(*COUNTRY_RULES.names),
    "fx_responses": [
        ("response_id", pa.int64()),
        ("request_date", pa.date32()),
        *_string_fields("json_text"),
    ],
    "resent_rates": [
        *_string_fields("exchange_code", "base", "rates", "rate_date", "file_date"),
        _DELIVERY_ID_FIELD,
    ],
}


def line(file_date: date = MONDAY, **changes: str | None) -> tuple:
    """Build a valid raw transaction line invoiced on ``file_date``, then apply ``changes``."""
    defaults = (
        "1",
        "MUG",
        "BLUE MUG",
        "2",
        f"{file_date} 10:00:00",
        "1.50",
        "7.0",
        "Norland",
    )
    return (*{**dict(zip(LINE_RULES.names, defaults)), **changes}.values(), file_date)


def make_fx_response(response_id: int, request_date: date, **rates) -> tuple:
    return (
        response_id,
        request_date,
        json.dumps({"base": "GBP", "rates": rates, "date": str(request_date)}),
    )


def arrow_table(table_name: str, records: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(COLUMNS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def frame(spark: SparkSession, table_name: str, records: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(arrow_table(table_name, records))


def create_raw_lines_df(spark: SparkSession, *records: tuple) -> DataFrame:
    return frame(spark, "transaction_lines", records)


def create_feed(spark: SparkSession, *records: tuple, delivered=None) -> Feed:
    """Create a feed of the given lines, ``COUNTRIES`` and NOR rates of 10 (Monday) and 11 (Tuesday)."""
    fx_responses = [
        make_fx_response(1, MONDAY, GBP=1, NOR=10),
        make_fx_response(2, TUESDAY, GBP=1, NOR=11),
    ]
    lookups = frame(spark, "country_list", COUNTRIES), frame(
        spark, "fx_responses", fx_responses
    )
    return Feed(create_raw_lines_df(spark, *records), *lookups, delivered)


def write_extracts(
    folder: Path, tables: Mapping[str, list], base_folder: Path | None = None
) -> str:
    for name in COLUMNS:
        table = arrow_table(name, tables.get(name, []))
        if base_folder:
            base_table = pq.read_table(base_folder / f"{name}.parquet").cast(
                table.schema
            )
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_source_file(path: Path, text: str) -> Path:
    """Write a source file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return path


def csv_text(*records: Sequence[str]) -> str:
    return "".join(",".join(fields) + "\n" for fields in [["header"], *records])


def data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest task count of any of its stages.

    Uses a target of ten rows per task, with AQE coalescing only empty partitions.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    aqe_overrides = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "10000",
    }
    for key, value in aqe_overrides.items():
        spark.conf.set(key, value)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch("tillstar.session.ROWS_PER_TASK", 10):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for key in aqe_overrides:
            spark.conf.unset(key)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return max(stage.numTasks for stage in stages)


def rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, selecting ``expressions`` if given."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sort_rows(map(tuple, selected_df.collect()))


def values(df: DataFrame, expression: str) -> list:
    return [value for (value,) in rows(df, expression)]


def sort_rows(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a folder of extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that ``df`` matches the DuckDB result on the statement's columns.

    Rows are compared as multisets. Doubles allow a small tolerance; other types must match exactly.
    """
    columns, expected = run_sql(folder, statement)
    double_columns = {name for name, data_type in df.dtypes if data_type == "double"}
    column_order = sorted(
        range(len(columns)), key=lambda index: columns[index] in double_columns
    )
    actual, expected = (
        sort_rows(tuple(row[index] for index in column_order) for row in records)
        for records in (df.select(*columns).collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
