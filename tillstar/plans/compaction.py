"""Compact the fact table into a monthly, time-sorted copy for date range reports.

Loads need facts partitioned by source file date, while reports query by invoice time. The copy puts
late-arriving lines in their invoice month and lets range queries prune other partitions and files.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lag,
    regexp_extract,
    xxhash64,
)

from tillstar.functions.calendar import is_in_dates, trunc_to_month
from tillstar.functions.money import total
from tillstar.model.lines import with_derived_columns
from tillstar.session import small_shuffle_tasks
from tillstar.warehouse.store import Warehouse


class StaleCompactionError(RuntimeError):
    """Raised when a month's facts have changed since it was compacted."""


def compact_facts(
    warehouse: Warehouse, months: Collection[date] | None = None
) -> list[date]:
    """Rewrite the stored facts into monthly partitions, preserving their IDs and values.

    ``months`` holds the first day of each month to refresh and defaults to all months. Only months
    whose facts have changed are read and rewritten. Returns those months.
    """
    with warehouse.writing_facts():
        stale_months = _find_stale_months(warehouse, months)
        is_stale = is_in_dates("trunc(day, 'month')", stale_months)
        daily_facts = warehouse.fact_transaction.read(warehouse.files_billing(is_stale))
        with small_shuffle_tasks(warehouse.spark, daily_facts.count()):
            warehouse.fact_by_month.replace(
                with_derived_columns(daily_facts).filter(is_stale), only=stale_months
            )
        columns = [
            pa.array(stale_months, pa.date32()),
            pa.array(stale_months.values(), pa.string()),
        ]
        source_digests = warehouse.spark.createDataFrame(
            pa.table(columns, ["month", "sources"])
        )
        warehouse.compactions.upsert(source_digests, ["month"])
    return sorted(stale_months)


def read_compacted_facts(warehouse: Warehouse, months: Collection[date]) -> DataFrame:
    """Read the compacted facts for ``months``, raising ``StaleCompactionError`` if any is stale."""
    facts = warehouse.compacted_facts(months)
    if stale_months := _find_stale_months(warehouse, months):
        month_labels = ", ".join(f"{month:%Y-%m}" for month in sorted(stale_months))
        raise StaleCompactionError(
            f"The facts of {month_labels} have changed. Compact them again."
        )
    return facts


def _find_stale_months(
    warehouse: Warehouse, months: Collection[date] | None
) -> dict[date, str]:
    """Map each month whose daily files have changed since compaction to its new source digest."""
    file_names = warehouse.fact_transaction.data_files()
    files = warehouse.spark.createDataFrame(
        pa.table([pa.array(file_names, pa.string())], ["name"])
    )
    file_date = regexp_extract("name", "=([^/]+)/", 1).cast("date").alias("file_date")
    versions = files.groupBy(file_date).agg(bit_xor(xxhash64("name")).alias("version"))
    billed_months = warehouse.billed_days.read().select(
        "file_date", trunc_to_month(col("day")).alias("month")
    )
    if months is not None:
        billed_months = billed_months.filter(is_in_dates("month", months))
    by_month = billed_months.distinct().join(versions, "file_date").groupBy("month")
    source_digests = by_month.agg(F.hex(bit_xor("version")).alias("sources"))
    return dict(source_digests.subtract(warehouse.compactions.read()).collect())


def audit_compaction(warehouse: Warehouse) -> DataFrame:
    """Return totals and counts of unchanged and out-of-order rows for each compacted month."""
    daily_table = warehouse.fact_transaction
    row_hash = xxhash64(*daily_table.schema.names)
    original_hashes = daily_table.read().select("id", row_hash.alias("original"))
    # Rows per file are bounded, so it is safe to partition the window by file.
    file_window = Window.partitionBy("file").orderBy("row_in_file")
    compacted = (
        warehouse.fact_by_month.read()
        .select(
            "id",
            "month",
            "date_id",
            (col("price") * col("quantity")).alias("amount"),
            row_hash.alias("fingerprint"),
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row_in_file"),
        )
        .withColumn("steps_back", col("date_id") < lag("date_id").over(file_window))
    )
    return (
        compacted.join(original_hashes, "id", "left")
        .groupBy("month")
        .agg(
            count("*").alias("fact_rows"),
            total("amount").alias("base_total"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            count_if(col("fingerprint") == col("original")).alias("kept_ids"),
            count_if("steps_back").alias("out_of_order"),
            count_if(col("row_in_file") == 0).alias("data_files"),
        )
    )
