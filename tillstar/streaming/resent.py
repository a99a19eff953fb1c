"""Apply a stream of re-sent daily files, keeping the latest delivery for each date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.calendar import collect_distinct_dates
from tillstar.model.lines import LINE_RULES
from tillstar.session import materialize
from tillstar.streaming.runner import batch_writer
from tillstar.tables import TableSpec
from tillstar.warehouse.store import Warehouse

CURRENT_LINES = TableSpec(
    "current_lines",
    "invoice_id string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,2), customer_id bigint, country string, "
    "delivery_id bigint, batch_id bigint, file_date date",
    partition_by=("file_date",),
    optional=("delivery_id", "batch_id"),
)

# Tracked separately from the lines, because a delivery can be current even with no valid lines.
CURRENT_DELIVERIES = TableSpec(
    "current_deliveries", "file_date date, delivery_id bigint"
)

_DELIVERY_KEYS = ["file_date", "delivery_id"]


def store_initial_deliveries(lines: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the table with the valid lines from the original deliveries."""
    warehouse.table(CURRENT_LINES).replace(LINE_RULES.good(lines))


def apply_resent_deliveries(
    resent_lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Overwrite re-sent dates as rows arrive. Deliveries may span micro-batches, in any order."""
    return batch_writer(
        resent_lines, warehouse, "deliveries", partial(_apply_delivery_batch, warehouse)
    )


def _apply_delivery_batch(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    lines_table = warehouse.table(CURRENT_LINES)
    deliveries_table = warehouse.table(CURRENT_DELIVERIES)
    incoming = batch.groupBy("file_date").agg(F.max("delivery_id").alias("delivery_id"))
    existing = deliveries_table.read().toDF("known_date", "known_id")
    is_outdated = (col("file_date") == col("known_date")) & (
        col("delivery_id") < col("known_id")
    )
    current_deliveries = materialize(
        incoming.join(existing, is_outdated, "left_anti"), "in-force"
    )
    dates = collect_distinct_dates(current_deliveries, "file_date")
    existing_lines = lines_table.read(dates).filter(col("batch_id") != batch_id)
    new_lines = LINE_RULES.good(batch).withColumn("batch_id", lit(batch_id))
    current_lines = existing_lines.unionByName(new_lines).join(
        current_deliveries, _DELIVERY_KEYS, "left_semi"
    )
    lines_table.replace(current_lines, only=dates)
    deliveries_table.upsert(current_deliveries, ["file_date"])
