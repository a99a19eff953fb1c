"""Live totals per day and per invoice, updated for late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.calendar import collect_distinct_dates
from tillstar.functions.money import total, sum_integers
from tillstar.model.facts import build_facts
from tillstar.model.lines import good_lines
from tillstar.operators.ordered import top_per_group
from tillstar.session import materialize
from tillstar.streaming.runner import batch_writer
from tillstar.tables import TableSpec
from tillstar.warehouse.store import Warehouse

LIVE_REVENUE = TableSpec(
    "live_revenue",
    "day date, local_currency string, fact_rows bigint, base_total decimal(38,2), "
    "local_total decimal(38,2), last_invoice_date timestamp_ntz, month date",
    partition_by=("month",),
)

# Versioned invoice totals; the row with the highest ``batch_id`` is current for each invoice.
LIVE_INVOICES = TableSpec(
    "live_invoices",
    "invoice_id string, first_time timestamp_ntz, last_time timestamp_ntz, first_file_date date, "
    "last_file_date date, line_count bigint, units bigint, base_total decimal(38,2), "
    "batch_id bigint, slot int",
    partition_by=("slot",),
    sort_by=("invoice_id",),
)


def track_daily_revenue(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain revenue per day and local currency, using the lookup tables as of startup.

    The state holds one row per day and currency. Updates carry totals rather than increments, so
    writes are idempotent.
    """
    table = warehouse.table(LIVE_REVENUE)
    facts = build_facts(good_lines(lines), *warehouse.lookups())
    revenue = facts.groupBy("month", "day", "local_currency").agg(
        count("*").alias("fact_rows"),
        total("amount").alias("base_total"),
        total("local_amount").alias("local_total"),
        F.max("invoice_date").alias("last_invoice_date"),
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        updates = materialize(batch, "changes")
        table.upsert(
            updates, ["day", "local_currency"], collect_distinct_dates(updates, "month")
        )

    return batch_writer(revenue, warehouse, "daily-revenue", upsert_batch).outputMode(
        "update"
    )


def track_invoices(
    lines: DataFrame, warehouse: Warehouse, compaction_interval: int = 16
) -> DataStreamWriter:
    """Maintain totals per invoice, however late its lines arrive; see :func:`read_live_invoices`.

    The totals are keyed state, and each micro-batch writes only those it changed. Every
    ``compaction_interval`` batches, the versions written since the last compaction are merged and
    their ``slot`` partitions are reused. Compacted slots are merged the same way at each higher
    tier, which keeps the partition count low.
    """
    table = warehouse.table(LIVE_INVOICES)
    invoices = (
        good_lines(lines)
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
            count("*").alias("line_count"),
            sum_integers("quantity").alias("units"),
            total("amount").alias("base_total"),
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        tier_seq, slots_to_compact = batch_id + 1, 0
        while tier_seq % compaction_interval == 0:
            tier_seq = tier_seq // compaction_interval
            slots_to_compact = slots_to_compact + compaction_interval
        versions = batch.withColumn("batch_id", lit(batch_id))
        if slots_to_compact:
            versions = _get_latest_versions(
                versions.unionByName(table.read(range(slots_to_compact)).drop("slot"))
            )
        slot = slots_to_compact + tier_seq % compaction_interval
        table.replace(versions.withColumn("slot", lit(slot)), only=[slot])

    if compaction_interval < 2:
        raise ValueError("A merge takes at least two batches.")
    return batch_writer(invoices, warehouse, "invoice-totals", upsert_batch).outputMode(
        "update"
    )


def read_live_invoices(warehouse: Warehouse) -> DataFrame:
    """Return the current totals, one row per invoice processed by :func:`track_invoices`."""
    return _get_latest_versions(warehouse.table(LIVE_INVOICES).read()).drop(
        "batch_id", "slot"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return top_per_group(versions, ["invoice_id"], [desc("batch_id")], 1).drop(
        "position"
    )
