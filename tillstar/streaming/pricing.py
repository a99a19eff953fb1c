"""Price a stream of lines against a stream of rates, where a line may arrive before its rate.

A stream-stream join can neither wait indefinitely nor retract a price. Instead, facts are buffered
in a table, and each micro-batch reprices the days affected by either stream. Local amounts are
rounded per row, so facts can be pre-aggregated only when their amounts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.calendar import collect_distinct_dates, trunc_to_month
from tillstar.functions.money import total, sum_integers
from tillstar.model.facts import with_country, with_rate
from tillstar.model.lines import good_lines
from tillstar.session import run_concurrently, materialize
from tillstar.streaming.loads import apply_responses
from tillstar.streaming.runner import batch_writer
from tillstar.tables import TableSpec
from tillstar.warehouse.store import Warehouse

PENDING_AMOUNTS = TableSpec(
    "waiting_amounts",
    "day date, alpha_code string, amount decimal(23,2), copies bigint, batch string, month date",
    partition_by=("month",),
    sort_by=("day",),
)

PRICED_DAYS = TableSpec(
    "priced_days",
    "day date, alpha_code string, fact_rows bigint, base_total decimal(38,2), rated boolean, "
    "rates decimal(18,10), local_total decimal(38,2), month date",
    partition_by=("month",),
)


def price_arriving_lines(
    lines: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain totals per day and currency, priced at the current rates.

    Both streams feed a single query, which avoids a race between a line and its rate.
    """
    facts = with_country(good_lines(lines), warehouse.dim_country.snapshot())
    amounts = facts.select("month", "day", "alpha_code", "amount")

    def price_batch(batch: DataFrame, batch_id: int) -> None:
        row_counts = materialize(batch.groupBy(*batch.columns).count(), "arrived")
        new_amounts = row_counts.filter(col("alpha_code").isNotNull())
        new_responses = row_counts.filter(col("response_id").isNotNull()).select(
            *responses.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: _append_pending_amounts(warehouse, new_amounts, batch_id),
            lambda: apply_responses(warehouse, new_responses),
        )
        _reprice_days(
            warehouse,
            new_amounts.select("day").union(new_responses.select("request_date")),
        )

    combined = amounts.unionByName(responses, allowMissingColumns=True)
    return batch_writer(combined, warehouse, "pricing", price_batch)


def _append_pending_amounts(
    warehouse: Warehouse, amounts: DataFrame, batch_id: int
) -> None:
    pending = amounts.withColumnRenamed("count", "copies")
    months = collect_distinct_dates(pending, "month")
    warehouse.table(PENDING_AMOUNTS).append_batch(pending, str(batch_id), months)


def _reprice_days(warehouse: Warehouse, days: DataFrame) -> None:
    months = collect_distinct_dates(days, trunc_to_month(col("day")))
    pending = (
        warehouse.table(PENDING_AMOUNTS)
        .read(months)
        .join(days.distinct(), "day", "semi")
    )
    row_count = col("copies")
    priced = (
        with_rate(pending, warehouse.rates())
        .groupBy(
            "month",
            "day",
            "alpha_code",
            isnotnull("fx_rate_id").alias("rated"),
            "rates",
        )
        .agg(
            sum_integers(row_count).alias("fact_rows"),
            total(col("amount") * row_count).alias("base_total"),
            total(col("local_amount") * row_count).alias("local_total"),
        )
    )
    warehouse.table(PRICED_DAYS).upsert(priced, ["day", "alpha_code"], months)
