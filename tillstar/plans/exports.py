"""Export the multi-currency report as CSV extracts, partitioned by currency and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, url_encode

from tillstar.functions.calendar import trunc_to_month
from tillstar.functions.money import total, sum_integers
from tillstar.reports.transactions import report_lines
from tillstar.sources.csv_files import CSV_DIALECT
from tillstar.tables import Table, TableSpec

CURRENCY_REPORTS = TableSpec(
    "currency_reports",
    "transaction_id bigint, invoice_date date, stock_code string, description string, "
    "base_currency string, local_currency string, local_exchange_rate decimal(18,10), "
    "unit_quantity int, base_unit_price decimal(12,2), local_unit_price decimal(38,2), "
    "total_base_price decimal(38,2), total_local_price decimal(38,2), currency string, month date",
    partition_by=("currency", "month"),
    file_format="csv",
    options=CSV_DIALECT,
)


def export_reports(facts: DataFrame, location: str) -> Table:
    """Export all facts with an exchange rate to ``location``, overwriting any previous export."""
    export_table = Table(facts.sparkSession, location, CURRENCY_REPORTS)
    # URL-encode the currency code to keep partition directory names ASCII.
    partition_cols = {
        "currency": url_encode("local_currency"),
        "month": trunc_to_month(col("invoice_date")),
    }
    export_table.replace(report_lines(facts).withColumns(partition_cols))
    return export_table


def compute_control_totals(export_table: Table) -> DataFrame:
    """Compute totals per extract from the exported files, for recipients to reconcile against."""
    return (
        export_table.read()
        .groupBy("local_currency", "month")
        .agg(
            count("*").alias("report_rows"),
            total("total_base_price").alias("base_total"),
            total("total_local_price").alias("local_total"),
            sum_integers(length("description")).alias("description_characters"),
        )
    )
