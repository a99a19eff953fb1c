"""Invoice-level checks: consistency across an invoice's lines and gaps in invoice numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.money import total
from tillstar.model.lines import is_purchase, is_return
from tillstar.operators.ordered import aggregate_preceding

# Sales, cancellations (C) and ledger entries (A) share a single number sequence.
CANCELLATION_PREFIX = "C"
INVOICE_NUMBER_PATTERN = r"\A[AC]?([0-9]{1,18})\z"


def find_number_gaps(staged: DataFrame) -> DataFrame:
    """Return ranges of missing invoice numbers, with the file dates before and after each gap.

    Sequence gaps reveal undelivered invoices, which row counts cannot detect. Invalid lines count
    as delivered, and ids that are not invoice numbers are ignored.
    """
    number = regexp_extract("invoice_id", INVOICE_NUMBER_PATTERN, 1).try_cast("bigint")
    seen = staged.groupBy(number.alias("number")).agg(
        F.min("file_date").alias("file_date")
    )
    aggregates = {"before": (F.max, struct("number", "file_date"))}
    with_previous = aggregate_preceding(
        seen.dropna(subset=["number"]), [], ["number"], aggregates
    )
    return with_previous.selectExpr(
        "before.number + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - before.number - 1 AS missing_invoices",
        "before.file_date AS file_before",
        "file_date AS file_after",
    ).filter("missing_invoices > 0")


def find_inconsistent_invoices(lines: DataFrame) -> DataFrame:
    """Return invoices with inconsistent lines, with failed checks comma-separated in ``faults``.

    An invoice should have one customer, one market and one day, and its 'sign' should match its
    type: no purchases on a cancellation, no returns elsewhere. A mix of null and non-null values
    also fails, as reports would leave part of the invoice without a customer or currency.
    """

    def has_multiple_values(name: str) -> Column:
        # Min/max on strings forces a sort aggregate; hashing first allows a hash aggregate.
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    is_cancellation = col("invoice_id").startswith(CANCELLATION_PREFIX)
    checks = {
        name: has_multiple_values(name) for name in ("customer_id", "market", "day")
    }
    checks["sign"] = bool_or(
        when(is_cancellation, is_purchase()).otherwise(is_return())
    )
    failed_checks = concat_ws(
        ",", *(when(failed, name) for name, failed in checks.items())
    )
    return (
        lines.dropna(subset=["invoice_id"])
        .groupBy("invoice_id")
        .agg(
            F.min("day").alias("first_day"),
            count("*").alias("line_count"),
            total("amount").alias("base_total"),
            failed_checks.alias("faults"),
        )
        .filter("faults != ''")
    )
