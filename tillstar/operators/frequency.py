"""Exact modes and medians from pre-aggregated value counts.

Spark's ``mode`` and ``percentile`` buffer all distinct values of a group in one task's memory. These
avoid that by taking one row per ``key`` and ``value`` with its ``count``. Null values are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from tillstar.operators.ordered import aggregate_preceding


def most_frequent(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Return the most frequent value for each key, breaking ties by the smallest value."""
    mode = F.min(struct(-col("count"), value))[value]
    return counts.filter(col(value).isNotNull()).groupBy(key).agg(mode.alias(value))


def lower_median(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Return the median for each key, taking the lower middle value when the count is even.

    Each key's running count starts at minus half its total; the median is where it first reaches 0.
    """
    value_counts = counts.filter(col(value).isNotNull()).select(key, value, "count")
    offsets = value_counts.groupBy(key).agg(
        (-shiftright(F.sum("count") + 1, 1)).alias("count")
    )
    combined = value_counts.unionByName(offsets, allowMissingColumns=True)
    running_counts = aggregate_preceding(
        combined, [key], [value], {"_before": (F.sum, col("count"))}
    )
    is_median = (col("_before") < 0) & (col("_before") + col("count") >= 0)
    return running_counts.filter(is_median).select(key, value)
