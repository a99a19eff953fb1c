"""Skew-tolerant running aggregates, ranks and as-of joins.

A window function sorts each group in a single task, which stalls a job when one customer has a
third of the rows. These operators range-partition the rows evenly instead, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillstar.session import materialize

Aggregate = Callable[[str], Column]


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add one column per entry in ``aggregates``, computed over the preceding rows in the group.

    Each aggregate must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    It is null for a group's first row. ``order_by`` is ascending and must be unique within a group.

    Partial aggregates are computed per group and range partition, then accumulated across
    partitions. The carry-over from earlier partitions is prepended to each one as an extra row.
    """
    with_values = df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    repartitioned = with_values.repartitionByRange(*keys, *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", spark_partition_id()), "slices"
    )

    def build_running_aggs(
        partition_cols: Sequence[str], *order_cols: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    partial_aggs = [
        agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
    ]
    has_value = greatest(lit(False), *(col(name).isNotNull() for name in aggregates))
    carry_over = with_partition_id.groupBy(*keys, "_slice").agg(*partial_aggs)
    carry_over = carry_over.withColumns(build_running_aggs(keys, "_slice")).filter(
        has_value
    )
    return (
        with_partition_id.withColumn("_is_row", lit(True))
        .unionByName(
            carry_over.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(build_running_aggs([*keys, "_slice"], "_is_row", *order_by))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a greater non-null ``value_col``. Ties share it."""
    value_counts = df.groupBy(value_col).count().withColumn("_negated", -col(value_col))
    running_counts = aggregate_preceding(
        value_counts, [], ["_negated"], {"_above": (F.sum, col("count"))}
    )
    ranks = running_counts.select(
        value_col, (coalesce("_above", lit(0)) + 1).alias(output_col)
    )
    return df.join(ranks, value_col).select(*df.columns, output_col)


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each probe row to the latest event with the same keys at or before its ``time_col``.

    ``output_col`` is a struct of the event's time and other non-key columns, which break ties in
    descending order. It is null if no event matches. Null keys and times never match.
    """
    join_keys = [*keys, time_col]
    probe_times = probes.select(*join_keys).dropna().distinct()
    event = struct(
        time_col, *(column for column in events.columns if column not in join_keys)
    )
    candidate_events = (
        events.filter(col(time_col).isNotNull())
        .join(
            materialize(probes.select(*keys).distinct(), "keys"),
            list(keys),
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(F.max(event).alias("_event"))
    )
    timeline = candidate_events.withColumn("_is_probe", lit(False)).unionByName(
        probe_times.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    latest_event_agg = {output_col: (F.max, col("_event"))}
    matches = aggregate_preceding(
        timeline, keys, [time_col, "_is_probe"], latest_event_agg
    ).filter("_is_probe")
    return probes.join(matches.select(*join_keys, output_col), join_keys, "left")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``position``.

    Spark also applies the limit before the shuffle, so each task emits few rows for a large group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)
