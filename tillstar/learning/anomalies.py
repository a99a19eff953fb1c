"""Anomaly scores for reviewing invoices before they are reported.

Five signals compare an invoice with a baseline: quantity and price per product, and total, hour
and destination per customer. Baselines are leave-one-out, so an outlier cannot skew its own
baseline, and are smoothed towards shop-wide values for customers with little history. Each signal
is a surprisal in nats, so the scores are additive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    nullif,
    struct,
    try_element_at,
)

from tillstar.functions.money import coalesce_zero, total
from tillstar.session import run_concurrently, materialize, small_scans

SIGNALS = ("quantity", "price", "total", "timing", "destination")
_CATEGORICAL_SIGNALS = ("timing", "destination")

# Weight of the prior, in pseudo-observations.
_PRIOR_WEIGHT = 3.0
# Prior standard deviations on the log scale.
_PRIOR_SPREAD = {"quantity": 1.0, "price": 0.2, "total": 1.0}
_DEGREES_OF_FREEDOM = 4


def score_invoices(lines_df: DataFrame) -> DataFrame:
    """Return one row per invoice with each signal's score, their sum and the ``main_signal``."""
    with small_scans(lines_df.sparkSession):
        invoices_df = materialize(_score_product_signals(lines_df), "invoices")
    scored_df = _score_customer_signals(invoices_df)
    scores = [col(f"{signal}_score") for signal in SIGNALS]
    named_scores = (
        struct(score.alias("score"), lit(name).alias("name"))
        for score, name in zip(scores, SIGNALS)
    )
    return scored_df.fillna(0.0, [f"{signal}_score" for signal in SIGNALS]).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "market",
        "line_count",
        "base_total",
        *scores,
        sum(scores).alias("score"),
        greatest(*named_scores)["name"].alias("main_signal"),
    )


def _score_product_signals(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines by invoice, keeping the maximum quantity and price surprisals."""
    features_df = lines_df.filter(col("invoice_id").isNotNull()).select(
        "invoice_id",
        "stock_code",
        "customer_id",
        "invoice_date",
        "market",
        "amount",
        *(
            log(F.abs(col(name).cast("double"))).alias(name)
            for name in ("quantity", "price")
        ),
    )
    product_stats_df = features_df.groupBy("stock_code").agg(
        _moments("quantity"), _moments("price")
    )
    return (
        features_df.join(
            materialize(product_stats_df, "product-norms"), "stock_code", "left"
        )
        .groupBy("invoice_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("customer_id", "invoice_date", "market")
            ),
            count("*").alias("line_count"),
            total("amount").alias("base_total"),
            *(
                F.max(_numeric_surprisal(name)).alias(f"{name}_score")
                for name in ("quantity", "price")
            ),
        )
        .withColumns(
            {
                "total": log(F.abs("base_total")),
                "timing": hour("invoice_date"),
                "destination": col("market"),
            }
        )
    )


def _score_customer_signals(invoices_df: DataFrame) -> DataFrame:
    """Add the total, timing and destination scores. Guests fall back to shop-wide baselines.

    Each customer's statistics are packed into one row, so invoices are shuffled at most once.
    """

    def count_invoices_by(name: str) -> DataFrame:
        return materialize(
            invoices_df.groupBy(name).agg(count("*").alias(f"shop_{name}")), name
        )

    non_guest_df = invoices_df.filter(col("customer_id").isNotNull())
    stats_df = non_guest_df.groupBy("customer_id").agg(
        count("*").alias("own_invoices"), _moments("total")
    )
    for name in _CATEGORICAL_SIGNALS:
        counts_df = (
            non_guest_df.filter(col(name).isNotNull())
            .groupBy("customer_id", name)
            .count()
        )
        count_map = map_from_entries(collect_list(struct(name, "count"))).alias(
            f"own_{name}"
        )
        stats_df = stats_df.join(
            counts_df.groupBy("customer_id").agg(count_map), "customer_id", "left"
        )
    invoice_count, customer_stats_df, *shop_count_dfs = run_concurrently(
        invoices_df.sparkSession,
        invoices_df.count,
        lambda: materialize(stats_df, "customer-norms"),
        *(partial(count_invoices_by, name) for name in _CATEGORICAL_SIGNALS),
    )
    joined_df = invoices_df.join(customer_stats_df, "customer_id", "left")
    joined_df = joined_df.withColumns(
        {
            f"own_{name}": try_element_at(f"own_{name}", name)
            for name in _CATEGORICAL_SIGNALS
        }
    )
    for name, counts_df in zip(_CATEGORICAL_SIGNALS, shop_count_dfs):
        joined_df = joined_df.join(counts_df, name, "left")
    return joined_df.withColumns(
        {
            "total_score": _numeric_surprisal("total"),
            "timing_score": _categorical_surprisal("timing", invoice_count),
            "destination_score": _categorical_surprisal("destination", invoice_count),
        }
    )


def _moments(signal: str) -> Column:
    value = col(signal)
    return struct(
        count(value).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    ).alias(f"{signal}_norm")


def _numeric_surprisal(signal: str) -> Column:
    """Return a value's surprisal under a leave-one-out Student's t fit to its group."""
    value = col(signal)
    moments = col(f"{signal}_norm")
    n_others = nullif(moments["n"] - 1, lit(0))
    mean = (moments["sum"] - value) / n_others
    sum_sq_dev = greatest(
        moments["squares"] - value * value - n_others * mean * mean, lit(0.0)
    )
    variance = (sum_sq_dev + _PRIOR_WEIGHT * _PRIOR_SPREAD[signal] ** 2) / (
        n_others + _PRIOR_WEIGHT
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(F.pow(value - mean, 2) / variance / _DEGREES_OF_FREEDOM)
    )


def _categorical_surprisal(signal: str, invoice_count: int) -> Column:
    """Return a category's surprisal from customer frequencies smoothed with a shop-wide prior."""
    shop_share = col(f"shop_{signal}") / max(invoice_count, 1)
    smoothed_count = (
        coalesce_zero(col(f"own_{signal}") - 1) + _PRIOR_WEIGHT * shop_share
    )
    return log(
        (coalesce_zero(col("own_invoices") - 1) + _PRIOR_WEIGHT) / smoothed_count
    )
