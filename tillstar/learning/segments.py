"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, struct

from tillstar.reports.customers import aggregate_activity, compute_rfm
from tillstar.session import materialize

RFM_COLUMNS = ("recency_days", "invoices", "gross")


def segment_customers(
    lines_df: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM metrics and a ``segment`` from 0 to ``n_segments - 1``.

    The metrics are long-tailed and differ in units, so they are log-transformed and standardised.
    """
    rfm_df = compute_rfm(aggregate_activity(lines_df)).select(
        "customer_id", *RFM_COLUMNS
    )
    rfm_df = materialize(rfm_df, "buyers")
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    n_customers, *moments = rfm_df.select(
        count("*"), *(struct(avg(value), stddev_pop(value)) for value in log_cols)
    ).first()
    if n_customers < 2:
        return rfm_df.withColumn("segment", lit(0))
    scaled_cols = [
        (value - mean) / (std or 1.0) for value, (mean, std) in zip(log_cols, moments)
    ]
    features_df = rfm_df.withColumn("point", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=50,
        tol=0.005,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("point")
