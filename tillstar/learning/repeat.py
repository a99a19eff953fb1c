"""Repeat-purchase propensity, from a logistic regression on point-in-time customer snapshots.

The model trains on snapshots from past dates whose outcomes are known. One snapshot is taken a year
before the cutoff and flagged as being in the same season, so the predicted probabilities reflect
seasonal demand.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillstar.model.lines import filter_purchases
from tillstar.session import materialize

_YEAR = timedelta(364)


def score_repeat_purchases(
    lines_df: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Score customers who bought before ``cutoff`` on their probability of buying in the horizon.

    ``bought_again`` is the actual outcome, for evaluation. Later lines do not leak into ``score``.
    """
    horizon = timedelta(horizon_days)
    training_dates = {
        cutoff - horizon,
        cutoff - 2 * horizon,
        cutoff - max(_YEAR, horizon),
    }
    snapshots_df = materialize(
        _build_customer_snapshots(
            lines_df, [*sorted(training_dates), cutoff], horizon_days
        ),
        "standings",
    )
    features_df = snapshots_df.withColumn("features", _feature_vector(cutoff))
    training_df = features_df.filter(col("as_of") < cutoff)
    training_df = training_df.withColumn("label", col("bought_again").cast("double"))
    current_df = features_df.filter(col("as_of") == cutoff)
    n_examples, n_positives = training_df.select(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < n_positives < n_examples:
        model = LogisticRegression(regParam=0.005, maxIter=40, tol=1e-5).fit(
            training_df
        )
        probability = vector_to_array(col("probability"))[1]
        scored_df = model.transform(current_df).withColumn("score", probability)
    else:
        scored_df = current_df.withColumn(
            "score", lit((n_positives + 1) / (n_examples + 2))
        )
    return scored_df.select("customer_id", "recency_days", "bought_again", "score")


def _build_customer_snapshots(
    lines_df: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build purchase history features and a repeat-purchase label per customer and as-of date."""
    by_customer_day = filter_purchases(lines_df, "customer_id").groupBy(
        "customer_id", "day"
    )
    age_days = datediff("as_of", "day")
    past_visit_age = when(age_days > 0, age_days)
    return (
        by_customer_day.agg(F.sum("amount").alias("amount"))
        .withColumn("as_of", explode(array(*map(lit, as_of_dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(past_visit_age).alias("recency_days"),
            F.max(past_visit_age).alias("tenure_days"),
            count(past_visit_age).alias("visits"),
            count_if(past_visit_age <= horizon_days).alias("visits_lately"),
            count_if(past_visit_age <= 3 * horizon_days).alias(
                "visits_of_late_seasons"
            ),
            F.sum(when(age_days > 0, col("amount"))).cast("double").alias("spend"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )


def _feature_vector(cutoff: date) -> Column:
    count_cols = (
        "recency_days",
        "tenure_days",
        "visits",
        "visits_lately",
        "visits_of_late_seasons",
    )
    in_season = col("as_of").isin(cutoff, cutoff - _YEAR).cast("double")
    spend_per_visit = col("spend") / col("visits")
    return array_to_vector(
        array(*map(log1p, count_cols), log1p(spend_per_visit), in_season)
    )
