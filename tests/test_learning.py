"""Evaluate the models on holdout periods, against simple baselines, and on injected anomalies."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_matches_sql, line, rows, create_raw_lines_df, values
from tillstar.learning import anomalies, forecast, queries, repeat, segments
from tillstar.model.lines import good_lines
from tillstar.plain_sql import with_ctes
from tillstar.sources.extracts import Extracts

CUTOFF = date(2011, 9, 10)


@pytest.fixture
def sample(samples) -> str:
    return str(samples / "sf0.01")


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, sample):
    forecast_df = queries.forecast_daily_revenue(spark, sample)
    records = rows(
        forecast_df, "market", "day", "forecast", "double(baseline)", "double(actual)"
    )
    predicted, baseline, actual = np.array([row[2:] for row in records]).T
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()

    train_df = (
        Extracts(spark, sample)
        .lines()
        .filter(col("day") < queries.HOLDOUT_PERIOD.first)
    )
    reference_df = forecast.forecast_sales(
        forecast.daily_sales(train_df), queries.HOLDOUT_PERIOD
    )
    assert [row[2] for row in rows(reference_df)] == pytest.approx(predicted, abs=0.011)


def test_every_known_market_gets_a_forecast_for_every_day(spark, awkward_extracts):
    expected_sql = """
        WITH sales AS (SELECT market, day, sum(amount) AS sales FROM purchases GROUP BY ALL),
        grid AS (SELECT DISTINCT market, unnest(range(28))::INT AS n
                 FROM sales WHERE market NOTNULL AND day < '2011-10-01')
        SELECT g.market, DATE '2011-10-01' + n AS day,
               coalesce(b.sales, 0) AS baseline, coalesce(a.sales, 0) AS actual
        FROM grid g
        LEFT JOIN sales a ON a.market = g.market AND a.day = DATE '2011-10-01' + n
        LEFT JOIN sales b ON b.market = g.market AND b.day = DATE '2011-09-24' + n % 7
    """
    forecast_df = queries.forecast_daily_revenue(spark, awkward_extracts)
    assert_matches_sql(forecast_df, awkward_extracts, with_ctes(expected_sql))
    assert all(0 <= value < math.inf for value in values(forecast_df, "forecast"))


def test_repeat_scores_meet_auc_and_brier_baselines_without_data_leakage(spark, sample):
    records = rows(queries.repeat_purchase_scores(spark, sample))
    _, recency, labels, scores = np.array(records, dtype=float).T
    repurchased = labels == 1
    assert (
        area_under_curve(scores, repurchased)
        >= area_under_curve(-recency, repurchased) - 0.03
    )
    assert ((scores - labels) ** 2).mean() < labels.var()

    train_df = Extracts(spark, sample).lines().filter(col("day") < CUTOFF)
    reference_rows = rows(repeat.score_repeat_purchases(train_df, CUTOFF))
    assert [row[-1] for row in reference_rows] == pytest.approx(scores, abs=1e-9)


def test_every_buyer_before_cutoff_gets_a_repeat_score(spark, awkward_extracts):
    expected_sql = f"""
        SELECT customer_id, DATE '{CUTOFF}' - max(day) FILTER (day < '{CUTOFF}') AS recency_days,
               bool_or(day BETWEEN '{CUTOFF}' AND '2011-12-08') AS bought_again
        FROM purchases WHERE customer_id NOTNULL GROUP BY customer_id HAVING recency_days NOTNULL
    """
    scored_df = queries.repeat_purchase_scores(spark, awkward_extracts)
    assert_matches_sql(scored_df, awkward_extracts, with_ctes(expected_sql))
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))


def test_segments_have_lower_inertia_than_spend_quintiles(spark, sample):
    segments_df = queries.customer_segments(spark, sample)
    data = np.array(
        rows(segments_df, "gross", "recency_days", "invoices", "segment"), dtype=float
    )
    log_features = np.log1p(data[:, :3])
    labels = data[:, 3].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    baseline_sse = sum(
        ((band - band.mean(0)) ** 2).sum() for band in np.array_split(points, 5)
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.8 * baseline_sse


def test_every_buyer_gets_a_segment(spark, awkward_extracts):
    expected_sql = """
        SELECT customer_id, (SELECT max(day) FROM purchases) - max(day) AS recency_days,
               count(DISTINCT invoice_id) AS invoices, sum(amount) AS gross
        FROM purchases WHERE customer_id NOTNULL GROUP BY customer_id
    """
    segments_df = queries.customer_segments(spark, awkward_extracts)
    assert_matches_sql(segments_df, awkward_extracts, with_ctes(expected_sql))


def test_buyers_with_identical_features_share_a_segment(spark):
    lines_df = good_lines(
        create_raw_lines_df(spark, *(line(customer_id=str(i)) for i in range(7)))
    )
    assert len(set(values(segments.segment_customers(lines_df), "segment"))) == 1


def test_injected_anomalies_score_highest_with_expected_main_signal(spark):
    customer_profiles = {
        "7": {},
        "8": {"country": "Twinland", "invoice_date": "2010-03-01 03:00"},
        "9": {"stock_code": "SOFA", "price": "900"},
    }
    inliers = [
        line(
            invoice_id=f"{customer}-{n}",
            customer_id=customer,
            quantity=str(2 + n % 2),
            **profile,
        )
        for customer, profile in customer_profiles.items()
        for n in range(40)
    ]
    outliers = [
        line(invoice_id="quantity", customer_id=None, quantity="5000"),
        line(invoice_id="price", customer_id=None, price="150"),
        line(invoice_id="total", stock_code="SOFA", price="900"),
        line(invoice_id="timing", invoice_date="2010-03-01 03:00"),
        line(invoice_id="destination", country="Twinland"),
    ]
    scored_df = anomalies.score_invoices(
        good_lines(create_raw_lines_df(spark, *inliers, *outliers))
    )
    top_rows = rows(scored_df, "score", "invoice_id", "main_signal")[-5:]
    assert {row[1:] for row in top_rows} == {
        (signal, signal) for signal in anomalies.SIGNALS
    }


def test_every_invoice_gets_a_finite_score(spark, awkward_extracts):
    expected_sql = """
        SELECT invoice_id, count(*) AS line_count, coalesce(sum(amount), 0) AS base_total
        FROM lines WHERE invoice_id NOTNULL GROUP BY invoice_id
    """
    scored_df = queries.unusual_invoices(spark, awkward_extracts)
    assert_matches_sql(scored_df, awkward_extracts, with_ctes(expected_sql))
    assert all(0 <= score < math.inf for score in values(scored_df, "score"))
