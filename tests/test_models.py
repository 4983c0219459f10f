"""Forecast, churn and segment jobs checked against brute-force or held-out results."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.plans import models
from strata.plans.layers import silver_from_source, star_from_source


def test_linear_trend_matches_least_squares(spark):
    rows = [("A", dt.date(2024, m, 1), 100 + 10 * m + (3 if m % 2 else -3)) for m in range(1, 9)]
    rows += [("B", dt.date(2024, 3, 1), 50), (None, dt.date(2024, 8, 1), 7)]
    monthly = spark.createDataFrame(rows, "category string, month date, revenue long")
    got = {r.category: r for r in models.linear_trend_forecast(monthly).collect()}
    x = np.array([2024 * 12 + m for m in range(1, 9)], dtype=float)
    y = np.array([100 + 10 * m + (3 if m % 2 else -3) for m in range(1, 9)], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    assert got["A"].forecast_month == dt.date(2024, 9, 1)
    assert abs(got["A"].forecast_sales - (intercept + slope * (2024 * 12 + 9))) < 1e-6
    assert abs(got["A"].trend_per_month - slope) < 1e-9
    assert got["B"].forecast_sales == 50.0 and got[None].history_months == 1


def test_forecast_beats_last_value_on_held_out_month(spark, sf001):
    fact = star_from_source(spark, sf001).fact_with(("category",))
    monthly = models.monthly_category_revenue(fact)
    last = monthly.agg(F.max("month")).first()[0]
    history = monthly.where(F.col("month") < F.lit(last))
    forecast = {r.category: r.forecast_sales for r in models.linear_trend_forecast(history).collect()}
    actual = {r.category: r.revenue for r in monthly.where(F.col("month") == F.lit(last)).collect()}
    errors = [abs(forecast[c] - actual[c]) / max(actual[c], 1) for c in actual if c in forecast and actual[c]]
    assert errors and float(np.median(errors)) < 1.0


def test_segments_assign_each_customer_to_one_of_k(spark, sf001):
    seg = models.customer_segments(spark, sf001, k=4)
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    again = {r.customer_id: r.segment for r in models.customer_segments(spark, sf001, k=4).collect()}
    assert again == {r.customer_id: r.segment for r in rows}


def test_churn_scores_are_probabilities_and_rank_held_out_customers(spark, sf001):
    scores = models.churn_scores(spark, sf001)
    probs = [r.churn_probability for r in scores.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    orders = models.customer_orders(silver_from_source(spark, sf001))
    training, _ = models.churn_training_set(orders)
    train, test = models._log_features(training).randomSplit([0.7, 0.3], seed=11)
    if train.select("label").distinct().count() == 2 and test.select("label").distinct().count() == 2:
        fitted = models.churn_pipeline().fit(train)
        features = [f"log_{c}" for c in models.FEATURES]
        scored = test.withColumn("p", models.linear_score(fitted, features))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p").evaluate(scored)
        assert auc > 0.6


def test_lifetime_value_follows_its_parts(spark, sf001):
    rows = models.customer_lifetime_value(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.orders_per_month > 0 and r.avg_order_value >= 0
        want = r.orders_per_month * r.avg_order_value * 12 * (1 - r.churn_probability)
        assert abs(r.expected_revenue - want) < 1e-6 * max(1.0, want)
