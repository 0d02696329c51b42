"""Churn predictions rank and fit better than simple rules, and don't look ahead."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from shoplens.operators import forecast
from shoplens.plans import inputs, jobs
from tests.conftest import data_root

DAY = dt.date(2025, 10, 2)


def ranking_quality(score: np.ndarray, positive: np.ndarray) -> float:
    """Area under the ROC curve; equal scores share their mean rank."""
    _, place, times = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(times) - (times - 1) / 2)[place]
    n = positive.sum()
    return (rank[positive].sum() - n * (n + 1) / 2) / (n * (len(score) - n))


def test_predictions_beat_recency_and_a_constant(spark):
    source = os.path.join(data_root(), "sf0.1")
    found = jobs.churn_prediction(spark, source).toPandas()
    purchases = inputs.clean_purchases(spark, source)
    days = forecast.daily_purchases(purchases)
    last = (days.where(F.col("transaction_date") <= F.lit(DAY)).groupBy("customer_id")
            .agg(F.max("transaction_date").alias("last"))).toPandas()
    rows = found.merge(last, on="customer_id")
    assert len(rows) == len(found) and found["customer_id"].is_unique
    churned = rows["churned"].to_numpy(bool)
    assert min(churned.sum(), (~churned).sum()) >= 1_000
    predicted = rows["churn_probability"].to_numpy()
    silence = rows["last"].map(lambda d: (DAY - d).days).to_numpy(float)
    assert ranking_quality(predicted, churned) > ranking_quality(silence, churned)
    earlier = forecast.behaviour_at(days, DAY - dt.timedelta(days=90)).join(
        inputs.clean_customers(spark, source), "customer_id", "left_semi")
    rate = earlier.agg(F.avg((F.col("days_after") == 0).cast("double"))).first()[0]
    assert ((predicted - churned) ** 2).mean() < ((rate - churned) ** 2).mean()


def test_expected_spending_ranks_better_than_past_spending(spark):
    rows = jobs.customer_value_forecast(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(rows) >= 10_000 and rows["expected_spend"].min() >= 0
    ranks = rows[["past_spend", "expected_spend", "actual_spend"]].astype(float).rank()
    quality = ranks.corr()["actual_spend"]
    assert quality["expected_spend"] > quality["past_spend"]
    total = float(rows["actual_spend"].sum())
    assert total / 3 < rows["expected_spend"].sum() < total * 3


def test_later_purchases_only_decide_the_outcome(spark, sf001):
    customers, purchases = inputs.clean_customers(spark, sf001), inputs.clean_purchases(spark, sf001)
    full = forecast.churn_prediction(customers, purchases, str(DAY), "2025-12-31").collect()
    cut = forecast.churn_prediction(customers, purchases.where(F.col("transaction_date") <= F.lit(DAY)),
                                    str(DAY), "2025-12-31").collect()
    known = {r["customer_id"]: r["churn_probability"] for r in cut}
    assert {r["customer_id"] for r in full} == set(known)
    assert all(abs(r["churn_probability"] - known[r["customer_id"]]) < 1e-6 for r in full)
    assert all(r["churned"] for r in cut) and not all(r["churned"] for r in full)


def test_unknown_outcomes_and_missing_history_are_null(spark, sf001):
    customers, purchases = inputs.clean_customers(spark, sf001), inputs.clean_purchases(spark, sf001)
    rows = forecast.churn_prediction(customers, purchases, "2025-10-03", "2025-12-31").collect()
    assert rows and all(r["churned"] is None and 0 <= r["churn_probability"] <= 1 for r in rows)
    rows = forecast.customer_value_forecast(customers, purchases, "2025-01-20", "2025-12-31").collect()
    assert rows and all(r["expected_spend"] is None and r["actual_spend"] is not None for r in rows)
    rows = forecast.churn_prediction(customers, purchases, "2025-01-20", "2025-12-31").collect()
    assert rows and all(r["churn_probability"] is None and r["churned"] is not None for r in rows)
    assert forecast.churn_prediction(customers, purchases.limit(0), str(DAY), "2025-12-31").count() == 0
