"""Approximate answers stay within their stated tolerances of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplens.plans import inputs, jobs


def test_amount_quantiles_within_one_percent_in_rank(spark, sf01):
    amounts = sorted(float(r[0]) for r in inputs.clean_purchases(spark, sf01).select("amount").collect())
    n = len(amounts)
    for row in jobs.approx_amount_quantiles(spark, sf01).collect():
        target = math.ceil(row["probability"] * n)
        first = amounts.index(row["amount"]) + 1
        last = n - amounts[::-1].index(row["amount"])
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_daily_buyers_within_five_percent(spark, sf01):
    exact = {
        r[0]: (r[1], r[2])
        for r in inputs.clean_purchases(spark, sf01).groupBy("transaction_date")
        .agg(F.count_distinct("customer_id"), F.count(F.lit(1))).collect()
    }
    got = jobs.approx_daily_active_buyers(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        buyers, count = exact[r["transaction_date"]]
        assert r["transaction_count"] == count
        assert 0.95 * buyers <= r["approx_buyers"] <= 1.05 * buyers


def test_cohort_buyers_within_five_percent(spark, sf01):
    exact = {r["cohort_month"]: r for r in jobs.cohort_metrics(spark, sf01).collect()}
    got = jobs.approx_cohort_buyers(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["cohort_month"]]
        assert r["total_transactions"] == e["total_transactions"]
        assert 0.95 * e["cohort_size"] <= r["approx_buyers"] <= 1.05 * e["cohort_size"]


def test_segment_spend_quantiles_within_one_percent_in_rank(spark, sf01):
    profile = inputs.profile(spark, sf01)
    by_segment: dict[str, list] = {}
    for r in profile.select("customer_segment", "total_spent").collect():
        by_segment.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_segment_spend_quantiles(spark, sf01).collect():
        values = sorted(by_segment[r["customer_segment"]])
        n = len(values)
        assert r["customer_count"] == n
        for p, v in ((0.5, r["median_spent"]), (0.9, r["p90_spent"])):
            target = math.ceil(p * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n
