"""Invariants between reports, on generated data where every purchase has a known customer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, reports
from shoplens.operators.profile import customer_profile
from shoplens.sources import generate

AS_OF = "2025-12-31"


@pytest.fixture(scope="module")
def tables(spark):
    customers = cleaning.load_customers(generate.generate_customers(spark, 800, AS_OF, seed=5), AS_OF)
    purchases = cleaning.load_purchases(generate.generate_purchases(spark, 6000, 800, AS_OF, seed=5), AS_OF)
    profile = customer_profile(customers, purchases, AS_OF)
    return customers, purchases, profile


def test_active_plus_high_risk_is_everyone(tables):
    _, purchases, profile = tables
    s = reports.executive_summary(profile, purchases).first()
    assert s["active_customers"] + s["high_risk_customers"] == s["total_customers"] == 800


def test_counts_per_segment_churn_and_code_sum_to_customers(tables):
    _, _, profile = tables
    for df in (
        reports.segment_distribution(profile),
        reports.churn_distribution(profile),
        reports.rfm_code_distribution(profile),
        reports.segment_churn_matrix(profile),
    ):
        assert df.agg(F.sum("customer_count")).first()[0] == 800


def test_payment_shares_sum_to_one_per_segment(tables):
    _, purchases, profile = tables
    sums = reports.payment_mix_by_segment(profile, purchases).groupBy("customer_segment").agg(
        F.sum("share").alias("s")
    )
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())


def test_location_shares_sum_to_hundred(tables):
    _, _, profile = tables
    sums = reports.location_segment_mix(profile).groupBy("location").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums.collect())
