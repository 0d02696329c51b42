"""Scoring rules on a hand-computed set of customers and on both sides of every cut.

The customers and purchases below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.rfm import churn_risk, frequency_score, monetary_score, recency_score, segment_label
from shoplens.operators import profile as profile_ops
from shoplens.operators import reports

AS_OF = "2024-12-31"
D = dt.date


def _customers(spark, ids):
    rows = [(c, 30, "F", "North", "Gold", D(2020, 1, 1), dt.datetime(2024, 1, 1)) for c in ids]
    return spark.createDataFrame(
        rows,
        "customer_id string, age int, gender string, location string, membership_level string, "
        "registration_date date, updated_at timestamp_ntz",
    )


def _purchases(spark, spec):
    rows = []
    n = 0
    for customer, count, amount, day, category in spec:
        for _ in range(count):
            rows.append((f"T{n:05d}", customer, day, category, Decimal(amount), 1, "Cash",
                         1 if day.isoweekday() in (6, 7) else 0, 10, dt.datetime(2024, 12, 31), 1))
            n += 1
    return spark.createDataFrame(
        rows,
        "transaction_id string, customer_id string, transaction_date date, product_category string, "
        "amount decimal(12,2), quantity int, payment_method string, is_weekend int, hour_of_day int, "
        "ingested_at timestamp_ntz, batch_id bigint",
    )


SPEC = [
    ("B", 1, "10.00", D(2024, 12, 31), "Food"),
    ("C", 1, "200.00", D(2024, 11, 2), "Food"),
    ("C", 1, "200.00", D(2024, 11, 3), "Food"),
    ("C", 1, "100.00", D(2024, 12, 1), "Toys"),
    ("D", 2, "500.00", D(2024, 10, 1), "Home"),
    ("E", 1, "500.00", D(2024, 10, 1), "Home"),
    ("E", 1, "490.01", D(2024, 10, 1), "Home"),
    ("E", 1, "10.00", D(2024, 10, 1), "Home"),
    ("F", 1, "25.00", D(2024, 10, 2), "Books"),
    ("G", 50, "100.00", D(2024, 12, 31), "Sports"),
    ("H", 10, "500.00", D(2024, 12, 31), "Beauty"),
    ("I", 50, "10.00", D(2024, 7, 3), "Clothing"),
    ("UNKNOWN", 1, "50.00", D(2024, 12, 30), "Food"),
]

# customer: (recency, spent, frequency, rfm, segment, risk)
EXPECTED = {
    "A": (999, "0.00", 0.0, "111", "Lost", "High"),
    "B": (0, "10.00", 1.0, "511", "Potential Loyalists", "Low"),
    "C": (30, "500.00", 0.1, "512", "Potential Loyalists", "Low"),
    "D": (91, "1000.00", 2.0, "213", "Regular", "High"),
    "E": (91, "1000.01", 3.0, "213", "Regular", "High"),
    "F": (90, "25.00", 1.0, "311", "At Risk", "Medium"),
    "G": (0, "5000.00", 50.0, "555", "Champions", "Low"),
    "H": (0, "5000.00", 10.0, "525", "Loyal Customers", "Low"),
    "I": (181, "500.00", 50.0, "152", "Big Spenders", "High"),
}


@pytest.fixture(scope="module")
def fixture_profile(spark):
    customers = _customers(spark, list(EXPECTED))
    purchases = _purchases(spark, SPEC)
    return profile_ops.customer_profile(customers, purchases, AS_OF), purchases


def test_profile_rows(fixture_profile):
    profile, _ = fixture_profile
    rows = {r["customer_id"]: r for r in profile.collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (recency, spent, freq, code, segment, risk) in EXPECTED.items():
        r = rows[cid]
        assert r["recency_days"] == recency, cid
        assert r["total_spent"] == Decimal(spent), cid
        assert r["purchase_frequency"] == pytest.approx(freq), cid
        assert (r["rfm_score"], r["customer_segment"], r["churn_risk"]) == (code, segment, risk), cid
    a = rows["A"]
    assert a["first_purchase_date"] is None and a["weekend_purchases"] is None
    assert a["total_transactions"] == 0 and a["category_diversity"] == 0
    assert rows["C"]["weekend_purchases"] == 3 and rows["C"]["category_diversity"] == 3


def test_category_lists_and_distinct_counts(spark):
    metrics = profile_ops.customer_metrics(_purchases(spark, SPEC))
    c = metrics.filter(F.col("customer_id") == "C").first()
    assert c["categories_purchased"] == ["Food", "Food", "Toys"] and c["distinct_categories"] == 2


def test_high_value_at_risk_and_summary(fixture_profile):
    profile, purchases = fixture_profile
    at_risk = [r["customer_id"] for r in reports.high_value_at_risk(profile).collect()]
    assert at_risk == ["E"]
    s = reports.executive_summary(profile, purchases).first()
    assert s["total_revenue"] == Decimal("13085.01")
    assert s["total_customers"] == 9 and s["active_customers"] == 5 and s["high_risk_customers"] == 4
    assert s["avg_customer_value"] == pytest.approx(13035.01 / 9)
    assert s["retention_rate_pct"] == s["active_pct"] == pytest.approx(500 / 9)


def test_segment_and_churn_counts_sum_to_customers(fixture_profile):
    profile, _ = fixture_profile
    assert sum(r["customer_count"] for r in reports.segment_distribution(profile).collect()) == 9
    assert sum(r["customer_count"] for r in reports.churn_distribution(profile).collect()) == 9


@pytest.mark.parametrize(
    "days,score,risk",
    [(30, 5, "Low"), (31, 4, "Low"), (60, 4, "Low"), (61, 3, "Medium"), (90, 3, "Medium"),
     (91, 2, "High"), (180, 2, "High"), (181, 1, "High"), (999, 1, "High")],
)
def test_recency_cuts(spark, days, score, risk):
    row = spark.range(1).select(recency_score(F.lit(days)).alias("s"), churn_risk(F.lit(days)).alias("r")).first()
    assert (row["s"], row["r"]) == (score, risk)


@pytest.mark.parametrize("n,score", [(4, 1), (5, 2), (14, 2), (15, 3), (29, 3), (30, 4), (49, 4), (50, 5)])
def test_frequency_cuts(spark, n, score):
    assert spark.range(1).select(frequency_score(F.lit(n))).first()[0] == score


@pytest.mark.parametrize(
    "spent,score",
    [("499.99", 1), ("500.00", 2), ("999.99", 2), ("1000.00", 3), ("1000.01", 3), ("1999.99", 3),
     ("2000.00", 4), ("4999.99", 4), ("5000.00", 5)],
)
def test_monetary_cuts_are_exact(spark, spent, score):
    value = F.lit(spent).cast("decimal(18,2)")
    assert spark.range(1).select(monetary_score(value)).first()[0] == score


def test_all_125_codes_follow_the_rule_order(spark):
    codes = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(codes, "r int, f int, m int").select(
        "r", "f", "m", segment_label("r", "f", "m").alias("s")
    )
    counts = {row["s"]: row["n"] for row in df.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"Champions": 1, "Loyal Customers": 4, "Potential Loyalists": 20, "Big Spenders": 36,
                      "At Risk": 16, "Lost": 16, "Regular": 32}


@pytest.mark.parametrize(
    "day,weekday,weekend,holiday",
    [
        (D(2024, 11, 1), 6, 0, 1),   # Friday, first day of the holiday season
        (D(2024, 11, 2), 7, 1, 1),   # Saturday
        (D(2024, 11, 3), 1, 1, 1),   # Sunday
        (D(2024, 11, 4), 2, 0, 1),   # Monday
        (D(2024, 10, 31), 5, 0, 0),  # last day before the season
        (D(2024, 12, 31), 3, 0, 1),  # last day of the season
        (D(2025, 1, 1), 4, 0, 0),    # first day after it
    ],
)
def test_calendar_flags_on_boundaries(spark, day, weekday, weekend, holiday):
    rows = [("T1", "C1", day, "Food", Decimal("1.00"), 1, "Cash", 0, 1, dt.datetime(2025, 1, 2), 1)]
    purchases = spark.createDataFrame(
        rows,
        "transaction_id string, customer_id string, transaction_date date, product_category string, "
        "amount decimal(12,2), quantity int, payment_method string, is_weekend int, hour_of_day int, "
        "ingested_at timestamp_ntz, batch_id bigint",
    )
    r = reports.calendar_features(purchases).first()
    assert (r["day_of_week"], r["is_weekend"], r["is_holiday_season"]) == (weekday, weekend, holiday)
    assert (r["year"], r["month"]) == (day.year, day.month)
