"""Month-end segments need one row per customer and month, not one for every month end."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.test_task_memory import _aggregated_keys

from shoplens.operators import trends
from shoplens.plans import jobs


def test_customers_are_not_aggregated_per_month_end(spark, sf001, capsys):
    for job in (jobs.segment_trend, jobs.customer_value_trend):
        keys = _aggregated_keys(job(spark, sf001), capsys)
        assert keys and not any("customer_id" in k and "month_end" in k for k in keys)


def test_month_ends_need_one_sort_of_the_customers(spark, capsys):
    customers = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    purchases = spark.createDataFrame(
        [("a", dt.date(2024, 5, 1), Decimal(10)), ("a", dt.date(2025, 3, 9), Decimal(5)),
         ("b", dt.date(2025, 12, 31), Decimal(7)), ("unknown", dt.date(2025, 1, 1), Decimal(99))],
        "customer_id string, transaction_date date, amount decimal(12,2)")
    trend = trends.segment_trend(customers, purchases, 2025)
    capsys.readouterr()
    trend.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Sort [") == 1
    rows = trend.collect()
    spent = {}
    for r in rows:
        n, total = spent.get(r["month_end"].month, (0, 0))
        spent[r["month_end"].month] = (n + r["customer_count"],
                                       total + r["customer_count"] * r["avg_lifetime_value"])
    assert {m: (n, round(total, 6)) for m, (n, total) in spent.items()} == {
        m: (3, 10 if m < 3 else 15 if m < 12 else 22) for m in range(1, 13)}
