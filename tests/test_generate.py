"""Generators: values stay in their domains, rows do not depend on partitioning, and the output
runs through the loaders unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.normalize import LOCATIONS, MEMBERSHIP_LEVELS, PAYMENT_METHODS, PRODUCT_CATEGORIES
from shoplens.operators import cleaning
from shoplens.sources import generate


def test_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate_purchases(spark, 2000, 300, partitions=2)
    b = generate.generate_purchases(spark, 2000, 300, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate.generate_customers(spark, 500, partitions=3)
    d = generate.generate_customers(spark, 500, partitions=5)
    assert c.exceptAll(d).count() == 0


def test_values_stay_in_their_domains(spark):
    customers = generate.generate_customers(spark, 3000)
    stats = customers.agg(
        F.min("age"), F.max("age"), F.min("registration_date"), F.max("registration_date"),
        F.count_distinct("customer_id"),
    ).first()
    assert stats[0] >= 18 and stats[1] <= 75
    assert str(stats[3]) < "2025-12-31" and str(stats[2]) >= "2021-01-01"
    assert stats[4] == 3000
    assert {r[0] for r in customers.select("location").distinct().collect()} <= set(LOCATIONS)
    assert {r[0] for r in customers.select("membership_level").distinct().collect()} <= set(MEMBERSHIP_LEVELS)
    purchases = generate.generate_purchases(spark, 5000, 3000)
    p = purchases.agg(F.min("amount"), F.max("amount"), F.min("quantity"), F.max("quantity"),
                      F.max("transaction_date"), F.min("hour_of_day"), F.max("hour_of_day")).first()
    assert p[0] >= 10 and p[1] <= 500 and p[2] >= 1 and p[3] <= 10 and str(p[4]) <= "2025-12-31"
    assert p[5] >= 0 and p[6] <= 23
    assert {r[0] for r in purchases.select("product_category").distinct().collect()} <= set(PRODUCT_CATEGORIES)
    assert {r[0] for r in purchases.select("payment_method").distinct().collect()} <= set(PAYMENT_METHODS)
    known = purchases.join(customers, "customer_id", "left_anti").count()
    assert known == 0


def test_generated_rows_are_all_valid(spark):
    customers = generate.generate_customers(spark, 400)
    purchases = generate.generate_purchases(spark, 3000, 400)
    assert cleaning.load_customers(customers).count() == 400
    assert cleaning.load_purchases(purchases).count() == 3000
    assert cleaning.customer_quarantine(customers).count() == 0
