"""Restated revenue and suspect amounts on small purchase feeds made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.selection import value_at_rank
from shoplens.operators import cleaning, corrections
from shoplens.plans import inputs, jobs
from shoplens.sources.raw import PURCHASES_SCHEMA
from shoplens.sources.sinks import list_names, path_join
from shoplens.sources.versions import current_version


def feed(spark, rows):
    """Received versions as (transaction, day of purchase, amount, arrival)."""
    full = [(i, "CUST_000000001", day, "Books", amount, 1, "Cash", 0, 9, arrival, 1) for i, day, amount, arrival in rows]
    return spark.createDataFrame(full, PURCHASES_SCHEMA)


def test_every_change_after_the_close_has_its_column(spark):
    may, june = dt.date(2025, 5, 20), dt.date(2025, 6, 2)
    soon, last, after, later = (dt.datetime(2025, 5, 21), dt.datetime(2025, 5, 31, 23, 59, 59, 999999),
                                dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 5))
    raw = feed(spark, [
        ("kept", may, 10.0, soon), ("kept", may, 10.0, soon), ("kept", may, 10.0, later),
        ("late", may, 20.0, after),
        ("in time", may, 1.0, last),
        ("withdrawn", may, 40.0, soon), ("withdrawn", may, None, later),
        ("corrected", may, 100.0, soon), ("corrected", may, 90.5, after), ("corrected", may, 95.0, later),
        ("moved", may, 7.0, soon), ("moved", june, 7.0, later),
    ])
    rows = {r[0]: tuple(map(float, r[1:])) for r in corrections.revenue_restatement(raw).collect()}
    assert rows == {"2025-05": (158.0, 20.0, 47.0, -5.0, 126.0), "2025-06": (0.0, 7.0, 0.0, 0.0, 7.0)}
    assert corrections.revenue_restatement(raw.limit(0)).count() == 0


def test_suspects_are_judged_by_their_own_category(spark):
    amounts = [("Books", Decimal(a)) for a in ("1.00", "2.00", "2.01", "200.00", "200.01", "900000.00")]
    amounts += [("Toys", Decimal("500.00"))] * 3
    rows = [(str(i), "c", dt.date(2025, 1, 1), category, amount) for i, (category, amount) in enumerate(amounts)]
    purchases = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date date, "
                                            f"product_category string, amount {cleaning.MONEY}")
    found = corrections.suspect_amounts(purchases).collect()
    assert [(r["amount"], r["category_median"]) for r in found] == [(Decimal("900000.00"), Decimal("2.01"))]
    assert {r["transaction_id"] for r in corrections.suspect_amounts(purchases, factor=99).collect()} == {"3", "4", "5"}


def test_ranks_in_groups_equal_a_plain_sort(spark):
    # One group holds nearly all rows; values differ in low and in high digits.
    rows = [("huge", (i * 7919) % 100_003 * (1 << 30 if i % 50 == 0 else 1)) for i in range(20_000)]
    rows += [("small", 5), ("small", 1 << 62), ("small", 0), (None, 3), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    found = {r["g"]: r["v"] for r in value_at_rank(df, "g", "v", F.ceil(F.col("n") / 2)).collect()}
    huge = sorted(v for g, v in rows if g == "huge")
    assert found == {"huge": huge[9_999], "small": 5}


def test_recovered_purchases_move_to_the_clean_table_once(spark, sf01, scratch_dir):
    recovered = jobs.quarantine_replay(spark, sf01, store_dir=scratch_dir)
    ids = {r[0] for r in recovered.select("transaction_id").collect()}

    def stored(name):
        table = spark.read.parquet(current_version(spark, path_join(scratch_dir, name)))
        return [r[0] for r in table.select("transaction_id").collect()]

    clean = {r[0] for r in inputs.clean_purchases(spark, sf01).select("transaction_id").collect()}
    held = {r[0] for r in jobs.purchase_quarantine(spark, sf01).select("transaction_id").collect()}
    assert ids and ids < held and not ids & clean
    assert sorted(stored("purchases")) == sorted(clean | ids)
    assert sorted(stored("purchase_quarantine")) == sorted(held - ids)
    versions = [list_names(spark, path_join(scratch_dir, t)) for t in ("purchases", "purchase_quarantine")]
    again = jobs.quarantine_replay(spark, sf01, store_dir=scratch_dir)
    assert sorted(again.collect()) == sorted(recovered.collect())
    assert versions == [list_names(spark, path_join(scratch_dir, t)) for t in ("purchases", "purchase_quarantine")]
