"""What a task has to hold or read must not grow with the number of transactions or month ends."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplens.operators import cleaning, totals
from shoplens.plans import inputs, jobs
from shoplens.sources.raw import PURCHASES_SCHEMA


def _aggregated_keys(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return re.findall(r"Aggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)


def test_restatement_keeps_no_table_of_transactions(spark, sf001, capsys):
    keys = _aggregated_keys(jobs.revenue_restatement(spark, sf001), capsys)
    assert keys and not any("transaction_id" in k for k in keys)


def test_earlier_purchases_are_not_shuffled_to_find_those_that_arrive_again(spark, capsys):
    # Made-up purchases: 20,000 transactions in two arrivals, of which ten come in both.
    nothing = {c.name: F.lit(None).cast(c.dataType) for c in PURCHASES_SCHEMA}
    rows = spark.range(20_010).withColumns(nothing | {
        "transaction_id": F.concat(F.lit("T"), F.col("id") % 20_000), "customer_id": F.lit("C1"),
        "transaction_date": F.lit("2025-03-01").cast("date"), "product_category": F.lit("Books"),
        "payment_method": F.lit("Cash"), "amount": F.lit(1.0),
        "ingested_at": F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        changes = totals.changed_totals(rows.where("id < 10000").drop("id"), rows.where("id >= 10000").drop("id"))
        capsys.readouterr()
        changes.explain()
        plan = capsys.readouterr().out
        assert changes.agg(F.sum("n")).first()[0] == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_versions_are_sorted_by_a_hash_before_their_ids(spark, sf001, capsys):
    rows = inputs.raw_purchases(spark, sf001)
    for df in (cleaning.latest_by(rows, "transaction_id", "ingested_at"), totals.changed_totals(rows, rows)):
        capsys.readouterr()
        df.explain()
        keys = re.findall(r"SortAggregate\(key=\[([^\]]*transaction_id[^\]]*)\]", capsys.readouterr().out)
        assert keys and not any(k.startswith("transaction_id") for k in keys)


def test_customers_are_classified_once_for_both_tables(spark, sf001, scratch_dir, monkeypatch):
    calls = []
    real = cleaning.latest_by
    monkeypatch.setattr(cleaning, "latest_by", lambda *args: calls.append(args) or real(*args))
    jobs.load_customers(spark, sf001, output_dir=f"{scratch_dir}/clean")
    assert len(calls) == 1
