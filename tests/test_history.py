"""Change-feed merge: cutoff, idempotence, and history laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import cleaning, history
from shoplens.plans import inputs, jobs


def test_cutoff_before_every_change_gives_the_snapshot(spark, sf001):
    updates = inputs.raw_customer_updates(spark, sf001)
    first_change = updates.agg(F.min("changed_at")).first()[0]
    cutoff = str(first_change - dt.timedelta(seconds=1))
    current = inputs.clean_customers(spark, sf001)
    merged = history.merge_customer_changes(current, updates, cutoff=cutoff)
    expected = current.select(
        "customer_id", *cleaning.CUSTOMER_VALUE_COLUMNS,
        F.lit("snapshot").alias("source"), F.col("updated_at").alias("version_time"),
    )
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0


def test_merging_the_same_changes_again_changes_nothing(spark, sf001):
    updates = inputs.raw_customer_updates(spark, sf001)
    once = history.merge_customer_changes(inputs.clean_customers(spark, sf001), updates)
    twice = history.merge_customer_changes(history.merged_as_current(once), updates)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_changes_are_merged_into_the_stored_table(spark, sf001, scratch_dir):
    cutoff = "2025-11-15 00:00:00"
    whole = jobs.merge_customer_updates(spark, sf001)
    jobs.merge_customer_updates(spark, sf001, cutoff=cutoff, output_dir=scratch_dir)
    for _ in range(2):
        merged = jobs.merge_customer_updates(spark, sf001, output_dir=scratch_dir)
        assert sorted(merged.collect()) == sorted(whole.collect())

    # Changes that are no longer in the feed stay merged, and are still told from snapshot rows.
    updates = inputs.raw_customer_updates(spark, sf001)
    later = history.merge_customer_changes(
        history.merged_as_current(whole), updates.filter(F.col("changed_at") > F.lit(cutoff).cast("timestamp_ntz")))
    assert sorted(later.collect()) == sorted(whole.collect())


def test_history_intervals_do_not_overlap(spark, sf001):
    h = history.customer_history(inputs.raw_customers(spark, sf001), inputs.raw_customer_updates(spark, sf001))
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    checked = h.withColumn("next_from", F.lead("valid_from").over(w))
    assert checked.filter(F.col("valid_to").isNull() & F.col("next_from").isNotNull()).count() == 0
    assert checked.filter(F.col("next_from") < F.col("valid_to")).count() == 0
    assert h.filter(F.col("is_current") != F.col("valid_to").isNull()).count() == 0
    assert h.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).filter("c > 1").count() == 0
