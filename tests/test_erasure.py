"""Erased customers leave no trace in the stored tables, and revenue stays."""

from __future__ import annotations

import pytest

from shoplens.operators import history
from shoplens.plans import erasure, inputs, jobs
from shoplens.sources.sinks import list_names, path_join, write_table
from shoplens.sources.versions import current_version


def totals(purchases):
    return sorted(map(tuple, purchases.groupBy("transaction_date", "product_category", "payment_method")
                      .agg({"amount": "sum", "*": "count"}).collect()))


def test_erasure_keeps_revenue_and_runs_again_without_change(spark, sf001, scratch_dir):
    store = path_join(scratch_dir, "store")
    erased = jobs.erase_deleted_customers(spark, sf001, store_dir=store)
    deleted = {r[0] for r in history.deleted_customers(
        inputs.clean_customers(spark, sf001), inputs.raw_customer_updates(spark, sf001)).collect()}
    before = inputs.clean_purchases(spark, sf001)
    assert deleted & {r[0] for r in before.select("customer_id").distinct().collect()}
    assert not deleted & {r[0] for r in erased.select("customer_id").distinct().collect()}
    assert totals(erased) == totals(before)
    profile = spark.read.parquet(current_version(spark, path_join(store, "customer_profile")))
    assert profile.count() and not deleted & {r[0] for r in profile.select("customer_id").collect()}
    # The versions that named the customers were made in the same run and are gone.
    versions = {t: list_names(spark, path_join(store, t)) for t in ("purchases", "customer_profile")}
    assert all(len(v) == 1 for v in versions.values())

    again = jobs.erase_deleted_customers(spark, sf001, store_dir=store)
    assert versions == {t: list_names(spark, path_join(store, t)) for t in versions}
    assert sorted(again.collect()) == sorted(erased.collect())


def test_a_stop_halfway_loses_nothing(spark, sf001, scratch_dir, monkeypatch):
    store = path_join(scratch_dir, "store")
    whole = jobs.erase_deleted_customers(spark, sf001, store_dir=path_join(scratch_dir, "whole")).collect()
    publish = erasure.publish_version

    def stop(df, table):
        if table.endswith("customer_profile"):
            raise RuntimeError("stopped")
        # Written in part: no mark says that the version is complete.
        write_table(df.limit(3), path_join(table, "00000002-part", "half"))
        return publish(df, table)

    monkeypatch.setattr(erasure, "publish_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.erase_deleted_customers(spark, sf001, store_dir=store)
    profile = current_version(spark, path_join(store, "customer_profile"))
    assert spark.read.parquet(profile).count() == inputs.clean_customers(spark, sf001).count()
    monkeypatch.undo()
    assert sorted(jobs.erase_deleted_customers(spark, sf001, store_dir=store).collect()) == sorted(whole)
    assert current_version(spark, path_join(store, "customer_profile")) != profile
