"""The whole-run job writes every table, equal to the single jobs; the k sweep reports each k."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import inputs, jobs


def test_whole_run_tables_equal_single_jobs(spark, sf001, scratch_dir):
    written = {r["table"]: r for r in jobs.customer_behavior_batch(spark, sf001, output_dir=scratch_dir).collect()}
    for name in ("customers", "purchases", "customer_profile", "customer_segments", "cluster_profile",
                 "reports/segment_distribution", "reports/executive_summary", "reports/cohort_metrics"):
        assert name in written, name
    assert written["customers"]["rows"] == inputs.clean_customers(spark, sf001).count()
    assert written["purchases"]["rows"] == inputs.clean_purchases(spark, sf001).count()
    profile = spark.read.parquet(written["customer_profile"]["path"])
    expected = inputs.profile(spark, sf001)
    assert profile.exceptAll(expected.select(*profile.columns)).count() == 0
    segments = spark.read.parquet(written["reports/segment_distribution"]["path"])
    assert segments.exceptAll(jobs.segment_distribution(spark, sf001)).count() == 0
    sizes = spark.read.parquet(written["cluster_profile"]["path"]).agg(F.sum("size")).first()[0]
    clustered = spark.read.parquet(written["customer_segments"]["path"]).filter("cluster is not null").count()
    assert sizes == clustered


def test_k_sweep_reports_cost_and_silhouette_per_k(spark, sf001):
    rows = jobs.kmeans_k_sweep(spark, sf001, ks=(2, 3, 4)).collect()
    assert [r["k"] for r in rows] == [2, 3, 4]
    for r in rows:
        assert r["training_cost"] >= 0
        assert r["silhouette"] is None or -1.0 <= r["silhouette"] <= 1.0
