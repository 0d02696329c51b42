"""A stored clustering labels other customers without refitting; offers follow from the labels."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from shoplens.operators import cluster_model, clustering, offers
from shoplens.plans import inputs, jobs


def nearest(row, centroids) -> int:
    scaled = [row[c] for c in clustering.SCALED]
    return min(range(len(centroids)), key=lambda i: (sum((a - b) ** 2 for a, b in zip(scaled, centroids[i])), i))


def test_a_stored_fit_labels_a_changed_table(spark, sf001, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "model")
    jobs.save_clustering(spark, sf001, path)

    def refit(*_):
        raise AssertionError("the stored fit must be used")

    monkeypatch.setattr(clustering, "fit_kmeans", refit)
    monkeypatch.setattr(clustering, "fit_scaling", refit)
    labelled = jobs.label_new_customers(spark, sf001, model_path=path)
    merged = jobs.merge_customer_updates(spark, sf001)
    rows = {r["customer_id"]: r for r in labelled.collect()}
    assert labelled.columns == ["customer_id", *clustering.SCALED, "cluster"]
    assert set(rows) == {r[0] for r in merged.select("customer_id").collect()}

    model = cluster_model.read_model(spark, path)
    assert len(model.centroids) == 5
    ages = {r["customer_id"]: r for r in merged.collect()}
    for key, row in rows.items():
        person = ages[key]
        complete = None not in (person["age"], person["gender"], person["location"], person["membership_level"])
        assert complete == (row["cluster"] is not None)
        if complete:
            assert row["cluster"] == nearest(row, model.centroids)
            assert abs(row["s_age"] * model.scaling.deviations["age"] - person["age"]) < 1e-9

    # Who else is labelled plays no part, and neither do labels that the fit had not seen.
    profile = inputs.profile(spark, sf001).limit(20).withColumn(
        "gender", F.when(F.col("customer_id") < "CUST_000000005", "X").otherwise(F.col("gender")))
    together = {r["customer_id"]: r for r in cluster_model.label_customers(profile, model).collect()}
    alone = cluster_model.label_customers(profile.where("customer_id > 'CUST_000000010'"), model).collect()
    assert len(together) == 20 and all(together[r["customer_id"]] == r for r in alone)
    assert all(r["cluster"] is None for k, r in together.items() if k < "CUST_000000005")


def test_a_fit_without_customers_labels_nobody(spark, sf001, scratch_dir):
    profile = inputs.profile(spark, sf001).limit(5)
    scaling = clustering.fit_scaling(profile.limit(0))
    path = os.path.join(scratch_dir, "model")
    cluster_model.write_model(spark, cluster_model.ClusterModel(scaling), path)
    rows = cluster_model.label_customers(profile, cluster_model.read_model(spark, path)).collect()
    assert len(rows) == 5 and all(r["cluster"] is None and r["s_age"] is None for r in rows)


def test_offers_are_the_most_popular_new_category(spark, sf001):
    purchases = inputs.clean_purchases(spark, sf001)
    segments = inputs.clean_customers(spark, sf001).select(
        "customer_id", F.when(F.col("age") > 20, F.col("age") % 3).alias("cluster"))
    bought = collections.defaultdict(set)
    for row in purchases.select("customer_id", "product_category").distinct().collect():
        bought[row[0]].add(row[1])
    cluster = {r[0]: r[1] for r in segments.collect() if r[1] is not None}
    popular = collections.Counter((cluster[c], name) for c in cluster for name in bought[c])
    found = {r["customer_id"]: r for r in offers.cluster_offers(segments, purchases).collect()}
    assert set(found) == set(cluster)
    for c, k in cluster.items():
        left = sorted((-n, name) for (own, name), n in popular.items() if own == k and name not in bought[c])
        assert found[c]["offer_category"] == (left[0][1] if left else None)
    assert any(not bought[c] for c in cluster)


def test_offers_leave_out_what_nobody_in_the_cluster_bought(spark):
    segments = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", None)], "customer_id string, cluster int")
    purchases = spark.createDataFrame([("a", "Books"), ("a", "Books"), ("x", "Toys")],
                                      "customer_id string, product_category string")
    found = {r[0]: (r[1], r[2]) for r in offers.cluster_offers(segments, purchases).collect()}
    assert found == {"a": (1, None), "b": (1, "Books"), "c": (2, None)}
