"""Clustering: silhouette against its pairwise definition, k-means laws, and recovery of
well-separated groups."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clustering
from shoplens.plans import jobs, sql
from tests.compare import assert_same


def _brute_silhouette(points, labels):
    def d(x, y):
        return sum((a - b) ** 2 for a, b in zip(x, y))

    clusters = sorted(set(labels))
    if len(clusters) < 2:
        return None
    scores = []
    for i, x in enumerate(points):
        own = [j for j, l in enumerate(labels) if l == labels[i] and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum(d(x, points[j]) for j in own) / len(own)
        b = min(
            sum(d(x, points[j]) for j, l in enumerate(labels) if l == c) / labels.count(c)
            for c in clusters
            if c != labels[i]
        )
        top = max(a, b)
        scores.append(0.0 if top == 0 else (b - a) / top)
    return sum(scores) / len(scores)


def test_silhouette_matches_pairwise_definition(spark):
    rng = random.Random(7)
    cols = ["u", "v"]
    points = [(rng.gauss(c * 3, 1), rng.gauss(-c, 1)) for c in (0, 1, 2) for _ in range(15)]
    points.append((50.0, 50.0))  # a cluster of one point scores 0
    labels = [c for c in (0, 1, 2) for _ in range(15)] + [3]
    df = spark.createDataFrame([(l, *p) for l, p in zip(labels, points)], "cluster int, u double, v double")
    got = clustering.silhouette(df, cols=cols).first()[0]
    assert got == pytest.approx(_brute_silhouette(points, labels), rel=1e-9)


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (0, 2.0, 3.0)], "cluster int, u double, v double")
    assert clustering.silhouette(df, cols=["u", "v"]).first()[0] is None


def test_nearest_centroid_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (3.0, 0.0)], "u double, v double")
    centroids = [[2.0, 0.0], [0.0, 0.0], [2.0, 0.0]]
    got = [r[0] for r in df.select(clustering.nearest_centroid(centroids, ["u", "v"])).collect()]
    assert got == [1, 0, 0]


def test_silhouette_score_matches_sql(spark, sf001):
    assert_same(jobs.silhouette_score(spark, sf001), sf001, sql.SILHOUETTE_SCORE_SQL)


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(3)
    centres = [(0.0, 0.0), (20.0, 0.0), (0.0, 20.0)]
    rows = []
    for g, (cx, cy) in enumerate(centres):
        for i in range(40):
            rows.append((f"C{g}_{i:03d}", g, cx + rng.gauss(0, 1), cy + rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "customer_id string, g int, u double, v double")
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=["u", "v"], outputCol="features").transform(df)
    model = clustering.fit_kmeans(assembled, k=3, seed=42)
    labelled = model.transform(assembled).select("g", "cluster").distinct().collect()
    mapping = {}
    for r in labelled:
        mapping.setdefault(r["g"], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 3


def test_segments_export_labels_are_nearest_saved_centroid(spark, sf001, scratch_dir):
    segments = jobs.customer_segments_export(spark, sf001, output_dir=scratch_dir)
    centroids = clustering.centroids_from_table(spark.read.parquet(f"{scratch_dir}/kmeans_centroids"))
    vectors = jobs.customer_feature_vectors(spark, sf001)
    check = vectors.join(segments.select("customer_id", "cluster"), "customer_id").select(
        "cluster", clustering.nearest_centroid(centroids).alias("nearest")
    )
    assert check.filter(F.col("cluster") != F.col("nearest")).count() == 0
    labels = {r[0] for r in segments.select("cluster").distinct().collect()}
    assert labels <= {None, 0, 1, 2, 3, 4}
    profile_rows = jobs.customer_profile_build(spark, sf001).count()
    assert segments.count() == profile_rows
    without_vector = segments.filter(F.col("cluster").isNull()).count()
    assert without_vector == profile_rows - vectors.count()


def test_cluster_profile_follows_labels(spark, sf001, scratch_dir):
    out = jobs.cluster_profile_export(spark, sf001, output_dir=scratch_dir)
    segments = spark.read.parquet(f"{scratch_dir}/customer_segments")
    sizes = sum(r["size"] for r in out.collect())
    assert sizes == segments.filter(F.col("cluster").isNotNull()).count()


def test_pairs_helper_is_exhaustive():
    assert len(list(itertools.combinations_with_replacement(range(8), 2))) == 36


def test_fewer_customers_than_clusters(spark):
    schema = "customer_id string, " + ", ".join(f"{c} double" for c in clustering.SCALED)
    width = len(clustering.SCALED)
    for values, centres in (([], 0), ([1.0], 1), ([1.0, 1.0, 1.0], 1), ([1.0, 2.0, 2.0, 3.0], 3)):
        vectors = spark.createDataFrame([(str(i), *[v] * width) for i, v in enumerate(values)], schema)
        model = clustering.fit_kmeans(clustering.prepare_for_fit(vectors, 2), 5)
        table = clustering.centroids_from_table(clustering.centroid_table(model, spark))
        labels = clustering.assign_clusters(vectors, table).collect()
        assert len(table) == centres and len(labels) == len(values)
        assert len({r["cluster"] for r in labels}) == centres
        labelled = vectors.withColumn("cluster", clustering.nearest_centroid(table))
        assert (clustering.silhouette(labelled).first()[0] is None) == (centres < 2)


def test_reports_per_cluster_equal_hand_computed_values(spark):
    # Made-up customers: the total must exceed 1000, and those without a cluster don't count.
    segments = spark.createDataFrame(
        [("a", "Regular", 0, "1000.01"), ("b", "Regular", 0, "3000.00"), ("c", "Lost", 0, "1000.00"),
         ("d", "Lost", 1, "5000.50"), ("e", "Lost", None, "9000.00"), ("f", "Champions", 1, "2000.00")],
        "customer_id string, customer_segment string, cluster int, spent string").selectExpr(
        "*", "cast(spent as decimal(18,2)) total_spent")
    matrix = {tuple(r)[:2]: tuple(r)[2:] for r in clustering.cluster_segment_matrix(segments).collect()}
    assert matrix == {(0, "Regular"): (2, 2000.005), (1, "Lost"): (1, 5000.5), (1, "Champions"): (1, 2000.0)}

    profile = segments.selectExpr(
        "customer_id", "total_spent", "if(customer_id = 'a', null, 40 + ascii(customer_id) - 97) age",
        "cast(ascii(customer_id) - 96 as bigint) total_transactions", "10 * (ascii(customer_id) - 96) recency_days")
    found = {r["cluster"]: tuple(r)[1:] for r in clustering.cluster_profile(segments, profile).collect()}
    assert found == {0: (3, 41.5, 5000.01 / 3, 2.0, 20.0), 1: (2, 44.0, 3500.25, 5.0, 50.0)}


def test_silhouette_of_a_fit_equals_that_of_its_centres(spark, sf001):
    vectors = jobs.customer_feature_vectors(spark, sf001)
    prepared = clustering.prepare_for_fit(vectors, 4)
    two = clustering.prepare_for_fit(vectors.orderBy("customer_id").limit(2), 1)
    for rows, data, k in ((vectors, prepared, 4), (vectors.orderBy("customer_id").limit(2), two, 3)):
        model = clustering.fit_kmeans(data, k)
        labels = clustering.nearest_centroid([[float(v) for v in c] for c in model.clusterCenters()])
        expected = clustering.silhouette(rows.withColumn("cluster", labels)).first()[0]
        assert clustering.fit_silhouette(data, model) == pytest.approx(expected, rel=1e-9)
