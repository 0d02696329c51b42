"""Customer clustering: feature vectors, k-means, nearest-centroid assignment and silhouette.

Features are the seven lifetime metrics plus three frequency-ranked label indexes, each divided by
its sample standard deviation without centring. The label domains are the canonical spellings
(two genders, five regions, four tiers), so their index tables are tiny and broadcast by proof.

K-means is MLlib's distributed ``KMeans``. Its input is hash-partitioned by customer, sorted
within partitions and checkpointed to the shared folder, so that a fit is repeatable for a given
partition count and does not recompute the profile on each of its passes.

Assignment to given centroids and the silhouette are built-in expressions per customer over a
handful of per-cluster numbers (at most k rows, collected). The silhouette uses the identity
mean_y |x - y|^2 = |x|^2 + P/N - 2 x.Y/N over a cluster with N members, vector sum Y and sum of
squared norms P, so it needs no pairwise distances.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.sinks import reliable_checkpoint

RAW_FEATURES = (
    "age",
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "recency_days",
    "purchase_frequency",
    "category_diversity",
)
INDEXED_LABELS = (
    ("gender", "gender_indexed"),
    ("location", "location_indexed"),
    ("membership_level", "membership_indexed"),
)
FEATURES = RAW_FEATURES + tuple(out for _, out in INDEXED_LABELS)
SCALED = tuple(f"s_{f}" for f in FEATURES)


def frequency_ranks(counts: dict[str, int]) -> dict[str, float]:
    """Rank labels 0.0, 1.0, ... by falling count, ties by label."""
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return {label: float(i) for i, (label, _) in enumerate(ordered)}


def _lookup(col: str, mapping: dict[str, float]) -> Column:
    expr = None
    for label, value in mapping.items():
        cond = F.col(col) == label
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None).cast("double")


@dataclass(frozen=True)
class FeatureScaling:
    """Per indexed feature the number of each label, and per feature its standard deviation."""

    numbers: dict[str, dict[str, float]]
    deviations: dict[str, float | None]


def with_known_labels(profile: DataFrame) -> DataFrame:
    """The customers that have an age and all demographic labels."""
    return profile.dropna(subset=["age", *(label for label, _ in INDEXED_LABELS)])


def fit_scaling(profile: DataFrame) -> FeatureScaling:
    """Label numbers and standard deviations of the customers with all labels known.

    Two small aggregates are collected: the counts of each label combination (at most
    2 x 5 x 4 rows, as labels are canonical) and the ten standard deviations (one row).
    """
    kept = with_known_labels(profile)
    labels = [label for label, _ in INDEXED_LABELS]
    combos = kept.groupBy(*labels).agg(F.count(F.lit(1)).alias("n")).collect()
    numbers = {}
    for label, out in INDEXED_LABELS:
        counts: dict[str, int] = {}
        for row in combos:
            counts[row[label]] = counts.get(row[label], 0) + int(row["n"])
        numbers[out] = frequency_ranks(counts)
    raw = raw_features(kept, FeatureScaling(numbers, {}))
    deviations = raw.agg(*[F.stddev_samp(f).alias(f) for f in FEATURES]).first()
    return FeatureScaling(numbers, deviations.asDict())


def raw_features(profile: DataFrame, scaling: FeatureScaling) -> DataFrame:
    """The ten features as doubles; a label without a number becomes null."""
    return profile.select(
        "customer_id",
        *[F.col(f).cast("double").alias(f) for f in RAW_FEATURES],
        *[_lookup(label, scaling.numbers[out]).alias(out) for label, out in INDEXED_LABELS],
    )


def scaled_features(scaling: FeatureScaling) -> list[Column]:
    """Each feature divided by its standard deviation; 0 when that is 0 or undefined."""
    sd = scaling.deviations
    return [
        (F.col(f) / F.lit(sd[f]) if sd[f] is not None and sd[f] > 0 else F.lit(0.0)).alias(f"s_{f}")
        for f in FEATURES
    ]


def customer_feature_vectors(profile: DataFrame, scaling: FeatureScaling | None = None) -> DataFrame:
    """Raw and scaled features of customers with all four demographic labels known.

    The vectors are a single projection of the profile, with no join and no subquery, so reading
    them again costs one scan of the profile (which callers checkpoint).
    """
    scaling = scaling or fit_scaling(profile)
    raw = raw_features(with_known_labels(profile), scaling)
    return raw.select("customer_id", *FEATURES, *scaled_features(scaling))


def _squared_distance(centroid: Sequence[float], cols: Sequence[str] = SCALED) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centroid))


def nearest_centroid(centroids: Sequence[Sequence[float]], cols: Sequence[str] = SCALED) -> Column:
    """Index of the nearest centroid; equal distances go to the lower index. Null without any."""
    if not centroids:
        return F.lit(None).cast("int")
    candidates = [
        F.struct(_squared_distance(c, cols).alias("d"), F.lit(i).alias("i"))
        for i, c in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))["i"].cast("int")


def lowest_id_centroids(vectors: DataFrame, k: int) -> list[list[float]]:
    """Scaled vectors of the ``k`` customers with the smallest ids (a distributed top-k)."""
    rows = vectors.orderBy("customer_id").limit(k).select(*SCALED).collect()
    return [[float(r[c]) for c in SCALED] for r in rows]


def assign_clusters(vectors: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Each customer's nearest centroid index."""
    return vectors.select("customer_id", nearest_centroid(centroids).alias("cluster"))


def silhouette(labelled: DataFrame, cluster_col: str = "cluster",
               cols: Sequence[str] = SCALED) -> DataFrame:
    """Mean silhouette under squared Euclidean distance; one row, null below two clusters.

    Stages: per-cluster totals (at most k rows, collected); per customer the total squared
    distance to every cluster's members as k columns; then a, b and s from those columns.
    Each stage is a separate projection, so the k distance columns are computed once.
    """
    norm2 = sum(F.col(c) * F.col(c) for c in cols)
    stats = (
        labelled.filter(F.col(cluster_col).isNotNull())
        .groupBy(cluster_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(norm2).alias("p"),
            *[F.sum(c).alias(f"y_{i}") for i, c in enumerate(cols)],
        )
        .orderBy(cluster_col)
        .collect()
    )
    spark = labelled.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(None,)], "silhouette double")
    cl = F.col(cluster_col)
    points = labelled.filter(cl.isNotNull()).select(cl.alias("_c"), *cols).withColumn("_x2", norm2)
    totals = {}
    for j, row in enumerate(stats):
        dot = sum(F.col(c) * F.lit(float(row[f"y_{i}"])) for i, c in enumerate(cols))
        totals[f"_d{j}"] = F.lit(float(row["n"])) * F.col("_x2") + F.lit(float(row["p"])) - 2 * dot
    with_totals = points.select("_c", *[e.alias(name) for name, e in totals.items()])
    own_n = a = None
    for j, row in enumerate(stats):
        is_own = F.col("_c") == row[cluster_col]
        mean_own = F.col(f"_d{j}") / F.lit(float(max(row["n"] - 1, 1)))
        own_n = F.when(is_own, F.lit(row["n"])) if own_n is None else own_n.when(is_own, F.lit(row["n"]))
        a = F.when(is_own, mean_own) if a is None else a.when(is_own, mean_own)
    b = F.least(
        *[
            F.when(F.col("_c") != row[cluster_col], F.col(f"_d{j}") / F.lit(float(row["n"])))
            for j, row in enumerate(stats)
        ]
    )
    ab = with_totals.select(
        own_n.alias("_n"), F.greatest(a, F.lit(0.0)).alias("_a"), F.greatest(b, F.lit(0.0)).alias("_b")
    )
    top = F.greatest("_a", "_b")
    s = F.when((F.col("_n") <= 1) | (top == 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / top)
    return ab.agg(F.avg(s).alias("silhouette"))


def prepare_for_fit(vectors: DataFrame, partitions: int) -> DataFrame:
    """Assembled, layout-fixed and checkpointed input of a k-means fit."""
    laid_out = vectors.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    assembled = VectorAssembler(inputCols=list(SCALED), outputCol="features").transform(laid_out)
    return reliable_checkpoint(assembled.select("customer_id", "features"))


@dataclass
class ExactCentres:
    """Stands for a fitted model where every distinct vector is a cluster of its own."""

    centres: list
    trainingCost: float = 0.0

    @property
    def summary(self) -> ExactCentres:
        return self

    def clusterCenters(self) -> list:
        return self.centres


def fit_kmeans(prepared: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20):
    """Euclidean k-means (k-means|| initialisation) on prepared vectors; returns the model.

    With fewer distinct vectors than ``k`` there is nothing to fit: each is a centre.
    """
    features = prepared.select("features")
    # The first rows nearly always hold enough distinct vectors; only if not are all compared.
    if features.limit(100 * k).distinct().count() < k:
        distinct = [row[0].toArray() for row in features.distinct().limit(k).collect()]
        if len(distinct) < k:
            return ExactCentres(sorted(distinct, key=list))
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"
    ).fit(prepared)


def fit_silhouette(prepared: DataFrame, model) -> float | None:
    """Mean silhouette of the vectors that ``model`` was fitted on; None below two clusters.

    The same measure as :func:`silhouette`, from the model's own predictions. The two agree but for rounding.
    """
    if isinstance(model, ExactCentres):
        vectors = prepared.select(*(
            vector_to_array("features")[i].alias(c) for i, c in enumerate(SCALED)))
        labels = nearest_centroid([[float(v) for v in c] for c in model.clusterCenters()])
        return silhouette(vectors.withColumn("cluster", labels)).first()[0]
    if sum(size > 0 for size in model.summary.clusterSizes) < 2:
        return None
    return ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(model.transform(prepared))


def centroid_table(model, spark) -> DataFrame:
    """The fitted centroids as a table: cluster index and the ten scaled coordinates."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in SCALED)
    return spark.createDataFrame(rows, schema)


def centroids_from_table(table: DataFrame) -> list[list[float]]:
    """Centroid coordinates from a centroid table, by cluster index (at most k rows)."""
    rows = table.orderBy("cluster").collect()
    return [[float(r[c]) for c in SCALED] for r in rows]


def cluster_profile(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Per non-empty cluster: size and mean age, spend, transactions and recency."""
    joined = segments.filter(F.col("cluster").isNotNull()).select("customer_id", "cluster").join(
        profile.select("customer_id", "age", "total_spent", "total_transactions", "recency_days"),
        "customer_id",
    )
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        (F.sum("total_spent").cast("double") / F.count(F.lit(1))).alias("avg_spent"),
        F.avg(F.col("total_transactions").cast("double")).alias("avg_transactions"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
    ).orderBy("cluster")


def cluster_segment_matrix(segments: DataFrame, min_spent: str = "1000") -> DataFrame:
    """Customers and mean spend above ``min_spent`` per (cluster, segment)."""
    rows = segments.filter(
        (F.col("total_spent") > F.lit(min_spent).cast("decimal(18,2)")) & F.col("cluster").isNotNull()
    )
    return rows.groupBy("cluster", "customer_segment").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum("total_spent").cast("double") / F.count(F.lit(1))).alias("avg_spent"),
    )
