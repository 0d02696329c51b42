"""A fitted customer clustering that can be stored and used again on other customers.

A fit consists of three small sets of numbers: the number given to each label of gender, location and
membership, the standard deviation of each feature, and the centroids. Stored as one table of at most
a few dozen rows, it labels any customer table later, without fitting again: a customer's cluster then
depends on that customer and the stored fit alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clustering
from shoplens.operators.clustering import FEATURES, SCALED, FeatureScaling
from shoplens.sources.sinks import write_table

MODEL_SCHEMA = "part string, feature string, label string, cluster int, value double"


@dataclass(frozen=True)
class ClusterModel:
    """How features are numbered and scaled, and the centroids in scaled feature space."""

    scaling: FeatureScaling
    centroids: list[list[float]] = field(default_factory=list)


def write_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Store a fit as a table with one row per number."""
    rows = [("number", feature, label, None, number)
            for feature, numbers in model.scaling.numbers.items() for label, number in numbers.items()]
    rows += [("deviation", feature, None, None, value)
             for feature, value in model.scaling.deviations.items()]
    rows += [("centroid", feature, None, i, float(value))
             for i, centroid in enumerate(model.centroids) for feature, value in zip(FEATURES, centroid)]
    write_table(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), path)


def read_model(spark: SparkSession, path: str) -> ClusterModel:
    """The fit that :func:`write_model` stored."""
    numbers: dict[str, dict[str, float]] = {f: {} for _, f in clustering.INDEXED_LABELS}
    deviations: dict[str, float | None] = dict.fromkeys(FEATURES)
    centroids: dict[int, dict[str, float]] = {}
    for row in spark.read.schema(MODEL_SCHEMA).parquet(path).collect():
        if row["part"] == "number":
            numbers[row["feature"]][row["label"]] = row["value"]
        elif row["part"] == "deviation":
            deviations[row["feature"]] = row["value"]
        else:
            centroids.setdefault(row["cluster"], {})[row["feature"]] = row["value"]
    return ClusterModel(FeatureScaling(numbers, deviations),
                        [[centroids[i][f] for f in FEATURES] for i in sorted(centroids)])


def label_customers(profile: DataFrame, model: ClusterModel) -> DataFrame:
    """Scaled features and nearest centroid of every profile customer under a stored fit.

    They are null for customers without an age or with a label that no customer of the fit had.
    """
    raw = clustering.raw_features(profile, model.scaling)
    known = F.lit(bool(model.centroids))
    for f in ("age", *(indexed for _, indexed in clustering.INDEXED_LABELS)):
        known &= F.col(f).isNotNull()
    scaled = raw.where(known).select("customer_id", *clustering.scaled_features(model.scaling))
    labelled = scaled.withColumn("cluster", clustering.nearest_centroid(model.centroids))
    unknown = raw.where(~known).select(
        "customer_id", *(F.lit(None).cast("double").alias(c) for c in SCALED),
        F.lit(None).cast("int").alias("cluster"))
    return labelled.unionByName(unknown)
