"""The final per-customer table and the Parquet exports of the clustering results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.sources.sinks import write_table

SEGMENT_COLUMNS = (
    "customer_id",
    "customer_segment",
    "cluster",
    "churn_risk",
    "total_spent",
    "total_transactions",
)


def customer_segments(profile: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per profile customer with its segment, cluster (null without a vector), churn
    tier and value. ``labels`` has one row per clustered customer: ``customer_id``, ``cluster``."""
    return profile.join(labels, "customer_id", "left").select(*SEGMENT_COLUMNS)


def write_customer_segments(segments: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the final per-customer table; pass ``mode="overwrite"`` to replace a folder you own."""
    write_table(segments.select(*SEGMENT_COLUMNS), path, mode)


def write_cluster_profile(cluster_profile: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_table(cluster_profile, path, mode)
