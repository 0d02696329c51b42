"""The whole analysis as one batch run: load, profile, score, cluster, report and export.

Each stage reads the tables the previous stage wrote, so a lost executor costs at most the
current stage, and later stages never recompute the cleaning shuffles. All outputs land under
one new run folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approx, clustering, cohorts, reports
from shoplens.operators import profile as profile_ops
from shoplens.plans import export, jobs
from shoplens.sources.sinks import new_work_dir, path_join, write_table


def run_customer_behavior(spark: SparkSession, source_dir: str, as_of: str = jobs.AS_OF,
                          output_dir: str | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """Run every stage; return one row per written table with its path and row count."""
    out = output_dir or new_work_dir(spark, "customer_behavior")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = path_join(out, name)
        write_table(df, path)
        written.append((name, path))
        return spark.read.parquet(path)

    customers = jobs.load_customers(spark, source_dir, as_of, output_dir=path_join(out, "clean"))
    purchases = jobs.load_purchases(spark, source_dir, as_of, output_dir=path_join(out, "clean"))
    for name in ("customers", "customer_quarantine", "purchases", "purchase_quarantine"):
        written.append((name, path_join(out, "clean", name)))

    profile = save("customer_profile", profile_ops.customer_profile(customers, purchases, as_of))

    purchase_reports: dict[str, Callable[[DataFrame], DataFrame]] = {
        "amount_stats": reports.amount_stats,
        "weekday_patterns": reports.weekday_patterns,
        "category_revenue": reports.category_revenue,
        "payment_mix": reports.payment_mix,
        "monthly_revenue": reports.monthly_revenue,
        "hourly_patterns": reports.hourly_patterns,
    }
    for name, build in purchase_reports.items():
        save(f"reports/{name}", build(purchases))
    profile_reports: dict[str, Callable[[DataFrame], DataFrame]] = {
        "segment_distribution": reports.segment_distribution,
        "churn_distribution": reports.churn_distribution,
        "high_value_at_risk": reports.high_value_at_risk,
        "rfm_code_distribution": reports.rfm_code_distribution,
        "approx_segment_spend_quantiles": approx.approx_segment_spend_quantiles,
    }
    for name, build in profile_reports.items():
        save(f"reports/{name}", build(profile))
    save("reports/executive_summary", reports.executive_summary(profile, purchases))
    save("reports/cohort_metrics", cohorts.cohort_metrics(customers, purchases))
    save("reports/segment_category_revenue", reports.segment_category_revenue(profile, purchases))

    vectors = clustering.customer_feature_vectors(profile)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = clustering.fit_kmeans(clustering.prepare_for_fit(vectors, partitions), k, seed)
    centroids_df = save("kmeans_centroids", clustering.centroid_table(model, spark))
    centroids = clustering.centroids_from_table(centroids_df)
    labels = vectors.select("customer_id", clustering.nearest_centroid(centroids).alias("cluster"))
    segments = save("customer_segments", export.customer_segments(profile, labels))
    save("cluster_profile", clustering.cluster_profile(segments, profile))
    save("reports/cluster_segment_matrix", clustering.cluster_segment_matrix(segments))
    save(
        "reports/model_silhouette",
        clustering.silhouette(vectors.join(segments.select("customer_id", "cluster"), "customer_id")),
    )

    counts = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "table string, path string, rows bigint")
