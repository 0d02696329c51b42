"""Runnable jobs: each takes a SparkSession and the folder holding the raw exports
(``customers``, ``purchases``, ``customer_updates``) and returns the job's result DataFrame.

Jobs that publish tables write them under a new folder of the session's shared checkpoint root
(see :func:`shoplens.sources.sinks.new_work_dir`) and return the table read back from storage, so
the result no longer depends on the lineage that built it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (
    approx,
    behavior,
    cleaning,
    cluster_model,
    clustering,
    cohorts,
    corrections,
    forecast,
    history,
    offers,
    quality,
    reports,
    survival,
    totals,
    trends,
)
from shoplens.operators import profile as profile_ops
from shoplens.plans import erasure, export, incremental, inputs
from shoplens.sources import generate
from shoplens.sources.sinks import (
    new_work_dir,
    path_join,
    reliable_checkpoint,
    remove_made,
    write_bucketed,
    write_table,
)
from shoplens.sources.versions import current_version, publish_version

AS_OF = inputs.DEFAULT_AS_OF


# ---------------------------------------------------------------------------------------------
# cleaning


def load_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                   output_dir: str | None = None) -> DataFrame:
    """Write the clean customer table and its quarantine of rejected values; return the table.

    Both come from one classification of the latest versions, kept while they are written.
    """
    out = output_dir or new_work_dir(spark, "load_customers")
    classified = cleaning.classify_customers(inputs.raw_customers(spark, source_dir), as_of)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(cleaning.clean_customers(classified), path_join(out, "customers"))
        write_table(cleaning.rejected_customer_values(classified), path_join(out, "customer_quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(path_join(out, "customers"))


def customer_quarantine(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Raw customer values that validation rejected, per customer and field, for follow-up."""
    return cleaning.customer_quarantine(inputs.raw_customers(spark, source_dir), as_of)


def load_purchases(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                   output_dir: str | None = None) -> DataFrame:
    """Write the clean purchase table and the quarantine of rejected transactions.

    Both come from one classification of the latest versions, persisted (with its lineage, so a
    lost executor's blocks are recomputed) while the two tables are written.
    """
    out = output_dir or new_work_dir(spark, "load_purchases")
    classified = cleaning.classify_purchases(inputs.raw_purchases(spark, source_dir), as_of)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(cleaning.valid_purchases(classified), path_join(out, "purchases"))
        write_table(cleaning.quarantined_purchases(classified), path_join(out, "purchase_quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(path_join(out, "purchases"))


def purchase_quarantine(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Transactions whose latest version fails validation, with the first failed check."""
    return cleaning.purchase_quarantine(inputs.raw_purchases(spark, source_dir), as_of)


def table_counts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Raw and clean row counts; four single-row aggregates combined as scalar subqueries."""
    n = F.count(F.lit(1))
    customer_rows = inputs.raw_customers(spark, source_dir).agg(n).scalar()
    purchase_rows = inputs.raw_purchases(spark, source_dir).agg(n).scalar()
    transaction_count = inputs.clean_purchases(spark, source_dir, as_of).agg(n).scalar()
    return inputs.clean_customers(spark, source_dir, as_of).agg(
        customer_rows.alias("customer_rows"),
        purchase_rows.alias("purchase_rows"),
        n.alias("customer_count"),
        transaction_count.alias("transaction_count"),
    )


# ---------------------------------------------------------------------------------------------
# metrics, profile, scores


def customer_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Lifetime metrics and sorted category list of every buyer, known to the customer table or not."""
    return profile_ops.customer_metrics(inputs.clean_purchases(spark, source_dir, as_of))


def customer_profile_build(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Write the scored customer profile table and return it read back."""
    out = output_dir or new_work_dir(spark, "customer_profile")
    write_table(inputs.profile(spark, source_dir, as_of), path_join(out, "customer_profile"))
    return spark.read.parquet(path_join(out, "customer_profile"))


def bucketed_profile(spark: SparkSession, source_dir: str, as_of: str = AS_OF, buckets: int | None = None,
                     tables: str | None = None) -> DataFrame:
    """The customer profile from tables stored in buckets by customer, which it reads without a shuffle.

    Customers and their purchase totals per day are stored as tables ``<tables>_customers`` and
    ``<tables>_daily_totals`` of the session's catalog, for this and other reports per customer. Totals
    bound what one bucket holds of a customer by the calendar, however often the customer buys.
    """
    tables = tables or f"profile_{uuid.uuid4().hex[:12]}"
    buckets = buckets or _fit_partitions(spark)
    stored = {"customers": inputs.clean_customers(spark, source_dir, as_of),
              "daily_totals": totals.purchase_totals(inputs.clean_purchases(spark, source_dir, as_of))}
    for name, df in stored.items():
        write_bucketed(df, f"{tables}_{name}", "customer_id", buckets)
    metrics = totals.metrics_of_totals(spark.table(f"{tables}_daily_totals"))
    return profile_ops.profile_of_metrics(spark.table(f"{tables}_customers"), metrics, as_of)


def rfm_segments(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """R, F and M scores, the three-digit code, segment label and churn tier of every customer."""
    return profile_ops.rfm_segments(inputs.profile(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# purchase reports


def calendar_features(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Year, month, weekday, weekend and holiday-season flags of every clean purchase."""
    return reports.calendar_features(inputs.clean_purchases(spark, source_dir, as_of))


def amount_stats(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of clean purchase amounts."""
    return reports.amount_stats(inputs.clean_purchases(spark, source_dir, as_of))


def weekday_patterns(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Purchases and mean amount per day of week (1 = Sunday)."""
    return reports.weekday_patterns(inputs.clean_purchases(spark, source_dir, as_of))


def category_revenue(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Purchases, exact revenue and mean price per category, highest revenue first."""
    return reports.category_revenue(inputs.clean_purchases(spark, source_dir, as_of))


def payment_mix(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Use count and mean amount per payment method, most used first."""
    return reports.payment_mix(inputs.clean_purchases(spark, source_dir, as_of))


def hourly_patterns(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Purchases, mean amount and weekend share per hour of day."""
    return reports.hourly_patterns(inputs.clean_purchases(spark, source_dir, as_of))


def weekend_vs_weekday(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Volume, buyers, revenue, mean amount and revenue per trading day, weekend against weekday."""
    return reports.weekend_vs_weekday(inputs.clean_purchases(spark, source_dir, as_of))


def monthly_revenue(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Purchases, distinct buyers, revenue and mean amount per month."""
    return reports.monthly_revenue(inputs.clean_purchases(spark, source_dir, as_of))


def holiday_season_uplift(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per category, November-December purchasing against the rest of the year, per trading day."""
    return reports.holiday_season_uplift(inputs.clean_purchases(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# customer-base reports


def segment_distribution(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers, mean lifetime spend and mean transactions per RFM segment, largest first."""
    return reports.segment_distribution(inputs.profile(spark, source_dir, as_of))


def churn_distribution(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers, mean lifetime spend and mean transactions per churn-risk tier."""
    return reports.churn_distribution(inputs.profile(spark, source_dir, as_of))


def high_value_at_risk(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       min_spent: str = "1000") -> DataFrame:
    """High churn-risk customers who spent more than ``min_spent``, for retention campaigns."""
    return reports.high_value_at_risk(inputs.profile(spark, source_dir, as_of), min_spent)


def high_value_at_risk_count(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             min_spent: str = "1000") -> DataFrame:
    """How many customers :func:`high_value_at_risk` lists."""
    return reports.high_value_at_risk_count(inputs.profile(spark, source_dir, as_of), min_spent)


def executive_summary(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row of headline figures: revenue, customers, active share, mean value, high-risk count."""
    return reports.executive_summary(
        inputs.profile(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def rfm_code_distribution(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers per three-digit RFM code, with the code's segment."""
    return reports.rfm_code_distribution(inputs.profile(spark, source_dir, as_of))


def segment_churn_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers per (RFM segment, churn tier)."""
    return reports.segment_churn_matrix(inputs.profile(spark, source_dir, as_of))


def membership_value(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers, buyers, revenue, mean lifetime value and active share per membership level."""
    return reports.membership_value(inputs.profile(spark, source_dir, as_of))


def location_segment_mix(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of each RFM segment within each customer region."""
    return reports.location_segment_mix(inputs.profile(spark, source_dir, as_of))


def top_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF, n: int = 100) -> DataFrame:
    """The ``n`` largest spenders, ranked (a distributed top-k)."""
    return reports.top_customers(inputs.profile(spark, source_dir, as_of), n)


def segment_category_revenue(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers, purchases and revenue per (RFM segment, category)."""
    return reports.segment_category_revenue(
        inputs.profile(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def payment_mix_by_segment(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Payment-method use, share and mean amount within each RFM segment."""
    return reports.payment_mix_by_segment(
        inputs.profile(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def category_revenue_by_location(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Purchases and revenue per (customer region, category)."""
    return reports.category_revenue_by_location(
        inputs.profile(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def top_categories_per_location(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue categories of each region, ranked."""
    return reports.top_categories_per_location(
        category_revenue_by_location(spark, source_dir, as_of), n
    )


# ---------------------------------------------------------------------------------------------
# cohorts


def cohort_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buyers, revenue and transactions per registration month, and both per buyer."""
    return cohorts.cohort_metrics(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def earliest_cohorts(spark: SparkSession, source_dir: str, as_of: str = AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` earliest registration cohorts with their metrics."""
    return cohorts.earliest_cohorts(cohort_metrics(spark, source_dir, as_of), n)


def cohort_retention_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Active buyers and retention per (registration cohort, months since registration)."""
    return cohorts.cohort_retention_matrix(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def registration_cohorts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sign-ups, converted buyers, conversion and revenue per registration month."""
    return cohorts.registration_cohorts(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def first_purchase_lag(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per registration month: buyers, early buyers, and mean days to the first purchase."""
    return cohorts.first_purchase_lag(inputs.profile(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# buying behaviour


def favorite_category(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each buyer's most purchased category and its share of their purchases."""
    return behavior.favorite_category(
        inputs.profile(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def purchase_gaps(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per repeat buyer: purchase days, mean and longest gap, days since the last purchase."""
    return behavior.purchase_gaps(inputs.clean_purchases(spark, source_dir, as_of), as_of)


def repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per month: buyers and the share who had bought in an earlier month."""
    return behavior.repeat_purchase_rate(inputs.clean_purchases(spark, source_dir, as_of))


def category_cross_purchase(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct customers who bought in both categories of each category pair."""
    return behavior.category_cross_purchase(inputs.clean_purchases(spark, source_dir, as_of))


def reactivation_events(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        gap_days: int = 90) -> DataFrame:
    """Purchases made after more than ``gap_days`` without buying (batch definition)."""
    return behavior.reactivation_events(inputs.clean_purchases(spark, source_dir, as_of), gap_days)


# ---------------------------------------------------------------------------------------------
# data quality and reconciliation


def orphan_purchases(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Clean purchases of customer ids the customer table does not know, per id, for reconciliation."""
    return quality.orphan_purchases(
        inputs.clean_customers(spark, source_dir, as_of),
        inputs.clean_purchases(spark, source_dir, as_of),
        inputs.raw_customer_updates(spark, source_dir),
    )


def purchases_before_registration(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Clean purchases dated before their customer's registration date."""
    return quality.purchases_before_registration(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def ingest_quality_report(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row per data-quality measure: repeats, superseded versions, rejections, unknown customers."""
    return quality.ingest_quality_report(
        inputs.raw_customers(spark, source_dir), inputs.raw_purchases(spark, source_dir), as_of
    )


def batch_quality_metrics(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          late_days: int = 2) -> DataFrame:
    """Per load batch: rows, repeats, invalid, late and unknown-customer records."""
    return quality.batch_quality_metrics(
        inputs.raw_customers(spark, source_dir), inputs.raw_purchases(spark, source_dir), as_of, late_days
    )


# ---------------------------------------------------------------------------------------------
# customer versions


def merge_customer_updates(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           cutoff: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored customer table and return it.

    ``output_dir`` holds the table of earlier runs; the first run starts from the snapshot. Each run
    publishes the merged table as a whole, so readers see all of a run's changes or none, and merging
    the same changes again gives the same table.
    """
    table = path_join(output_dir or new_work_dir(spark, "merge_customer_updates"), "customers_current")
    stored = current_version(spark, table)
    current = (inputs.clean_customers(spark, source_dir, as_of) if stored is None
               else history.merged_as_current(spark.read.parquet(stored)))
    merged = history.merge_customer_changes(current, inputs.raw_customer_updates(spark, source_dir), cutoff, as_of)
    return spark.read.parquet(publish_version(merged, table))


def customer_history(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Write the customer version history table and return it."""
    out = output_dir or new_work_dir(spark, "customer_history")
    built = history.customer_history(
        inputs.raw_customers(spark, source_dir), inputs.raw_customer_updates(spark, source_dir), as_of
    )
    write_table(built, path_join(out, "customer_history"))
    return spark.read.parquet(path_join(out, "customer_history"))


def _history(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    return history.customer_history(
        inputs.raw_customers(spark, source_dir), inputs.raw_customer_updates(spark, source_dir), as_of
    )


def membership_changes(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly membership upgrades and downgrades between adjacent customer versions."""
    return history.membership_changes(_history(spark, source_dir, as_of))


def revenue_by_membership_at_purchase(spark: SparkSession, source_dir: str,
                                      as_of: str = AS_OF) -> DataFrame:
    """Revenue by the membership level held on the day of each purchase (as-of lookup)."""
    return history.revenue_by_membership_at_purchase(
        _history(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


# ---------------------------------------------------------------------------------------------
# segments over time


def segment_transitions(spark: SparkSession, source_dir: str, from_date: str = "2025-09-30",
                        to_date: str = "2025-12-31") -> DataFrame:
    """Customers per (segment at ``from_date``, segment at ``to_date``)."""
    return trends.segment_transitions(
        inputs.clean_customers(spark, source_dir, to_date),
        inputs.clean_purchases(spark, source_dir, to_date),
        from_date,
        to_date,
    )


def segment_trend(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Segment sizes and mean spend at each month end of ``year``."""
    last_day = f"{year}-12-31"
    return trends.segment_trend(
        inputs.clean_customers(spark, source_dir, last_day),
        inputs.clean_purchases(spark, source_dir, last_day),
        year,
    )


def customer_value_trend(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Lifetime value of each segment at each month end of ``year``, and how it changed."""
    last_day = f"{year}-12-31"
    return trends.customer_value_trend(
        inputs.clean_customers(spark, source_dir, last_day),
        inputs.clean_purchases(spark, source_dir, last_day),
        year,
    )


def category_affinity_lift(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per pair of categories, buyers of both compared with the number expected by chance."""
    return offers.category_affinity_lift(inputs.clean_purchases(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# approximate answers and concentration


def approx_amount_quantiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate amount quantiles (rank error well within 1%)."""
    return approx.approx_amount_quantiles(inputs.clean_purchases(spark, source_dir, as_of))


def approx_cohort_buyers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate distinct buyers (within 5%) and exact purchases per registration cohort."""
    return approx.approx_cohort_buyers(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of)
    )


def approx_daily_active_buyers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate distinct buyers (within 5%) and exact purchases per day."""
    return approx.approx_daily_active_buyers(inputs.clean_purchases(spark, source_dir, as_of))


def approx_segment_spend_quantiles(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of lifetime spend per RFM segment."""
    return approx.approx_segment_spend_quantiles(inputs.profile(spark, source_dir, as_of))


def revenue_concentration(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Exact revenue share of the top 1, 10 and 20 percent of buyers."""
    return approx.revenue_concentration(inputs.profile(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# clustering


def customer_feature_vectors(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Feature vectors; the profile is checkpointed first, as three passes read it."""
    prof = reliable_checkpoint(inputs.profile(spark, source_dir, as_of))
    return clustering.customer_feature_vectors(prof)


def assign_clusters(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """Nearest of the k given centroids: the scaled vectors of the k lowest customer ids."""
    vectors = customer_feature_vectors(spark, source_dir, as_of)
    return clustering.assign_clusters(vectors, clustering.lowest_id_centroids(vectors, k))


def silhouette_score(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """Mean silhouette of the assignment to the ``k`` given centroids (squared Euclidean)."""
    vectors = customer_feature_vectors(spark, source_dir, as_of)
    centroids = clustering.lowest_id_centroids(vectors, k)
    labelled = vectors.withColumn("cluster", clustering.nearest_centroid(centroids))
    return clustering.silhouette(labelled)


def _fit_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def kmeans_centroids(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Fit k-means on the scaled features; one row per centroid with its size."""
    vectors = customer_feature_vectors(spark, source_dir, as_of)
    model = clustering.fit_kmeans(clustering.prepare_for_fit(vectors, _fit_partitions(spark)), k, seed)
    table = clustering.centroid_table(model, spark)
    sizes = vectors.select(
        clustering.nearest_centroid(clustering.centroids_from_table(table)).alias("cluster")
    ).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return table.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), *clustering.SCALED
    ).orderBy("cluster")


def _fit_and_label(spark: SparkSession, source_dir: str, as_of: str, out: str, k: int = 5,
                   seed: int = 42):
    """Fit k-means, write the centroids and the per-customer segment table; return both."""
    prof = reliable_checkpoint(inputs.profile(spark, source_dir, as_of))
    vectors = clustering.customer_feature_vectors(prof)
    model = clustering.fit_kmeans(clustering.prepare_for_fit(vectors, _fit_partitions(spark)), k, seed)
    write_table(clustering.centroid_table(model, spark), path_join(out, "kmeans_centroids"))
    centroids = clustering.centroids_from_table(spark.read.parquet(path_join(out, "kmeans_centroids")))
    labels = vectors.select("customer_id", clustering.nearest_centroid(centroids).alias("cluster"))
    export.write_customer_segments(
        export.customer_segments(prof, labels), path_join(out, "customer_segments"), mode="overwrite"
    )
    return prof, vectors, spark.read.parquet(path_join(out, "customer_segments"))


def customer_segments_export(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Fit k-means, save the centroids, and write the per-customer segment table."""
    out = output_dir or new_work_dir(spark, "customer_segments")
    return _fit_and_label(spark, source_dir, as_of, out)[2]


def cluster_profile_export(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Fit k-means and write each cluster's size and mean age, spend, transactions and recency."""
    out = output_dir or new_work_dir(spark, "cluster_profile")
    prof, _, segments = _fit_and_label(spark, source_dir, as_of, out)
    export.write_cluster_profile(
        clustering.cluster_profile(segments, prof), path_join(out, "cluster_profile"), mode="overwrite"
    )
    return spark.read.parquet(path_join(out, "cluster_profile")).orderBy("cluster")


def cluster_segment_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           min_spent: str = "1000") -> DataFrame:
    """Customers and mean spend above ``min_spent`` per (fitted cluster, RFM segment)."""
    out = new_work_dir(spark, "cluster_segment_matrix")
    return clustering.cluster_segment_matrix(_fit_and_label(spark, source_dir, as_of, out)[2], min_spent)


def model_silhouette(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silhouette of the fitted k-means clustering, as a check of the model."""
    out = new_work_dir(spark, "model_silhouette")
    _, vectors, segments = _fit_and_label(spark, source_dir, as_of, out)
    return clustering.silhouette(vectors.join(segments.select("customer_id", "cluster"), "customer_id"))


def kmeans_k_sweep(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                   ks: tuple[int, ...] = tuple(range(2, 11)), seed: int = 42) -> DataFrame:
    """Training cost and silhouette of k-means for each k, to choose k."""
    vectors = customer_feature_vectors(spark, source_dir, as_of)
    prepared = clustering.prepare_for_fit(vectors, _fit_partitions(spark))
    rows = []
    for k in ks:
        model = clustering.fit_kmeans(prepared, k, seed)
        rows.append((k, float(model.summary.trainingCost), clustering.fit_silhouette(prepared, model)))
    return spark.createDataFrame(rows, "k int, training_cost double, silhouette double")


def save_clustering(spark: SparkSession, source_dir: str, path: str, as_of: str = AS_OF, k: int = 5,
                    seed: int = 42) -> None:
    """Fit k-means on all customers with a vector and store the whole fit under ``path``."""
    prof = reliable_checkpoint(inputs.profile(spark, source_dir, as_of))
    scaling = clustering.fit_scaling(prof)
    vectors = clustering.customer_feature_vectors(prof, scaling)
    model = clustering.fit_kmeans(clustering.prepare_for_fit(vectors, _fit_partitions(spark)), k, seed)
    centroids = [[float(v) for v in c] for c in model.clusterCenters()]
    cluster_model.write_model(spark, cluster_model.ClusterModel(scaling, centroids), path)


def label_new_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        model_path: str | None = None) -> DataFrame:
    """Label the customers of the updated customer table with a stored clustering, without refitting.

    ``model_path`` names a fit of :func:`save_clustering`. Without one, the customers of the snapshot
    are fitted and stored first.
    """
    if model_path is None:
        model_path = path_join(new_work_dir(spark, "clustering"), "model")
        save_clustering(spark, source_dir, model_path, as_of)
    customers = history.merge_customer_changes(
        inputs.clean_customers(spark, source_dir, as_of), inputs.raw_customer_updates(spark, source_dir),
        as_of=as_of)
    updated = profile_ops.customer_profile(customers, inputs.clean_purchases(spark, source_dir, as_of), as_of)
    return cluster_model.label_customers(updated, cluster_model.read_model(spark, model_path))


def cluster_offers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per clustered customer, the category most popular in their cluster that is new to them."""
    out = new_work_dir(spark, "cluster_offers")
    segments = _fit_and_label(spark, source_dir, as_of, out)[2]
    return offers.cluster_offers(segments, inputs.clean_purchases(spark, source_dir, as_of))


# ---------------------------------------------------------------------------------------------
# looking ahead


def churn_prediction(spark: SparkSession, source_dir: str, score_date: str = "2025-10-02",
                     as_of: str = AS_OF) -> DataFrame:
    """How likely each buyer is to buy nothing for 90 days after ``score_date``, and whether they did."""
    return forecast.churn_prediction(inputs.clean_customers(spark, source_dir, as_of),
                                     inputs.clean_purchases(spark, source_dir, as_of), score_date, as_of)


def customer_value_forecast(spark: SparkSession, source_dir: str, score_date: str = "2025-10-02",
                            as_of: str = AS_OF) -> DataFrame:
    """How much each buyer will spend in the 90 days after ``score_date``, and how much they did."""
    return forecast.customer_value_forecast(inputs.clean_customers(spark, source_dir, as_of),
                                            inputs.clean_purchases(spark, source_dir, as_of), score_date, as_of)


def repurchase_survival(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per segment and number of days, the share of customers still waiting to buy again."""
    return survival.repurchase_survival(
        inputs.clean_customers(spark, source_dir, as_of), inputs.clean_purchases(spark, source_dir, as_of), as_of)


# ---------------------------------------------------------------------------------------------
# corrections and erasure


def revenue_restatement(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How each month's revenue has changed since the month closed, and why."""
    return corrections.revenue_restatement(inputs.raw_purchases(spark, source_dir), as_of)


def suspect_amounts(spark: SparkSession, source_dir: str, as_of: str = AS_OF, factor: int = 100) -> DataFrame:
    """Purchases of more than ``factor`` times the median amount of their category."""
    purchases = inputs.clean_purchases(spark, source_dir, as_of).select(
        "transaction_id", "customer_id", "transaction_date", "product_category", "amount")
    return corrections.suspect_amounts(reliable_checkpoint(purchases), factor)


def quarantine_replay(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                      store_dir: str | None = None) -> DataFrame:
    """Judge quarantined purchases again after a repair of spelling, and move those that are now valid
    to the clean purchase table; return them.

    ``store_dir`` holds the purchase table and its quarantine from an earlier run; where it doesn't, they
    are built first. Purchases are added before they leave the quarantine, and only those that the table
    lacks: so a run that stopped between the two is completed by the next, and a further run changes
    nothing.
    """
    store = store_dir or new_work_dir(spark, "purchase_store")
    purchases, quarantine = path_join(store, "purchases"), path_join(store, "purchase_quarantine")
    raw = inputs.raw_purchases(spark, source_dir)
    if current_version(spark, purchases) is None:
        publish_version(cleaning.load_purchases(raw, as_of), purchases)
    if current_version(spark, quarantine) is None:
        publish_version(cleaning.purchase_quarantine(raw, as_of), quarantine)
    recovered = reliable_checkpoint(cleaning.recovered_purchases(raw, as_of))
    stored = spark.read.parquet(current_version(spark, purchases))
    missing = recovered.select(*stored.columns).join(stored.select("transaction_id"), "transaction_id", "left_anti")
    if missing.limit(1).count():
        publish_version(stored.unionByName(missing), purchases)
    held = spark.read.parquet(current_version(spark, quarantine))
    left = held.join(recovered.select("transaction_id"), "transaction_id", "left_anti")
    if held.join(recovered, "transaction_id", "left_semi").limit(1).count():
        publish_version(left, quarantine)
    return recovered


def erase_deleted_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            store_dir: str | None = None) -> DataFrame:
    """Erase deleted customers from the stored purchase table and customer profile; return the purchases.

    ``store_dir`` holds both tables from an earlier run; where it doesn't, they are built first. Versions
    that this run made itself are removed when they are replaced.
    """
    store = store_dir or new_work_dir(spark, "customer_store")
    purchases, profile = path_join(store, "purchases"), path_join(store, "customer_profile")
    made = []
    if current_version(spark, purchases) is None:
        made.append(publish_version(inputs.clean_purchases(spark, source_dir, as_of), purchases))
    if current_version(spark, profile) is None:
        made.append(publish_version(profile_ops.customer_profile(
            inputs.clean_customers(spark, source_dir, as_of),
            spark.read.parquet(current_version(spark, purchases)), as_of), profile))
    deleted = reliable_checkpoint(history.deleted_customers(
        inputs.clean_customers(spark, source_dir, as_of), inputs.raw_customer_updates(spark, source_dir)))
    for path in erasure.erase_customers(spark, deleted, purchases, profile):
        if path in made:
            remove_made(spark, path)
    return spark.read.parquet(current_version(spark, purchases))


# ---------------------------------------------------------------------------------------------
# incremental refresh


def incremental_profile_refresh(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                runs: int = 3, state_dir: str | None = None) -> DataFrame:
    """Refresh a stored profile in ``runs`` successive runs, each applying the purchase batches
    that arrived since the previous one; return the stored profile afterwards."""
    state = state_dir or new_work_dir(spark, "incremental_profile")
    # The clean customer table is the same for every run; keep it (with its lineage) meanwhile.
    customers = inputs.clean_customers(spark, source_dir, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw = inputs.raw_purchases(spark, source_dir)
        lo, hi = raw.agg(F.min("batch_id"), F.max("batch_id")).first()
        cutoffs = [lo + (hi - lo) * (i + 1) // runs for i in range(runs)] if lo is not None else [None]
        for cutoff in cutoffs:
            incremental.refresh_profile(spark, customers, raw, state, as_of, up_to_batch=cutoff)
    finally:
        customers.unpersist()
    return incremental.read_profile(spark, state)


# ---------------------------------------------------------------------------------------------
# whole pipeline and synthetic data


def customer_behavior_batch(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            output_dir: str | None = None) -> DataFrame:
    """Load, profile, score, cluster, report and export in one run; one row per written table.

    The run itself lives in :mod:`shoplens.plans.pipeline`, which builds on the jobs here.
    """
    from shoplens.plans import pipeline

    return pipeline.run_customer_behavior(spark, source_dir, as_of, output_dir)


def generate_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       seed: int = 42) -> DataFrame:
    """Synthetic customers, as many as the given customer table has distinct customers."""
    n = inputs.raw_customers(spark, source_dir).agg(F.count_distinct("customer_id")).first()[0]
    return generate.generate_customers(spark, int(n), as_of, seed)


def generate_purchases(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       seed: int = 42) -> DataFrame:
    """Synthetic purchases, as many as the given purchase feed has rows, tied to as many
    generated customers as the given customer table has."""
    n = inputs.raw_purchases(spark, source_dir).agg(F.count(F.lit(1))).first()[0]
    n_customers = inputs.raw_customers(spark, source_dir).agg(F.count_distinct("customer_id")).first()[0]
    return generate.generate_purchases(spark, int(n), int(n_customers), as_of, seed)
