"""Data-quality and reconciliation reports over the raw feeds and the clean tables.

Counts of repeats and versions come from reducing the raw feed to one row per received version
(``transaction_id``, ``ingested_at``) and then per transaction: both keys are near-unique, so the
reductions spread evenly. Checks against the customer table first reduce the purchases to one row
per (customer, day) or (batch, customer) and only then join, so a hot customer adds one row per
day or batch to the join instead of all its purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import key_counts, skew_split_join
from shoplens.operators import cleaning
from shoplens.operators.profile import money_total


def orphan_purchases(customers: DataFrame, purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Clean purchases of customer ids the customer table does not know, per id."""
    per = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total("amount").alias("total_revenue"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    )
    orphans = per.join(customers.select("customer_id"), "customer_id", "left_anti")
    in_feed = updates.select("customer_id").distinct().withColumn("in_change_feed", F.lit(True))
    return orphans.join(in_feed, "customer_id", "left").select(
        "customer_id",
        "transaction_count",
        "total_revenue",
        "first_purchase_date",
        "last_purchase_date",
        F.coalesce(F.col("in_change_feed"), F.lit(False)).alias("in_change_feed"),
    )


def purchases_before_registration(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clean purchases dated before their customer's registration date.

    Purchases are first counted per (customer, day), which bounds a hot customer to one row per
    day; those rows meet the registration dates and give the few qualifying (customer, day)
    pairs. Only then are purchase rows joined, to the qualifying pairs: a small side that
    adaptive execution can broadcast, with (customer, day) keys holding a large share of the
    purchases split off by :func:`skew_split_join` using the same per-day counts.
    """
    registered = customers.filter(F.col("registration_date").isNotNull()).select(
        "customer_id", "registration_date"
    )
    keys = ["customer_id", "transaction_date"]
    per_day = key_counts(purchases, keys)
    qualifying = per_day.join(registered, "customer_id").filter(
        F.col("transaction_date") < F.col("registration_date")
    ).select(*keys, "registration_date")
    joined = skew_split_join(
        purchases.select("transaction_id", *keys), qualifying, keys, counts=per_day
    )
    return joined.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "registration_date",
        F.datediff("registration_date", "transaction_date").alias("days_before"),
    )


def _version_counts(raw_purchases: DataFrame) -> DataFrame:
    """One row: raw rows, distinct rows (received versions) and distinct transactions."""
    versions = raw_purchases.groupBy("transaction_id", "ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    per_txn = versions.groupBy("transaction_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_txn.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("purchase_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
        F.count(F.lit(1)).alias("transactions"),
    )


def ingest_quality_report(raw_customers: DataFrame, raw_purchases: DataFrame,
                          as_of: str = cleaning.DEFAULT_AS_OF) -> DataFrame:
    """One row per data-quality measure of the purchase and customer loads."""
    customers = cleaning.load_customers(raw_customers, as_of)
    classified = cleaning.classify_purchases(raw_purchases, as_of)
    valid = cleaning.valid_purchases(classified)
    counts = _version_counts(raw_purchases)
    by_reason = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))

    def reason_count(reason: str | None):
        cond = F.col("reason").isNull() if reason is None else F.col("reason") == reason
        return by_reason.agg(F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))).scalar()

    per_day = valid.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    matched = per_day.join(
        customers.select("customer_id", F.lit(True).alias("known"), "registration_date"),
        "customer_id",
        "left",
    ).agg(
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unknown"),
        F.coalesce(
            F.sum(F.when(F.col("transaction_date") < F.col("registration_date"), F.col("n"))), F.lit(0)
        ).alias("early"),
    )
    customer_counts = raw_customers.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("ids")
    )
    rejected = cleaning.customer_quarantine(raw_customers, as_of).agg(F.count(F.lit(1))).scalar()

    measures = [
        ("purchase_rows", counts.select("purchase_rows").scalar()),
        ("purchase_exact_repeats", counts.select(F.col("purchase_rows") - F.col("distinct_rows")).scalar()),
        ("purchase_superseded", counts.select(F.col("distinct_rows") - F.col("transactions")).scalar()),
        ("transactions", counts.select("transactions").scalar()),
        ("valid_transactions", reason_count(None)),
        *[(f"quarantined_{r}", reason_count(r)) for r in cleaning.PURCHASE_REJECT_REASONS],
        ("unknown_customer", matched.select("unknown").scalar()),
        ("before_registration", matched.select("early").scalar()),
        ("customer_rows", customer_counts.select("rows").scalar()),
        ("customers", customer_counts.select("ids").scalar()),
        ("customer_values_rejected", rejected),
    ]
    spark = raw_purchases.sparkSession
    row = spark.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias("value"))
                    for name, value in measures
                ]
            )
        ).alias("m")
    )
    return row.select("m.measure", "m.value")


def batch_quality_metrics(raw_customers: DataFrame, raw_purchases: DataFrame,
                          as_of: str = cleaning.DEFAULT_AS_OF, late_days: int = 2) -> DataFrame:
    """Per load batch: rows, repeats, invalid, late and unknown-customer records.

    Records are distinct received rows, each judged on its own by the load checks.
    """
    customers = cleaning.load_customers(raw_customers, as_of)
    raw_rows = raw_purchases.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = raw_purchases.dropDuplicates(["transaction_id", "ingested_at"])
    judged = cleaning.classify_purchases(distinct, as_of, latest_only=False)
    deadline = F.date_add("transaction_date", 1 + late_days).cast("timestamp_ntz")
    flagged = judged.select(
        "batch_id",
        "customer_id",
        F.col("reason").isNotNull().alias("invalid"),
        F.coalesce(F.col("ingested_at") > deadline, F.lit(False)).alias("late"),
    )
    per_customer = flagged.groupBy("batch_id", "customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("invalid").alias("invalid"),
        F.count_if("late").alias("late"),
        F.count_if(~F.col("invalid")).alias("valid"),
    )
    with_known = per_customer.join(
        customers.select("customer_id", F.lit(True).alias("known")), "customer_id", "left"
    )
    per_batch = with_known.groupBy("batch_id").agg(
        F.sum("records").alias("distinct_records"),
        F.sum("invalid").alias("invalid_records"),
        F.sum("late").alias("late_records"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("valid"))), F.lit(0)).alias(
            "unknown_customer_records"
        ),
    )
    return raw_rows.join(per_batch, "batch_id", "left").select(
        "batch_id",
        "raw_rows",
        F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
        (F.col("raw_rows") - F.coalesce("distinct_records", F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.coalesce("invalid_records", F.lit(0)).cast("bigint").alias("invalid_records"),
        F.coalesce("late_records", F.lit(0)).cast("bigint").alias("late_records"),
        F.coalesce("unknown_customer_records", F.lit(0)).cast("bigint").alias("unknown_customer_records"),
    )
