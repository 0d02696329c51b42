"""Buying-behaviour reports: favourite category, gaps between purchase days, returning buyers,
categories bought together and reactivations.

Each report first reduces purchases to one row per customer and a small key (category, day,
month). Per-customer windows then run over those reduced rows, whose count per customer is bounded
by the calendar or the category list rather than by how often the customer bought.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import key_counts, skew_split_join
from shoplens.functions.normalize import PRODUCT_CATEGORIES
from shoplens.operators.cohorts import month_index
from shoplens.sources.sinks import stored_table


def favorite_category(profile: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each known buyer's most purchased category (ties: larger revenue, then name) and its share."""
    per_category = purchases.groupBy("customer_id", "product_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")
    )
    buyers = profile.filter(F.col("total_transactions") > 0).select("customer_id", "total_transactions")
    # min_by over (-count, -revenue, name) picks the most purchases, then the larger revenue,
    # then the first name; an aggregate over at most eight rows per customer.
    rank_key = F.struct((-F.col("n")).alias("a"), (-F.col("revenue")).alias("b"), F.col("product_category").alias("c"))
    best = per_category.groupBy("customer_id").agg(
        F.min_by(F.struct("product_category", "n"), rank_key).alias("best")
    )
    return best.join(buyers, "customer_id").select(
        "customer_id",
        F.col("best.product_category").alias("favorite_category"),
        F.col("best.n").alias("purchases"),
        (F.col("best.n") / F.col("total_transactions")).alias("share"),
    )


def purchase_gaps(purchases: DataFrame, as_of: str) -> DataFrame:
    """Per customer with two or more purchase days: days, mean and longest gap, days since last."""
    days = purchases.select("customer_id", "transaction_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
        F.max("gap").alias("max_gap_days"),
    )
    return per.filter(F.col("purchase_days") >= 2).select(
        "customer_id",
        "purchase_days",
        (F.datediff("last", "first") / (F.col("purchase_days") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
        F.datediff(F.lit(as_of).cast("date"), F.col("last")).alias("days_since_last"),
    )


def repeat_purchase_rate(purchases: DataFrame) -> DataFrame:
    """Per month: buyers, buyers who also bought in an earlier month, and their percentage."""
    months = purchases.groupBy(
        "customer_id",
        month_index("transaction_date").alias("m"),
        F.date_format("transaction_date", "yyyy-MM").alias("month"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("m").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("returning", F.col("m") > first)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("returning").alias("returning_buyers"))
        .withColumn("returning_pct", 100.0 * F.col("returning_buyers") / F.col("buyers"))
        .orderBy("month")
    )


def bought_categories(purchases: DataFrame) -> DataFrame:
    """Per customer, the ``categories`` they bought as one bit each, in order of their names.

    An OR-aggregate, partial on the map side, however often a customer bought.
    """
    case = None
    for i, c in enumerate(sorted(PRODUCT_CATEGORIES)):
        cond = F.col("product_category") == c
        case = F.when(cond, F.lit(1 << i)) if case is None else case.when(cond, F.lit(1 << i))
    return purchases.groupBy("customer_id").agg(F.bit_or(case.otherwise(F.lit(0))).alias("categories"))


def category_cross_purchase(purchases: DataFrame) -> DataFrame:
    """Distinct customers who bought in both categories of each pair (a <= b by name).

    Each customer's categories become one bit mask; customers are then counted per mask, at most
    2^8 rows, and every pair's count is a conditional sum over those masks. No pairs are formed per customer and nothing is joined.
    """
    ordered = sorted(PRODUCT_CATEGORIES)
    masks = bought_categories(purchases).withColumnRenamed("categories", "mask")
    per_mask = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("customers"))
    pairs = list(combinations_with_replacement(range(len(ordered)), 2))
    sums = per_mask.agg(
        *[
            F.coalesce(
                F.sum(
                    F.when(
                        (F.col("mask").bitwiseAND(1 << a) != 0) & (F.col("mask").bitwiseAND(1 << b) != 0),
                        F.col("customers"),
                    )
                ),
                F.lit(0).cast("bigint"),
            ).alias(f"p{a}_{b}")
            for a, b in pairs
        ]
    )
    stacked = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(ordered[a]).alias("category_a"),
                        F.lit(ordered[b]).alias("category_b"),
                        F.col(f"p{a}_{b}").alias("customers"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    return stacked.filter(F.col("customers") > 0)


def reactivation_events(purchases: DataFrame, gap_days: int = 90) -> DataFrame:
    """Purchases whose customer's previous purchase day lies more than ``gap_days`` earlier.

    Previous purchase days are found on one row per (customer, day); the purchases of the
    qualifying days are then joined back on (customer, day), with (customer, day) keys that hold
    a large share of all purchases joined by broadcast. Purchases and days are both read several
    times. They are stored, so that the feed is cleaned once and days are counted once.
    """
    keys = ["customer_id", "transaction_date"]
    purchases = stored_table(purchases.select("transaction_id", *keys), "reactivation_purchases")
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    days = stored_table(key_counts(purchases, keys).withColumn(
        "previous_purchase_date", F.lag("transaction_date").over(w)), "reactivation_days")
    qualifying = days.drop("_rows").withColumn(
        "gap_days_observed", F.datediff("transaction_date", "previous_purchase_date")
    ).filter(F.col("gap_days_observed") > gap_days)
    return skew_split_join(purchases, qualifying, keys, counts=days.select(*keys, "_rows")).select(
        "transaction_id", "customer_id", "transaction_date", "previous_purchase_date", "gap_days_observed"
    )
