"""Per-customer lifetime metrics, the customer profile and its RFM scoring.

Metrics are one aggregation of the clean purchases grouped by ``customer_id``. All aggregate
buffers are fixed-width (counts, decimal sums, dates, and one counter per canonical product
category), so Spark runs a hash aggregate with map-side partial aggregation: a customer holding
a large share of all purchases is reduced to one partial row per map task before the shuffle, and
no per-customer list is ever gathered. The ordered category list is rebuilt from the eight
counters after the aggregation.

The profile joins the clean customers (one row per customer) to those metrics (one row per
buyer): a one-to-at-most-one join of two already aggregated sides, so no hot key reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.normalize import PRODUCT_CATEGORIES
from shoplens.functions.rfm import (
    DEFAULT_CHURN,
    DEFAULT_RFM,
    NO_PURCHASE_RECENCY,
    ChurnCuts,
    RfmCuts,
    churn_risk,
    frequency_score,
    monetary_score,
    recency_score,
    rfm_code,
    segment_label,
)
from shoplens.operators.cleaning import DEFAULT_AS_OF, TOTAL_MONEY

PROFILE_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "location",
    "membership_level",
    "registration_date",
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "first_purchase_date",
    "last_purchase_date",
    "weekend_purchases",
    "recency_days",
    "purchase_frequency",
    "category_diversity",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "customer_segment",
    "churn_risk",
)

SCORE_COLUMNS = (
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "customer_segment",
    "churn_risk",
)

METRIC_COLUMNS = (
    "customer_id",
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "first_purchase_date",
    "last_purchase_date",
    "weekend_purchases",
)


def money_total(c: Column | str) -> Column:
    """Exact sum of a money column, as decimal(18,2)."""
    return F.sum(c).cast(TOTAL_MONEY)


def money_mean(c: str) -> Column:
    """Mean of a money column: the exact sum divided once, as a double."""
    return F.sum(c).cast("double") / F.count(c)


def category_counter(category: str) -> str:
    """Name of the column that counts a customer's purchases in a category."""
    return f"_n_{category.lower()}"


def purchase_metrics(purchases: DataFrame, by: tuple[str, ...] = ("customer_id",),
                     with_categories: bool = False) -> DataFrame:
    """Lifetime metrics of clean purchases grouped by ``by`` (default: per customer)."""
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        money_total("amount").alias("total_spent"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_if(F.col("is_weekend") == 1).alias("weekend_purchases"),
    ]
    if with_categories:
        aggs += [
            F.count_if(F.col("product_category") == c).alias(category_counter(c))
            for c in PRODUCT_CATEGORIES
        ]
    out = purchases.groupBy(*by).agg(*aggs).withColumn(
        "avg_transaction_value",
        F.col("total_spent").cast("double") / F.col("total_transactions"),
    )
    return out


def customer_metrics(purchases: DataFrame) -> DataFrame:
    """Per buyer (known or not): lifetime metrics and the sorted list of purchased categories."""
    return with_category_lists(purchase_metrics(purchases, with_categories=True))


def with_category_lists(metrics: DataFrame) -> DataFrame:
    """Metrics with one counter per category, as the list of purchased categories and their number."""
    ordered = sorted(PRODUCT_CATEGORIES)
    categories = F.flatten(
        F.array(*[F.array_repeat(F.lit(c), F.col(category_counter(c)).cast("int")) for c in ordered])
    )
    distinct = sum((F.col(category_counter(c)) > 0).cast("bigint") for c in ordered)
    return metrics.select(
        *METRIC_COLUMNS,
        categories.alias("categories_purchased"),
        distinct.alias("distinct_categories"),
    )


def recency_days(last_purchase: Column | str, as_of: str) -> Column:
    """Whole days from the last purchase to ``as_of``."""
    last = F.col(last_purchase) if isinstance(last_purchase, str) else last_purchase
    return F.datediff(F.lit(as_of).cast("date"), last)


def purchase_frequency(count: Column | str, first: Column | str, last: Column | str) -> Column:
    """Purchases per day of the buying span, counting both end days (one purchase gives 1.0)."""
    n, f, l_ = (F.col(c) if isinstance(c, str) else c for c in (count, first, last))
    return n.cast("double") / (F.datediff(l_, f) + 1)


def with_lifetime_defaults(profile: DataFrame, as_of: str) -> DataFrame:
    """Fill the metrics of customers without purchases and derive recency and frequency.

    A non-buyer (zero transactions) gets 0 for counts and money, recency 999, and keeps null
    dates and weekend count; real recency can exceed 999, so buyers are told by their count.
    """
    n = F.coalesce(F.col("total_transactions"), F.lit(0).cast("bigint"))
    bought = n > 0
    return profile.withColumns(
        {
            "total_transactions": n,
            "total_spent": F.coalesce(F.col("total_spent"), F.lit(0).cast(TOTAL_MONEY)),
            "avg_transaction_value": F.coalesce(F.col("avg_transaction_value"), F.lit(0.0)),
            "recency_days": F.when(bought, recency_days("last_purchase_date", as_of)).otherwise(
                F.lit(NO_PURCHASE_RECENCY)
            ),
            "purchase_frequency": F.when(
                bought, purchase_frequency(n, "first_purchase_date", "last_purchase_date")
            ).otherwise(F.lit(0.0)),
            "category_diversity": n,
        }
    )


def score_profile(profile: DataFrame, rfm: RfmCuts = DEFAULT_RFM,
                  churn: ChurnCuts = DEFAULT_CHURN) -> DataFrame:
    """Add R, F, M scores, the three-digit code, the segment label and the churn tier."""
    scored = profile.withColumns(
        {
            "recency_score": recency_score("recency_days", rfm),
            "frequency_score": frequency_score("total_transactions", rfm),
            "monetary_score": monetary_score("total_spent", rfm),
        }
    )
    return scored.withColumns(
        {
            "rfm_score": rfm_code("recency_score", "frequency_score", "monetary_score"),
            "customer_segment": segment_label("recency_score", "frequency_score", "monetary_score"),
            "churn_risk": churn_risk("recency_days", churn),
        }
    )


def customer_profile(customers: DataFrame, purchases: DataFrame, as_of: str = DEFAULT_AS_OF,
                     rfm: RfmCuts = DEFAULT_RFM, churn: ChurnCuts = DEFAULT_CHURN) -> DataFrame:
    """One row per clean customer: demographics, lifetime metrics, RFM scores, segment, churn.

    ``customers`` and ``purchases`` are the clean tables. Purchases of customers the customer
    table does not know are left out by the left join.
    """
    return profile_of_metrics(customers, purchase_metrics(purchases), as_of, rfm, churn)


def profile_of_metrics(customers: DataFrame, metrics: DataFrame, as_of: str = DEFAULT_AS_OF,
                       rfm: RfmCuts = DEFAULT_RFM, churn: ChurnCuts = DEFAULT_CHURN) -> DataFrame:
    """:func:`customer_profile` from lifetime metrics with one row per buyer."""
    joined = customers.select(
        "customer_id", "age", "gender", "location", "membership_level", "registration_date"
    ).join(metrics, "customer_id", "left")
    return score_profile(with_lifetime_defaults(joined, as_of), rfm, churn).select(*PROFILE_COLUMNS)


def rfm_segments(profile: DataFrame) -> DataFrame:
    """The score, code, segment and churn columns of a profile."""
    return profile.select("customer_id", *SCORE_COLUMNS)
