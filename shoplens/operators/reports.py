"""Sales and customer-base reports over the clean purchases and the customer profile.

Purchase-level reports group the clean purchases directly by a low-cardinality key (day, month,
category, hour, ...); Spark aggregates partially on the map side, so a hot customer or a hot day
never reaches one reducer as raw rows. Reports that need a customer attribute per purchase
(segment, region) first reduce the purchases to one row per (customer, key) and only then join
the profile: the join sees at most one row per customer and key instead of every purchase.

Money totals are exact decimals; means are the exact total divided once, as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import holiday_season_flag, weekend_flag
from shoplens.operators.profile import money_mean, money_total

ACTIVE_DAYS = 90


def _ordered(df: DataFrame, *keys) -> DataFrame:
    return df.orderBy(*keys)


def first_rows(df: DataFrame, order_by: Sequence, n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; end the keys with a unique column for a stable
    result. Spark runs it as a distributed top-k (each task keeps ``n`` rows)."""
    return df.orderBy(*order_by).limit(n)


# ---------------------------------------------------------------------------------------------
# purchase-level reports


def amount_stats(purchases: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of ``amount``."""
    a = F.col("amount").cast("double")
    return purchases.agg(
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
    )


def calendar_features(purchases: DataFrame, holiday_months: Sequence[int] = (11, 12)) -> DataFrame:
    """Year, month, weekday (Sunday = 1), weekend and holiday-season flags per purchase."""
    d = F.col("transaction_date")
    return purchases.select(
        "transaction_id",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofweek(d).alias("day_of_week"),
        weekend_flag(d).alias("is_weekend"),
        holiday_season_flag(d, holiday_months).alias("is_holiday_season"),
    )


def weekday_patterns(purchases: DataFrame) -> DataFrame:
    """Purchases and mean amount per day of week, by weekday."""
    return _ordered(
        purchases.groupBy(F.dayofweek("transaction_date").alias("day_of_week")).agg(
            F.count(F.lit(1)).alias("transaction_count"), money_mean("amount").alias("avg_amount")
        ),
        "day_of_week",
    )


def category_revenue(purchases: DataFrame) -> DataFrame:
    """Purchases, revenue (not multiplied by quantity) and mean price per category."""
    return _ordered(
        purchases.groupBy("product_category").agg(
            F.count(F.lit(1)).alias("purchase_count"),
            money_total("amount").alias("total_revenue"),
            money_mean("amount").alias("avg_price"),
        ),
        F.col("total_revenue").desc(),
        "product_category",
    )


def payment_mix(purchases: DataFrame) -> DataFrame:
    """Use count and mean amount per payment method, most used first."""
    return _ordered(
        purchases.groupBy("payment_method").agg(
            F.count(F.lit(1)).alias("usage_count"), money_mean("amount").alias("avg_transaction")
        ),
        F.col("usage_count").desc(),
        "payment_method",
    )


def hourly_patterns(purchases: DataFrame) -> DataFrame:
    """Purchases, mean amount and weekend share per known hour of day."""
    return _ordered(
        purchases.filter(F.col("hour_of_day").isNotNull())
        .groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_mean("amount").alias("avg_amount"),
            (F.count_if(F.col("is_weekend") == 1) / F.count(F.lit(1))).alias("weekend_share"),
        ),
        "hour_of_day",
    )


def weekend_vs_weekday(purchases: DataFrame) -> DataFrame:
    """Volume, buyers and revenue of weekend against weekday purchases.

    Exact distinct counts come from two reductions: purchases per (flag, day) give volume,
    revenue and trading days; purchases per (flag, customer) give buyers. Each reduction is a
    partial-then-final hash aggregate, so neither shuffles more than one row per pair per task.
    """
    per_day = purchases.groupBy("is_weekend", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")
    )
    base = per_day.groupBy("is_weekend").agg(
        F.sum("n").alias("transaction_count"),
        money_total("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("active_days"),
    )
    buyers = (
        purchases.groupBy("is_weekend", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("is_weekend").agg(F.count(F.lit(1)).alias("buyers"))
    )
    return (
        base.join(buyers, "is_weekend")
        .select(
            "is_weekend",
            "transaction_count",
            "buyers",
            "total_revenue",
            (F.col("total_revenue").cast("double") / F.col("transaction_count")).alias("avg_amount"),
            "active_days",
            (F.col("total_revenue").cast("double") / F.col("active_days")).alias("revenue_per_day"),
        )
        .orderBy("is_weekend")
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Per month: purchases, distinct buyers, revenue and mean amount, from one reduction to
    (month, customer) rows."""
    per_customer = purchases.groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("month"), "customer_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    return (
        per_customer.groupBy("month")
        .agg(
            F.sum("n").alias("transaction_count"),
            F.count(F.lit(1)).alias("buyers"),
            money_total("revenue").alias("total_revenue"),
        )
        .select(
            "month",
            "transaction_count",
            "buyers",
            "total_revenue",
            (F.col("total_revenue").cast("double") / F.col("transaction_count")).alias("avg_amount"),
        )
        .orderBy("month")
    )


def holiday_season_uplift(purchases: DataFrame, holiday_months: Sequence[int] = (11, 12)) -> DataFrame:
    """Per category and season (November-December or not): volume, revenue and revenue per
    trading day, from one reduction to (category, season, day) rows."""
    season = holiday_season_flag("transaction_date", holiday_months)
    per_day = purchases.groupBy(
        "product_category", season.alias("is_holiday_season"), "transaction_date"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    return (
        per_day.groupBy("product_category", "is_holiday_season")
        .agg(
            F.sum("n").alias("transaction_count"),
            money_total("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .select(
            "product_category",
            "is_holiday_season",
            "transaction_count",
            "total_revenue",
            (F.col("total_revenue").cast("double") / F.col("transaction_count")).alias("avg_amount"),
            "active_days",
            (F.col("total_revenue").cast("double") / F.col("active_days")).alias("revenue_per_day"),
        )
    )


# ---------------------------------------------------------------------------------------------
# profile-level reports


def _segment_style_summary(profile: DataFrame, key: str) -> DataFrame:
    return profile.groupBy(key).agg(
        F.count(F.lit(1)).alias("customer_count"),
        money_mean("total_spent").alias("avg_lifetime_value"),
        F.avg(F.col("total_transactions").cast("double")).alias("avg_transactions"),
    )


def segment_distribution(profile: DataFrame) -> DataFrame:
    """Customers, mean spend and mean transactions per segment, largest first."""
    return _segment_style_summary(profile, "customer_segment").orderBy(
        F.col("customer_count").desc(), "customer_segment"
    )


def churn_distribution(profile: DataFrame) -> DataFrame:
    """Customers, mean spend and mean transactions per churn tier."""
    return _segment_style_summary(profile, "churn_risk")


def high_value_at_risk(profile: DataFrame, min_spent: str = "1000") -> DataFrame:
    """High-risk customers whose spend is strictly above ``min_spent`` (exact decimal cut)."""
    return profile.filter(
        (F.col("churn_risk") == "High")
        & (F.col("total_spent") > F.lit(min_spent).cast("decimal(18,2)"))
    ).select("customer_id", "total_spent", "last_purchase_date", "recency_days", "customer_segment")


def high_value_at_risk_count(profile: DataFrame, min_spent: str = "1000") -> DataFrame:
    """Number of rows of :func:`high_value_at_risk`."""
    return high_value_at_risk(profile, min_spent).agg(F.count(F.lit(1)).alias("customer_count"))


def executive_summary(profile: DataFrame, purchases: DataFrame,
                      active_days: int = ACTIVE_DAYS) -> DataFrame:
    """One row of headline figures.

    The revenue total (over all clean purchases) and the profile figures are two single-row
    aggregates; the revenue enters as a scalar subquery instead of a join.
    """
    revenue = purchases.agg(money_total("amount")).scalar()
    n = F.count(F.lit(1))
    active = F.count_if(F.col("recency_days") <= active_days)
    pct = F.try_divide(100.0 * active, n)
    return profile.agg(
        F.coalesce(revenue, F.lit(0).cast("decimal(18,2)")).alias("total_revenue"),
        n.alias("total_customers"),
        active.alias("active_customers"),
        pct.alias("active_pct"),
        F.try_divide(F.sum("total_spent").cast("double"), n).alias("avg_customer_value"),
        pct.alias("retention_rate_pct"),
        F.count_if(F.col("churn_risk") == "High").alias("high_risk_customers"),
    )


def rfm_code_distribution(profile: DataFrame) -> DataFrame:
    """Customers per RFM code; a code maps to exactly one segment."""
    return profile.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.first("customer_segment").alias("customer_segment"),
    ).orderBy("rfm_score")


def segment_churn_matrix(profile: DataFrame) -> DataFrame:
    """Customers per (segment, churn tier)."""
    return profile.groupBy("customer_segment", "churn_risk").agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def membership_value(profile: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Customers, buyers, revenue, mean value and active share per membership level."""
    n = F.count(F.lit(1))
    return profile.groupBy("membership_level").agg(
        n.alias("customers"),
        F.count_if(F.col("total_transactions") > 0).alias("buyers"),
        money_total("total_spent").alias("total_revenue"),
        money_mean("total_spent").alias("avg_lifetime_value"),
        (100.0 * F.count_if(F.col("recency_days") <= active_days) / n).alias("active_pct"),
    )


def location_segment_mix(profile: DataFrame) -> DataFrame:
    """Customers per (region, segment) and their share of the region."""
    counts = profile.groupBy("location", "customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    # At most (regions + 1) x segments rows: the per-region total is a window over that table.
    per_location = Window.partitionBy("location")
    return counts.select(
        "location",
        "customer_segment",
        "customer_count",
        (100.0 * F.col("customer_count") / F.sum("customer_count").over(per_location)).alias("share_pct"),
    )


def top_customers(profile: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest spenders, ranked; ties by customer id. A distributed top-k."""
    top = profile.select(
        "customer_id", "total_spent", "total_transactions", "customer_segment"
    ).orderBy(F.col("total_spent").desc(), "customer_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_spent").desc(), "customer_id"))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_id",
        "total_spent",
        "total_transactions",
        "customer_segment",
    )


# ---------------------------------------------------------------------------------------------
# purchases joined to customer attributes (pre-aggregated per customer first)


def _per_customer(purchases: DataFrame, key: str) -> DataFrame:
    """Reduce purchases to one row per (customer, key): count, exact revenue."""
    return purchases.groupBy("customer_id", key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")
    )


def segment_category_revenue(profile: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per (segment, category), from per-customer rows."""
    pc = _per_customer(purchases, "product_category")
    joined = pc.join(profile.select("customer_id", "customer_segment"), "customer_id")
    return joined.groupBy("customer_segment", "product_category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("n").alias("purchase_count"),
        money_total("revenue").alias("total_revenue"),
    )


def payment_mix_by_segment(profile: DataFrame, purchases: DataFrame) -> DataFrame:
    """Payment use, share and mean amount per (segment, method), from per-customer rows."""
    pc = _per_customer(purchases, "payment_method")
    joined = pc.join(profile.select("customer_id", "customer_segment"), "customer_id")
    per = joined.groupBy("customer_segment", "payment_method").agg(
        F.sum("n").alias("usage_count"), F.sum("revenue").alias("revenue")
    )
    seg = Window.partitionBy("customer_segment")
    return per.select(
        "customer_segment",
        "payment_method",
        "usage_count",
        (F.col("usage_count") / F.sum("usage_count").over(seg)).alias("share"),
        (F.col("revenue").cast("double") / F.col("usage_count")).alias("avg_transaction"),
    )


def category_revenue_by_location(profile: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per (region, category), from per-customer rows."""
    pc = _per_customer(purchases, "product_category")
    joined = pc.join(profile.select("customer_id", "location"), "customer_id")
    return joined.groupBy("location", "product_category").agg(
        F.sum("n").alias("purchase_count"), money_total("revenue").alias("total_revenue")
    )


def top_categories_per_location(by_location: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` categories by revenue per region, from :func:`category_revenue_by_location`.

    The input has at most (regions + 1) x categories rows, so the ranking window is small.
    """
    w = Window.partitionBy("location").orderBy(F.col("total_revenue").desc(), "product_category")
    return (
        by_location.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("location", "rank", "product_category", "total_revenue")
    )
