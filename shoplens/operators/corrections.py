"""Purchases that arrived late, changed or look wrong: what they do to revenue.

``revenue_restatement`` compares each month's revenue as it stood when the month closed with today's.
``suspect_amounts`` lists purchases whose amount is far out of line for their category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.selection import value_at_rank
from shoplens.operators import cleaning
from shoplens.operators.cleaning import MONEY, TOTAL_MONEY


def revenue_restatement(raw_purchases: DataFrame, as_of: str = cleaning.DEFAULT_AS_OF) -> DataFrame:
    """Per month: revenue at its close and now, and what was added, removed and corrected since.

    A month closes with the last instant before the next one begins; its closing state holds each
    transaction's latest version received by then. Every version is judged where it is read, so that
    only its id, times and valid amount are shuffled. Ordered by arrival, a version was the latest from
    its own arrival until the next one's: both states of all months come out of one pass, which is also
    why repeated rows change nothing. The version that counts now is set beside those that counted at a
    close in the same order, so a task sorts its versions once and keeps no table of transactions. What was
    added is what remains of today's revenue.
    """
    versions = cleaning.classify_purchases(raw_purchases, as_of, latest_only=False).select(
        "transaction_id", "ingested_at",
        F.when(F.col("reason").isNull(), F.trunc("transaction_date", "month")).alias("first_day"),
        F.when(F.col("reason").isNull(), F.col("amount")).alias("amount"))
    of_transaction = Window.partitionBy("transaction_id")
    until = F.lead("ingested_at").over(of_transaction.orderBy("ingested_at"))
    close = F.add_months("first_day", 1).cast("timestamp_ntz")
    latest = F.col("until").isNull()
    states = versions.withColumn("until", until).select(
        "first_day",
        F.when((F.col("ingested_at") < close) & F.coalesce(F.col("until") >= close, F.lit(True)),
               F.col("amount")).alias("closed"),
        F.when(latest, F.col("amount")).alias("now"),
        F.max(F.when(latest, F.col("first_day"))).over(of_transaction).alias("day_now"),
        F.max(F.when(latest, F.col("amount"))).over(of_transaction).alias("amount_now"),
    ).where("closed is not null or now is not null")
    stays = F.col("first_day").eqNullSafe(F.col("day_now"))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_MONEY)

    added = F.col("current_revenue") - F.col("closed_revenue") + F.col("removed_revenue") - F.col("corrected_revenue")
    return states.groupBy(F.date_format("first_day", "yyyy-MM").alias("month")).agg(
        total("closed").alias("closed_revenue"),
        total(F.when(~stays, F.col("closed"))).alias("removed_revenue"),
        total(F.when(stays, F.col("amount_now") - F.col("closed"))).alias("corrected_revenue"),
        total("now").alias("current_revenue"),
    ).select("month", "closed_revenue", added.cast(TOTAL_MONEY).alias("added_revenue"), "removed_revenue",
             "corrected_revenue", "current_revenue").orderBy("month")


def suspect_amounts(purchases: DataFrame, factor: int = 100) -> DataFrame:
    """Clean purchases of more than ``factor`` times the median amount of their category.

    The median is the amount at rank ``ceil(n / 2)``, found exactly without sorting a category. There are
    at most as many medians as canonical categories, so they are broadcast. ``purchases`` is read
    several times and should be a stored table.
    """
    cents = purchases.select("product_category", (F.col("amount") * 100).cast("bigint").alias("cents"))
    medians = value_at_rank(cents, "product_category", "cents", F.ceil(F.col("n") / 2)).select(
        "product_category", (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY).alias("category_median"))
    return purchases.join(F.broadcast(medians), "product_category").where(
        F.col("amount") > F.col("category_median") * F.lit(factor)).select(
        "transaction_id", "customer_id", "transaction_date", "product_category", "amount", "category_median",
        (F.col("amount").cast("double") / F.col("category_median").cast("double")).alias("ratio"))
