"""Purchase totals per customer, day and category, and how newly received purchases change them.

Totals are small compared with purchases that repeat, and what a customer adds to them is bounded by the
calendar. Changes to them are signed: a purchase that is corrected, withdrawn or moved to another day
subtracts what it had added. So the changes of any number of runs can be stored as they are and summed
when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import weekend_flag
from shoplens.functions.normalize import PRODUCT_CATEGORIES
from shoplens.operators import cleaning
from shoplens.operators.profile import category_counter, money_total
from shoplens.sources.sinks import stored_table

TOTAL_KEYS = ("customer_id", "transaction_date", "product_category")
TOTALS_SCHEMA = ("customer_id string, transaction_date date, product_category string, n bigint, "
                 f"spent {cleaning.TOTAL_MONEY}")


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Number and amount of clean purchases per customer, day and category."""
    return purchases.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("n"), money_total("amount").alias("spent"))


def changed_totals(earlier: DataFrame, arrived: DataFrame, as_of: str = cleaning.DEFAULT_AS_OF) -> DataFrame:
    """How the totals change when raw purchase rows arrive after ``earlier`` ones.

    Of the earlier rows, only those of transactions that arrive again are shuffled; they are found by a
    hash of their ids. Per transaction, the latest version of all rows counts and the latest of the earlier
    ones no longer does; if they are the same, nothing changes. So the result does not depend on how rows
    are split into arrivals, nor on other transactions with the same hash.
    """
    values = [c for c in cleaning.CLEAN_PURCHASE_COLUMNS if c not in ("transaction_id", "ingested_at")]
    hashed = F.xxhash64("transaction_id").alias("_hash")
    again = stored_table(
        earlier.select(hashed).join(arrived.select(hashed), "_hash", "left_semi").distinct(), "arrived_again")
    version = F.struct("ingested_at", *values)
    rows = (earlier.join(again, F.xxhash64("transaction_id") == again["_hash"], "left_semi")
            .select("transaction_id", version.alias("v"), F.lit(True).alias("known"))
            .unionByName(arrived.select("transaction_id", version.alias("v"), F.lit(False).alias("known"))))
    # Rows are sorted by the hash first, as in cleaning.latest_by.
    latest = rows.repartition("transaction_id").groupBy(hashed, "transaction_id").agg(
        F.max("v").alias("now"), F.max(F.when(F.col("known"), F.col("v"))).alias("before"))
    signed = latest.where(~F.col("now").eqNullSafe(F.col("before"))).select("transaction_id", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))).alias("s"))
    judged = cleaning.normalize_purchase_fields(
        signed.where(F.col("s.v").isNotNull()).select("transaction_id", "s.sign", "s.v.*")
    ).where(cleaning.rejection_reason(as_of).isNull())
    return judged.groupBy(*TOTAL_KEYS).agg(
        F.sum("sign").alias("n"), money_total(F.col("sign") * F.col("amount")).alias("spent")
    ).where((F.col("n") != 0) | (F.col("spent") != 0))


def summed(changes: DataFrame, *keys: str) -> DataFrame:
    """Totals per ``keys`` from any number of changes; keys without purchases are left out."""
    return changes.groupBy(*keys).agg(F.sum("n").alias("n"), money_total("spent").alias("spent")).where("n > 0")


def metrics_of_totals(totals: DataFrame, with_categories: bool = False) -> DataFrame:
    """Lifetime metrics per customer, as :func:`shoplens.operators.profile.purchase_metrics` has them."""
    counters = [F.sum(F.when(F.col("product_category") == c, F.col("n")).otherwise(0)).alias(category_counter(c))
                for c in (PRODUCT_CATEGORIES if with_categories else ())]
    return totals.groupBy("customer_id").agg(
        F.sum("n").alias("total_transactions"),
        money_total("spent").alias("total_spent"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.sum(F.col("n") * weekend_flag(F.col("transaction_date"))).alias("weekend_purchases"),
        *counters,
    ).withColumn("avg_transaction_value", F.col("total_spent").cast("double") / F.col("total_transactions"))
