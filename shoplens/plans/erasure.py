"""Erasing deleted customers from stored tables without changing revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.joins import skew_split_join
from shoplens.sources.versions import current_version, publish_version


def without_customers(purchases: DataFrame, deleted: DataFrame) -> DataFrame:
    """Purchases in the same rows and columns, with no ``customer_id`` where it is in ``deleted``."""
    marked = skew_split_join(purchases, deleted.select("customer_id", F.lit(True).alias("_deleted")),
                             ["customer_id"], "left")
    return marked.select(*(F.when(F.col("_deleted").isNull(), F.col(c)).alias(c) if c == "customer_id"
                           else F.col(c) for c in purchases.columns))


def erase_customers(spark: SparkSession, deleted: DataFrame, purchases: str, profile: str) -> list[str]:
    """Replace the stored purchase table and customer profile by versions without ``deleted`` customers.

    ``deleted`` has one ``customer_id`` per row. Purchases stay, without the id; profile rows go. Each
    table is replaced as a whole, and only if it holds a deleted customer, so that running again changes
    nothing and a run that stopped between the two is completed by the next.

    Returns the folders of the versions that were replaced. They still name the customers: their owner
    must remove them once no reader needs them.
    """
    def in_purchases(stored: DataFrame) -> DataFrame:
        return without_customers(stored, deleted)

    def in_profile(stored: DataFrame) -> DataFrame:
        return stored.join(deleted, "customer_id", "left_anti")

    replaced = []
    for table, erase in ((purchases, in_purchases), (profile, in_profile)):
        path = current_version(spark, table)
        stored = spark.read.parquet(path)
        if stored.select("customer_id").join(deleted, "customer_id", "left_semi").limit(1).count():
            publish_version(erase(stored), table)
            replaced.append(path)
    return replaced
