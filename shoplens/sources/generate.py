"""Synthetic customers and purchases generated across the cluster, for load tests and demos.

Rows come from ``spark.range`` split into as many partitions as asked, and every random field is
a hash of (seed, field name, row id) reduced to its range. A row therefore depends only on its
id and the seed, never on the partitioning or on which executor builds it, and no data passes
through the driver. Keys are formatted without truncation (``CUST_%09d`` grows past nine digits
instead of wrapping), so purchases always point at an existing customer.

The output has the shape of the raw exports (``customers`` with ``updated_at``; ``purchases``
with ``ingested_at`` and ``batch_id``), so it can be fed to every job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.normalize import (
    LOCATIONS,
    MEMBERSHIP_LEVELS,
    PAYMENT_METHODS,
    PRODUCT_CATEGORIES,
)
from shoplens.sources.raw import CUSTOMERS_SCHEMA, PURCHASES_SCHEMA

GENDERS = ("M", "F")


def draw(seed: int, field: str, modulus: int, id_col: str = "id") -> Column:
    """A uniform integer in ``[0, modulus)`` determined by (seed, field, row id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col(id_col)), F.lit(modulus))


def pick(seed: int, field: str, values: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, field, len(values)) + 1).cast("int"))


def customer_key(c: Column) -> Column:
    return F.format_string("CUST_%09d", c)


def generate_customers(spark: SparkSession, n: int, as_of: str = "2025-12-31", seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """``n`` customers: ages 18-75, uniform labels, registered 1 to 1825 days before ``as_of``."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    registered = F.date_sub(F.lit(as_of).cast("date"), (1 + draw(seed, "registration", 1825)).cast("int"))
    return ids.select(
        customer_key(F.col("id")).alias("customer_id"),
        (18 + draw(seed, "age", 58)).cast("int").alias("age"),
        pick(seed, "gender", GENDERS).alias("gender"),
        pick(seed, "location", LOCATIONS).alias("location"),
        pick(seed, "membership", MEMBERSHIP_LEVELS).alias("membership_level"),
        registered.alias("registration_date"),
        (registered.cast("timestamp_ntz") + F.make_dt_interval(secs=draw(seed, "updated", 86400))).alias("updated_at"),
    ).select(*[f.name for f in CUSTOMERS_SCHEMA.fields])


def generate_purchases(spark: SparkSession, n: int, n_customers: int, as_of: str = "2025-12-31",
                       seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` purchases in the 365 days up to ``as_of`` by uniformly drawn customers."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    day = draw(seed, "day", 365).cast("int")
    date = F.date_sub(F.lit(as_of).cast("date"), day)
    hour = draw(seed, "hour", 24).cast("int")
    arrival = (
        date.cast("timestamp_ntz")
        + F.make_dt_interval(hours=hour, mins=draw(seed, "minute", 60).cast("int"))
        + F.make_dt_interval(mins=draw(seed, "lag", 120).cast("int"))
    )
    return ids.select(
        F.format_string("TXN_%012d", F.col("id")).alias("transaction_id"),
        customer_key(draw(seed, "customer", n_customers)).alias("customer_id"),
        date.alias("transaction_date"),
        pick(seed, "category", PRODUCT_CATEGORIES).alias("product_category"),
        ((1000 + draw(seed, "amount", 49001)) / 100.0).alias("amount"),
        (1 + draw(seed, "quantity", 10)).cast("int").alias("quantity"),
        pick(seed, "payment", PAYMENT_METHODS).alias("payment_method"),
        F.when(F.dayofweek(date).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        hour.alias("hour_of_day"),
        arrival.alias("ingested_at"),
        F.datediff(arrival.cast("date"), F.date_sub(F.lit(as_of).cast("date"), 365)).cast("bigint").alias("batch_id"),
    ).select(*[f.name for f in PURCHASES_SCHEMA.fields])
