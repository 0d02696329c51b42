"""Raw exports read with declared schemas.

The three inputs arrive as Parquet folders or files, one per table, named ``customers``,
``purchases`` and ``customer_updates`` under a source directory. Declaring the schema avoids a
schema-inference pass over the files and fails fast when an export changes shape. Readers are
lazy: column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources.sinks import exists, path_join

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("membership_level", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

CUSTOMER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("membership_level", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name`` in ``source_dir``: ``name.parquet`` if present, else ``name``.

    Existence is checked through Hadoop's file system, so object stores work as well.
    """
    single = path_join(source_dir, f"{name}.parquet")
    return single if exists(spark, single) else path_join(source_dir, name)


def read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer snapshot."""
    return spark.read.schema(CUSTOMERS_SCHEMA).parquet(table_path(spark, source_dir, "customers"))


def read_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw purchase feed."""
    return spark.read.schema(PURCHASES_SCHEMA).parquet(table_path(spark, source_dir, "purchases"))


def read_customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer change feed."""
    return spark.read.schema(CUSTOMER_UPDATES_SCHEMA).parquet(
        table_path(spark, source_dir, "customer_updates")
    )
