"""The clean inputs every job starts from, built from a folder of raw exports.

``clean_customers`` and ``clean_purchases`` are the tables that :mod:`shoplens.operators.cleaning`
defines; ``profile`` is the scored customer profile. Each call builds a lazy plan, so a job pays
only for what its final query reads; within one query Spark reuses identical exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning
from shoplens.operators.profile import customer_profile
from shoplens.sources import read_customer_updates, read_customers, read_purchases

DEFAULT_AS_OF = cleaning.DEFAULT_AS_OF


def raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer snapshot of ``source_dir``."""
    return read_customers(spark, source_dir)


def raw_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw purchase feed of ``source_dir``."""
    return read_purchases(spark, source_dir)


def raw_customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw change feed of ``source_dir``."""
    return read_customer_updates(spark, source_dir)


def clean_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The clean customer table of ``source_dir``."""
    return cleaning.load_customers(read_customers(spark, source_dir), as_of)


def clean_purchases(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The clean purchase table of ``source_dir``."""
    return cleaning.load_purchases(read_purchases(spark, source_dir), as_of)


def profile(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The scored customer profile of ``source_dir``."""
    return customer_profile(
        clean_customers(spark, source_dir, as_of), clean_purchases(spark, source_dir, as_of), as_of
    )
