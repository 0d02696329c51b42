"""Stored tables that are replaced as a whole while others may be reading them.

A table is a folder of numbered versions, each a complete Parquet folder. Spark marks a version complete
when all of it is written; readers take the last complete one. A run that stops halfway leaves a version
that nobody reads, and the version before stays as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.sinks import exists, list_names, path_join, write_table


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the last complete version of ``table``; None if there is none."""
    for name in sorted(list_names(spark, table), reverse=True):
        if exists(spark, path_join(table, name, "_SUCCESS")):
            return path_join(table, name)
    return None


def publish_version(df: DataFrame, table: str) -> str:
    """Write ``df``, which may read the current version, as the next version of ``table``."""
    numbers = [int(name.split("-")[0]) for name in list_names(df.sparkSession, table)]
    path = path_join(table, f"{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")
    write_table(df, path)
    return path
