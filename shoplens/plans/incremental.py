"""Incremental refresh of the stored customer profile from newly arrived purchase batches.

Each run that applies new batches adds one part to the state folder (see :mod:`shoplens.sources.parts`),
numbered by the highest batch it applied. The part holds the signed changes to purchase totals and the
profile as it then is; both count together, so the number of the last part is the mark up to which batches
are applied, and a run that stops before leaves no trace.

A run reads the batches above the mark. Of the batches below, it shuffles only rows of transactions that
arrive again. The customers whose totals change get a new profile row from the totals of all parts; all
other rows are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, totals
from shoplens.operators.profile import profile_of_metrics
from shoplens.sources.parts import read_parts, store_part, stored_parts
from shoplens.sources.sinks import path_join

#: The number of the first part, with every customer as a non-buyer.
NOTHING_APPLIED = -1


def applied_mark(spark: SparkSession, state_dir: str) -> int:
    """The highest purchase batch fully applied, or -1 before the first run."""
    return max(stored_parts(spark, state_dir), default=NOTHING_APPLIED)


def read_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored profile after the last completed run."""
    parts = stored_parts(spark, state_dir)
    return spark.read.parquet(path_join(parts[max(parts)], "profile"))


def refresh_profile(spark: SparkSession, customers: DataFrame, raw_purchases: DataFrame,
                    state_dir: str, as_of: str = cleaning.DEFAULT_AS_OF,
                    up_to_batch: int | None = None) -> int:
    """Apply the purchase batches above the stored mark (up to ``up_to_batch``); return the mark.

    ``customers`` is the clean customer table. A run with no new batch changes nothing.
    """
    if not stored_parts(spark, state_dir):
        nobody = spark.createDataFrame([], totals.TOTALS_SCHEMA)
        store_part({"totals": nobody, "profile": profile_of_metrics(
            customers, totals.metrics_of_totals(nobody), as_of)}, state_dir, NOTHING_APPLIED)
    mark = applied_mark(spark, state_dir)
    arrived = raw_purchases.filter(F.col("batch_id") > mark)
    if up_to_batch is not None:
        arrived = arrived.filter(F.col("batch_id") <= up_to_batch)
    top = arrived.agg(F.max("batch_id")).first()[0]
    if top is None:
        return mark

    def updated_profile(changes: DataFrame) -> DataFrame:
        touched = changes.select("customer_id").distinct()
        known = read_parts(spark, state_dir, "totals", totals.TOTALS_SCHEMA)
        now = totals.summed(known.join(touched, "customer_id", "left_semi").unionByName(changes), *totals.TOTAL_KEYS)
        refreshed = profile_of_metrics(customers.join(touched, "customer_id", "left_semi"),
                                       totals.metrics_of_totals(now), as_of)
        others = read_profile(spark, state_dir).join(touched, "customer_id", "left_anti")
        return others.unionByName(refreshed)

    changes = totals.changed_totals(raw_purchases.filter(F.col("batch_id") <= mark), arrived, as_of)
    store_part({"totals": changes, "profile": updated_profile}, state_dir, int(top))
    return int(top)
