"""Segments at several dates: transitions between two dates and month-end segment sizes.

Metrics at a date ``d`` use only purchases dated on or before ``d``. Instead of rebuilding the
profile once per date, purchases are reduced once per (customer, month) and the per-date metrics
are running totals of those monthly rows, so the purchase table is scanned once whatever the
number of dates. Customers without a purchase by ``d`` are all scored alike (recency 999, no
spend: segment Lost).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rfm import (
    NO_PURCHASE_RECENCY,
    SEGMENTS,
    frequency_score,
    monetary_score,
    recency_score,
    segment_label,
)
from shoplens.operators.cleaning import TOTAL_MONEY


def _segment_at(count: str, spent: str, last: str, as_of_col) -> F.Column:
    days = F.when(F.col(count) > 0, F.datediff(as_of_col, F.col(last))).otherwise(NO_PURCHASE_RECENCY)
    return segment_label(recency_score(days), frequency_score(F.col(count)), monetary_score(F.col(spent)))


def segment_transitions(customers: DataFrame, purchases: DataFrame, from_date: str,
                        to_date: str) -> DataFrame:
    """Customers per (segment at ``from_date``, segment at ``to_date``).

    One aggregation per customer computes both dates' metrics with conditional aggregates.
    """
    early = F.col("transaction_date") <= F.lit(from_date).cast("date")
    per = purchases.groupBy("customer_id").agg(
        F.count_if(early).alias("n_from"),
        F.coalesce(F.sum(F.when(early, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("spent_from"),
        F.max(F.when(early, F.col("transaction_date"))).alias("last_from"),
        F.count(F.lit(1)).alias("n_to"),
        F.sum("amount").cast("decimal(18,2)").alias("spent_to"),
        F.max("transaction_date").alias("last_to"),
    )
    joined = customers.select("customer_id").join(per, "customer_id", "left").fillna(
        {"n_from": 0, "n_to": 0}
    ).withColumns(
        {
            "spent_from": F.coalesce("spent_from", F.lit(0).cast("decimal(18,2)")),
            "spent_to": F.coalesce("spent_to", F.lit(0).cast("decimal(18,2)")),
        }
    )
    return joined.groupBy(
        _segment_at("n_from", "spent_from", "last_from", F.lit(from_date).cast("date")).alias("from_segment"),
        _segment_at("n_to", "spent_to", "last_to", F.lit(to_date).cast("date")).alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customer_count"))


def month_ends(year: int) -> list[dt.date]:
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


def _segments_at(customers: DataFrame, purchases: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Customers and their total spend per month end and segment, without empty segments."""
    # One row per customer and month end, however many purchases it made. Earlier purchases count from the
    # first month end on, where each customer also has a row of its own: it tells known customers from others
    # without a join, and those who have not bought yet are counted from it.
    first = F.lit(ends[0])
    bought = purchases.filter(F.col("transaction_date") <= F.lit(ends[-1])).select(
        "customer_id", F.greatest(F.last_day("transaction_date"), first).alias("month"), "amount", "transaction_date",
        F.lit(False).alias("known"))
    listed = customers.select("customer_id", first.alias("month"), F.lit(None).alias("amount"),
                              F.lit(None).alias("transaction_date"), F.lit(True).alias("known"))
    monthly = bought.unionByName(listed).groupBy("customer_id", "month").agg(
        F.count("transaction_date").alias("n"),
        F.sum("amount").alias("spent"),
        F.max("transaction_date").alias("last"),
        F.max("known").alias("known"),
    )
    # A running total holds from its month end until the customer's next one, so each customer has one row
    # per month end without another aggregation.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select(
        F.sum("n").over(so_far).alias("n"), F.sum("spent").over(so_far).cast("decimal(18,2)").alias("spent"),
        "last", "month", F.lead("month").over(by_month).alias("next_month"), F.max("known").over(so_far).alias("known"))
    end_list = F.array(*[F.lit(e) for e in ends])
    cumulative = running.where("known").select(
        "n", F.coalesce("spent", F.lit(0).cast("decimal(18,2)")).alias("spent"), "last",
        F.explode(F.filter(end_list, lambda e: (
            e >= F.col("month")) & F.coalesce(e < F.col("next_month"), F.lit(True)))).alias("month_end"))
    return cumulative.groupBy(
        "month_end", _segment_at("n", "spent", "last", F.col("month_end")).alias("customer_segment")
    ).agg(F.count(F.lit(1)).alias("customer_count"), F.sum("spent").alias("spent"))


def segment_trend(customers: DataFrame, purchases: DataFrame, year: int) -> DataFrame:
    """Segment sizes and mean spend at each month end of ``year``."""
    return _segments_at(customers, purchases, month_ends(year)).select(
        "month_end",
        "customer_segment",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        (F.col("spent").cast("double") / F.col("customer_count")).alias("avg_lifetime_value"),
    )


def customer_value_trend(customers: DataFrame, purchases: DataFrame, year: int) -> DataFrame:
    """Total spend of each segment's customers at each month end of ``year``, and its change since the
    month end before. Every segment has a row, also when it is empty."""
    ends = [dt.date(year - 1, 12, 31), *month_ends(year)]
    totals = _segments_at(customers, purchases, ends).groupBy("month_end").pivot(
        "customer_segment", list(SEGMENTS)).agg(F.sum("spent"))
    # At most 13 month ends, one row each.
    every = customers.sparkSession.createDataFrame([(e,) for e in ends], "month_end date")
    values = every.join(totals, "month_end", "left").select("month_end", F.explode(F.array(*(
        F.struct(F.lit(s).alias("customer_segment"), F.coalesce(F.col(s), F.lit(0)).alias("value"))
        for s in SEGMENTS))).alias("s")).select("month_end", "s.*")
    before = F.lag("value").over(Window.partitionBy("customer_segment").orderBy("month_end"))
    return values.withColumn("change", F.col("value") - before).where(F.col("month_end") > F.lit(ends[0])).select(
        "month_end", "customer_segment", F.col("value").cast(TOTAL_MONEY).alias("lifetime_value"),
        F.col("change").cast(TOTAL_MONEY).alias("value_change"))
