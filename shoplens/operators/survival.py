"""How long customers wait before they buy again, with waits that are not over yet counted right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rfm import frequency_score, monetary_score, recency_score, segment_label


def repurchase_survival(customers: DataFrame, purchases: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate, per segment, of the share of customers still waiting after each day.

    Every purchase day of a known customer starts a wait, which ends at the next one or is still open
    at ``as_of``. Its segment is the customer's on the starting day. An open wait counts among those at
    risk for as long as it has lasted, so recent customers don't look lost. One row per segment and
    number of days on which a wait ended.

    Purchases are first summed per customer and day, which bounds what a window orders for one
    customer by the calendar; waits are then counted per segment and length before they are added up.
    """
    days = (purchases.groupBy("customer_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent"))
            .join(customers.select("customer_id"), "customer_id", "left_semi"))
    by_day = Window.partitionBy("customer_id").orderBy("transaction_date")
    end = F.lead("transaction_date").over(by_day)
    waits = days.select(
        segment_label(recency_score(F.lit(0)), frequency_score(F.sum("n").over(by_day)),
                      monetary_score(F.sum("spent").over(by_day))).alias("customer_segment"),
        end.isNotNull().alias("ended"),
        F.datediff(F.coalesce(end, F.lit(as_of).cast("date")), "transaction_date").alias("wait_days"))
    lengths = waits.groupBy("customer_segment", "wait_days").agg(
        F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("repurchases"))
    segment = Window.partitionBy("customer_segment")
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(segment.orderBy(F.desc("wait_days"))))
    left = 1 - F.col("repurchases") / F.col("at_risk")
    return at_risk.where("repurchases > 0").select(
        "customer_segment", "wait_days", "at_risk", "repurchases",
        F.product(left).over(segment.orderBy("wait_days")).alias("still_waiting"))
