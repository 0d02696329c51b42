"""What customers will do in the next days, learned from what they did in the days before.

A model is trained on an earlier date of the same question, whose answer is known by now: customers as
they were then, and what they did in the days that followed. It is then applied to customers as they
are at the later date. Features only look at a fixed number of days back, so that they mean the same at
both dates, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import TOTAL_MONEY
from shoplens.sources.sinks import reliable_checkpoint

#: Days that a forecast looks ahead, and days back that purchases are counted in.
HORIZON_DAYS = 90
WINDOWS = (14, 30, 60, 90, 180)


def daily_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases and spending per customer and day, stored, as forecasts read them several times."""
    return reliable_checkpoint(purchases.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(TOTAL_MONEY).alias("spent")))


def behaviour_at(daily: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Customers who had bought by ``day``: features of the days up to it, and what followed.

    ``days_after`` and ``spent_after`` count purchase days and money in the ``horizon`` days after it.
    """
    since = F.datediff(F.lit(day), F.col("transaction_date"))
    before = since >= 0
    after = (since < 0) & (since >= -horizon)
    longest = max(WINDOWS)
    recent = since.between(0, longest - 1)
    sums = daily.groupBy("customer_id").agg(
        F.min(F.when(before, since)).alias("last"),
        F.max(F.when(recent, since)).alias("first"),
        *(F.count_if(since.between(0, w - 1)).alias(f"days_{w}") for w in WINDOWS),
        F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum(F.when(recent, F.col("spent"))), F.lit(0)).cast("double").alias("spent"),
        F.coalesce(F.sum(F.when(before, F.col("spent"))), F.lit(0)).cast(TOTAL_MONEY).alias("spent_before"),
        F.count_if(after).alias("days_after"),
        F.coalesce(F.sum(F.when(after, F.col("spent"))), F.lit(0)).cast(TOTAL_MONEY).alias("spent_after"),
    ).where(F.col("last").isNotNull())
    last = F.least(F.col("last"), F.lit(longest))
    first = F.coalesce(F.col("first"), F.lit(longest))
    # Days between purchases that are usual for the customer, and how unusual the current silence is.
    gap = (first + 1) / (F.col(f"days_{longest}") + 1)
    features = [F.log1p(last), F.log(gap), F.log((last + 1) / gap), F.log1p(first), F.log1p("purchases"),
                F.log1p("spent"), *(F.log1p(f"days_{w}") for w in WINDOWS), *(F.col(f"days_{w}") for w in WINDOWS)]
    return sums.select("customer_id", "spent_before", "days_after", "spent_after",
                       *(f.cast("double").alias(f"f{i}") for i, f in enumerate(features)))


def _two_dates(customers: DataFrame, purchases: DataFrame, day: dt.date,
               horizon: int) -> tuple[DataFrame, DataFrame]:
    """Known customers at ``day``, and, stored, at the date ``horizon`` days earlier with what they did
    up to ``day``."""
    known = daily_purchases(purchases).join(customers.select("customer_id"), "customer_id", "left_semi")
    past = behaviour_at(known.where(F.col("transaction_date") <= F.lit(day)),
                        day - dt.timedelta(days=horizon), horizon)
    return behaviour_at(known, day, horizon), reliable_checkpoint(past)


def _features(df: DataFrame) -> list:
    """Stages that turn the features of a behaviour into one standardized vector."""
    columns = [c for c in df.columns if c.startswith("f")]
    return [VectorAssembler(inputCols=columns, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True)]


def _is_over(day: dt.date, horizon: int, as_of: str) -> bool:
    return dt.date.fromisoformat(as_of) >= day + dt.timedelta(days=horizon)


def churn_prediction(customers: DataFrame, purchases: DataFrame, score_date: str, as_of: str,
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per customer who had bought by ``score_date``: how likely they buy nothing for ``horizon`` days,
    and whether they did.

    A logistic regression is fitted, across the cluster, on all customers who had bought ``horizon`` days
    earlier. ``churn_probability`` is null when there were none, and ``churned`` while the days are not
    over at ``as_of``. Purchases after ``score_date`` only decide ``churned``.
    """
    day = dt.date.fromisoformat(score_date)
    now, past = _two_dates(customers, purchases, day, horizon)
    churned = (F.col("days_after") == 0) if _is_over(day, horizon, as_of) else F.lit(None).cast("boolean")
    if not past.limit(1).count():
        return now.select("customer_id", F.lit(None).cast("double").alias("churn_probability"),
                          churned.alias("churned"))
    learned = Pipeline(stages=[*_features(past), LogisticRegression(regParam=1e-4)]).fit(
        past.withColumn("label", (F.col("days_after") == 0).cast("double")))
    return learned.transform(now).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"), churned.alias("churned"))


def customer_value_forecast(customers: DataFrame, purchases: DataFrame, score_date: str, as_of: str,
                            horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per customer who had bought by ``score_date``: what they spent by then, what they are expected to
    spend in the next ``horizon`` days, and what they did spend.

    A Poisson regression on the period before predicts on how many days a customer will buy; a day is
    worth what it was worth on average in that period. So a few amounts that were recorded far too large
    raise the level of all customers a little, but don't decide who is expected to spend most.
    ``expected_spend`` is null when nobody had bought by the earlier date, and ``actual_spend`` while the
    days are not over at ``as_of``. Purchases after ``score_date`` only decide ``actual_spend``.
    """
    day = dt.date.fromisoformat(score_date)
    now, past = _two_dates(customers, purchases, day, horizon)
    actual = F.col("spent_after") if _is_over(day, horizon, as_of) else F.lit(None).cast(TOTAL_MONEY)
    days, spent, rows = past.agg(F.sum("days_after"), F.sum("spent_after").cast("double"), F.count("*")).first()
    if not rows:
        expected, scored = F.lit(None).cast("double"), now
    elif not days:
        expected, scored = F.lit(0.0), now
    else:
        regression = GeneralizedLinearRegression(family="poisson", link="log", regParam=1e-3,
                                                 labelCol="days_after", predictionCol="expected_days")
        scored = Pipeline(stages=[*_features(past), regression]).fit(past).transform(now)
        expected = F.least(F.col("expected_days"), F.lit(float(horizon))) * F.lit(spent / days)
    return scored.select("customer_id", F.col("spent_before").alias("past_spend"),
                         expected.alias("expected_spend"), actual.alias("actual_spend"))
