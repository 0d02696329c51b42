"""Recency / frequency / monetary scoring rules, segment labels and churn tiers.

Scores are fixed cuts, not quantiles, so a customer's score depends only on their own metrics and
every expression here is a row-local ``CASE WHEN``. The cuts and the ordered segment rules are
frozen dataclasses so that a caller can pass other values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RfmCuts:
    """Score thresholds. Recency cuts are upper bounds in days (score 5 at or below the first);
    frequency and monetary cuts are lower bounds (score 2 at or above the first, 5 at the last)."""

    recency_days: tuple[int, int, int, int] = (30, 60, 90, 180)
    transactions: tuple[int, int, int, int] = (5, 15, 30, 50)
    spent: tuple[str, str, str, str] = ("500", "1000", "2000", "5000")


@dataclass(frozen=True)
class ChurnCuts:
    """Recency above ``high_days`` is High risk, above ``medium_days`` Medium, else Low."""

    medium_days: int = 60
    high_days: int = 90


# Segment labels by the first matching rule over (R, F, M) scores, in this order:
# Champions 555; Loyal Customers R=5 and M=5; Potential Loyalists R=5;
# Big Spenders F=5 or M=5; At Risk R=3; Lost R=1; otherwise Regular.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "Big Spenders",
    "At Risk",
    "Lost",
    "Regular",
)

CHURN_TIERS = ("High", "Medium", "Low")

DEFAULT_RFM = RfmCuts()
DEFAULT_CHURN = ChurnCuts()

# Placeholder recency of a customer who never bought.
NO_PURCHASE_RECENCY = 999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recency_score(days: Column | str, cuts: RfmCuts = DEFAULT_RFM) -> Column:
    """5 at or below the first cut, down to 1 above the last."""
    d = _col(days)
    c1, c2, c3, c4 = cuts.recency_days
    return (
        F.when(d <= c1, 5).when(d <= c2, 4).when(d <= c3, 3).when(d <= c4, 2).otherwise(1)
    )


def frequency_score(transactions: Column | str, cuts: RfmCuts = DEFAULT_RFM) -> Column:
    """2 at or above the first cut, up to 5 at or above the last."""
    t = _col(transactions)
    c1, c2, c3, c4 = cuts.transactions
    return F.when(t >= c4, 5).when(t >= c3, 4).when(t >= c2, 3).when(t >= c1, 2).otherwise(1)


def monetary_score(spent: Column | str, cuts: RfmCuts = DEFAULT_RFM) -> Column:
    """Exact comparison: money is a decimal and the cuts are decimal literals."""
    s = _col(spent)
    c1, c2, c3, c4 = (F.lit(v).cast("decimal(18,2)") for v in cuts.spent)
    return F.when(s >= c4, 5).when(s >= c3, 4).when(s >= c2, 3).when(s >= c1, 2).otherwise(1)


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The three scores as a three-character code, e.g. '512'."""
    return F.concat_ws("", _col(r).cast("string"), _col(f).cast("string"), _col(m).cast("string"))


def segment_label(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The first matching segment rule (see :data:`SEGMENTS`)."""
    r, f, m = _col(r), _col(f), _col(m)
    return (
        F.when((r == 5) & (f == 5) & (m == 5), "Champions")
        .when((r == 5) & (m == 5), "Loyal Customers")
        .when(r == 5, "Potential Loyalists")
        .when((f == 5) | (m == 5), "Big Spenders")
        .when(r == 3, "At Risk")
        .when(r == 1, "Lost")
        .otherwise("Regular")
    )


def churn_risk(days: Column | str, cuts: ChurnCuts = DEFAULT_CHURN) -> Column:
    """High above ``high_days``, Medium above ``medium_days``, else Low."""
    d = _col(days)
    return F.when(d > cuts.high_days, "High").when(d > cuts.medium_days, "Medium").otherwise("Low")
