"""Joins of a large fact table to a keyed table when a few keys hold a large share of the facts.

A purchase feed can have one account with a third of all rows. In a shuffle join every row of
that key lands in one task. :func:`skew_split_join` finds the hot keys exactly (a partial-then-
final count per key) and splits the join in two:

* facts of hot keys join a broadcast copy of the keyed table's rows for those keys. A key is hot
  when it holds more than ``hot_share`` of all fact rows, so there are at most ``1 / hot_share``
  hot keys: the broadcast side has a proven size bound whatever the data size;
* all other facts take an ordinary shuffle join, where no key is large any more.

Both halves are unioned; no row is dropped, sampled or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001


def key_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key of ``facts`` (column ``_rows``), aggregated partially on the map side."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(facts: DataFrame, keys: Sequence[str], hot_share: float = DEFAULT_HOT_SHARE,
             counts: DataFrame | None = None) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``facts``: at most ``1 / hot_share``.

    ``counts`` may pass rows per key already computed (keys and ``_rows``)."""
    counts = key_counts(facts, keys) if counts is None else counts
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.filter(F.col("_rows") > total * F.lit(hot_share)).select(*keys)


def skew_split_join(facts: DataFrame, keyed: DataFrame, keys: Sequence[str], how: str = "inner",
                    hot_share: float = DEFAULT_HOT_SHARE, counts: DataFrame | None = None) -> DataFrame:
    """``facts.join(keyed, keys, how)`` for ``keyed`` with at most one row per key, with hot keys
    of ``facts`` joined by broadcast. ``how`` is ``inner`` or ``left``; ``counts`` may pass the
    rows per key of ``facts`` when the caller has them."""
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    keys = list(keys)
    hot = F.broadcast(hot_keys(facts, keys, hot_share, counts))
    hot_keyed = F.broadcast(keyed.join(hot, keys, "left_semi"))
    hot_part = facts.join(hot, keys, "left_semi").join(hot_keyed, keys, how)
    cold_part = facts.join(hot, keys, "left_anti").join(keyed, keys, how)
    return hot_part.unionByName(cold_part)
