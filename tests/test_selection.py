"""Radix selection equals sorting."""

from __future__ import annotations

import random

from shoplens.functions.selection import kth_largest, kth_largest_many


def test_kth_largest_matches_sorting(spark):
    rng = random.Random(11)
    # Repeated values, a large spread and values above 2^32.
    values = [rng.choice([0, 1, 7, 500, 500, 500]) for _ in range(300)]
    values += [rng.randrange(0, 10**12) for _ in range(700)] + [2**40, 2**40, 2**33 + 5]
    df = spark.createDataFrame([(v,) for v in values], "cents bigint")
    ordered = sorted(values, reverse=True)
    ks = [1, 2, 3, 10, 299, 500, 700, 998, len(values)]
    assert kth_largest_many(df, "cents", ks) == [ordered[k - 1] for k in ks]
    assert kth_largest(df, "cents", len(values) + 1) is None
    assert kth_largest(df, "cents", 0) is None
