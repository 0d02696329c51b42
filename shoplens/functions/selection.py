"""Exact order statistics of a large column without a global sort or a single-task window.

:func:`kth_largest_many` finds the k-th largest values of a non-negative integer column by radix
selection: each round groups the candidates by the next 16 bits of the value (one partial-then-
final aggregate, at most 65,536 groups per requested rank), finds the group that holds each rank
from the counts, and narrows each rank's candidates to that group. Four rounds cover 64 bits,
for all requested ranks at once. Every round is a distributed aggregate whose result is bounded
by 2^16 rows per rank whatever the data size, so nothing unbounded reaches one task or the
driver, and the answers are exact.

:func:`value_at_rank` does the same for every group of a table side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.sinks import reliable_checkpoint

DIGIT_BITS = 16
DIGIT_MASK = (1 << DIGIT_BITS) - 1


def kth_largest_many(df: DataFrame, col: str, ks: Sequence[int]) -> list[int | None]:
    """The k-th largest value (1-based, counting repeats) of a non-negative bigint column, for
    each k of ``ks``; None where k is below 1 or above the number of values."""
    values = df.select(F.col(col).cast("bigint").alias("v")).filter(F.col("v").isNotNull())
    prefixes = [0] * len(ks)
    remaining = list(ks)
    alive = [k >= 1 for k in ks]
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        live = [i for i in range(len(ks)) if alive[i]]
        if not live:
            break
        above = shift + DIGIT_BITS
        tags = []
        for i in live:
            match = F.lit(True) if above >= 64 else (
                F.shiftrightunsigned("v", above) == F.lit(prefixes[i] >> above)
            )
            tags.append(F.when(match, F.lit(i)))
        digit = F.shiftrightunsigned("v", shift).bitwiseAND(F.lit(DIGIT_MASK)).alias("d")
        counts = (
            values.select(F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("i"), digit)
            .groupBy("i", "d")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        per_rank: dict[int, list[tuple[int, int]]] = {}
        for row in counts:
            per_rank.setdefault(int(row["i"]), []).append((int(row["d"]), int(row["n"])))
        for i in live:
            for d, n in sorted(per_rank.get(i, []), reverse=True):
                if remaining[i] <= n:
                    prefixes[i] |= d << shift
                    break
                remaining[i] -= n
            else:
                alive[i] = False
                prefixes[i] = None
    return [prefixes[i] if ks[i] >= 1 and prefixes[i] is not None and alive[i] else None
            for i in range(len(ks))]


def kth_largest(df: DataFrame, col: str, k: int) -> int | None:
    return kth_largest_many(df, col, [k])[0]


def value_at_rank(df: DataFrame, group: str, value: str, rank: Column) -> DataFrame:
    """Per ``group``, the value at a rank of its values in ascending order: ``group``, ``value``.

    ``value`` is a non-negative bigint column. ``rank`` is an expression of ``n``, the group's number
    of values, from 1 to ``n``. Rows are first reduced to counts of equal values. Each round then sums the
    counts by the next 16 bits within the group's candidates, so that a window orders at most 65,536
    rows per group, however many rows the group has.
    """
    counts = reliable_checkpoint(df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
                                 .groupBy(group, F.col(value).cast("bigint").alias("_v"))
                                 .agg(F.count(F.lit(1)).alias("_n")))
    found = counts.groupBy(group).agg(F.sum("_n").alias("n")).select(
        group, F.lit(0).cast("bigint").alias("_prefix"), rank.cast("bigint").alias("_left"))
    up_to = F.sum("_n").over(Window.partitionBy(group).orderBy("_digit"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftrightunsigned("_v", shift).bitwiseAND(F.lit(DIGIT_MASK))
        above = F.shiftrightunsigned(F.shiftrightunsigned("_v", shift), DIGIT_BITS)
        found = (
            counts.join(found, group).where(above == F.col("_prefix"))
            .groupBy(group, "_prefix", "_left", digit.alias("_digit")).agg(F.sum("_n").alias("_n"))
            .withColumn("_before", up_to - F.col("_n"))
            .where((F.col("_before") < F.col("_left")) & (F.col("_left") <= F.col("_before") + F.col("_n")))
            .select(group, (F.shiftleft("_prefix", DIGIT_BITS) + F.col("_digit")).alias("_prefix"),
                    (F.col("_left") - F.col("_before")).alias("_left"))
        )
    return found.select(group, F.col("_prefix").alias(value))
