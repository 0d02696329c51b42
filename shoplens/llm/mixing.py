"""Mix sources to target shares of words, exactly to the word where lengths allow.

Each source has a weight and gets that share of a word budget, up to a number of repeats of the
source. Which documents fill a source's target is a subset-sum problem over document lengths. It is
solved on counts: the number of documents of every exact length is all that is needed. Most of the
target is taken in proportion to these counts, so that the mix keeps the source's lengths; the
remaining budget is filled by dynamic programming for the bounded knapsack. The documents of each
length are then chosen by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import join_bounded, key_of, number_within, settled

#: Words that are left to the knapsack; a longest document may leave more.
KNAPSACK_WORDS = 16_384


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that the words come to ``budget``.

    If no choice hits it, the words stay just below it.
    """
    size = int((lengths * counts).sum())
    if size <= budget:
        return counts.copy()
    taken = np.floor(counts * (budget / size)).astype(np.int64)
    left = int(budget - (lengths * taken).sum())
    for i in np.argsort(taken - counts * (budget / size), kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        if taken[i] < counts[i] and lengths[i] <= left:
            taken[i] += 1
            left -= lengths[i]
    return taken + _knapsack(lengths, counts - taken, left)


def _knapsack(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: sums that can be reached are the bits of an integer.

    A length's documents come in bundles of 1, 2, 4, ..., so that every number of them can be made.
    """
    budget = int(budget)
    reachable, steps, everything = 1, [], (1 << budget + 1) - 1
    for i in np.flatnonzero((available > 0) & (lengths > 0) & (lengths <= budget)):
        left, bundle = min(int(available[i]), budget // int(lengths[i])), 1
        while left:
            bundle = min(bundle, left)
            steps.append((int(i), bundle, reachable))
            reachable |= reachable << bundle * int(lengths[i]) & everything
            left, bundle = left - bundle, bundle * 2
        if reachable >> budget & 1:
            break
    at = reachable.bit_length() - 1
    taken = np.zeros(len(lengths), np.int64)
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * int(lengths[i])
    return taken


def source_targets(sources: DataFrame, weights: list[float], share: float, repeats: float) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``.

    Sources in order of their name, null last, take the ``weights`` in turn. They share
    ``share`` times all words by weight. No target exceeds ``repeats`` times its source; what that
    leaves over goes to the others by weight until none is above.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    most = repeats * F.col("source_size")
    weighed = (sources.withColumn("__weight", weight.cast("double")).withColumn("__most", most)
               .withColumn("__budget", share * F.sum("source_size").over(everything)))
    # In order of how soon a source is full, words per weight are what the full ones leave over.
    filling = everything.orderBy(F.col("__most") / F.col("__weight"),
                                 F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_weight = ((F.col("__budget") - F.sum("__most").over(filling) + F.col("__most"))
                  / (F.sum("__weight").over(everything) - F.sum("__weight").over(filling)
                     + F.col("__weight")))
    leveled = weighed.withColumn("__level", per_weight)
    open_level = F.when(F.col("__most") > F.col("__level") * F.col("__weight"), F.col("__level"))
    level = F.max(open_level).over(everything)  # the first source's that doesn't fill up
    return (leveled.withColumn("target", F.coalesce(
        F.least("__most", level * F.col("__weight")), "__most"))
        .drop("__weight", "__most", "__budget", "__level"))


def mix_sources(documents: DataFrame, size: Column, source: Column, identity: Column,
                weights: list[float], share: float, repeats: int, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` says how often the mix takes a document, at most ``repeats`` times. Null sources
    form one source, null sizes count as 0, and documents of size 0 are never taken. ``identity``
    is what tells documents apart: those that share it and the source are taken or left together.
    The same seed gives the same mix. Columns that have these names already are replaced.
    """
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    sized = (documents.withColumns({"__source": source.cast("string"),
                                    "__order": F.xxhash64(F.lit(seed), identity),
                                    "__size": F.coalesce(size.cast("long"), F.lit(0))})
             .select(*kept, "__source", "__order", F.col("__size").alias("size"))
             .withColumn("__group", key_of(F.col("__source"), F.col("size"))))
    narrow = settled(sized.select(F.col("__source").alias("source"), "size", "__group", "__order"),
                     "mixing")
    lengths = narrow.groupBy("source", "size", "__group").agg(F.count("*").alias("n"))
    targets = settled(source_targets(
        lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, share, repeats), "mixing-targets")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        """Per length of one source: full copies of all its documents, and how many get one more."""
        group = group.sort_values("size", ignore_index=True)
        total, target = int(group["source_size"][0]), group["target"][0]
        full = min(int(target // total), repeats) if total else 0
        more = fill_budget(group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64),
                           max(0, round(target) - full * total)) if full < repeats else 0
        return pd.DataFrame({"__group": group["__group"], "full": full, "more": more,
                             "n": group["n"]})

    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    plan = settled(lengths.alias("s").join(F.broadcast(targets.alias("t")), same)
                   .select("s.source", "size", "__group", "n", "source_size", "target")
                   .groupBy("source").applyInPandas(
                       choose, "__group long, full long, more long, n long"), "mixing-plan")
    partly = plan.where("more > 0 and more < n").select("__group", "more")
    # The hash of the last document taken of a length decides for all documents of that length.
    last = (number_within(join_bounded(narrow.select("__group", "__order"), partly, "__group"),
                          "__group", "__order")
            .where("position = more - 1").select("__group", F.col("__order").alias("__last")))
    chosen = plan.join(last, "__group", "left").select("__group", "full", "more", "__last")
    extra = F.when((F.col("more") > 0) & (F.col("__last").isNull()
                                          | (F.col("__order") <= F.col("__last"))), 1).otherwise(0)
    mixed = join_bounded(sized, chosen, "__group").alias("d").join(
        F.broadcast(targets.alias("t")), F.col("d.__source").eqNullSafe(F.col("t.source")))
    return mixed.select(
        *(F.col(f"d.`{c}`") for c in kept), "d.size", "t.source_size", "t.target",
        F.when(F.col("d.size") > 0, F.col("full") + extra).otherwise(0).cast("int").alias("copies"))
