"""Toxicity scores from two class-conditional Kneser-Ney letter models.

Toxic and ordinary texts each get a model of the letters inside words. A letter's probability
after up to ``HISTORY`` letters comes from the class's own counts; what the class has not seen, or
seen rarely, is smoothed through *shared* backoff counts: the number of distinct left contexts in
which a shorter expression occurs, in either class (Kneser-Ney continuation counts). Expressions
known to neither class thus cancel out, and stems carry over to words that were never seen.

A text's evidence is the difference of both log-likelihoods divided by its number of words, for the
whole text and for its most toxic passages. A logistic curve, fitted on labelled texts that were
kept out of the counts, turns it into a probability.

Counts are gathered over all labelled texts by Spark, and every expression keeps its own. There are far
fewer expressions than words: five times the texts hold about twice as many. They are broadcast with
the model, some fifty bytes each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.ragged import encode_words, gram_hashes, letters, slices
from shoplens.llm.tables import join_bounded, settled

WORDS = re.compile(r"\w+").findall

#: Letters before a letter that its probability depends on.
HISTORY = 6
#: Words whose letters are looked up at a time, and characters of text whose words are: temporary arrays
#: follow these numbers, whatever a text holds.
PIECE_WORDS, SLICE_CHARS = 20_000, 1_000_000
#: Kneser-Ney's absolute discounts: of the shared counts, and of one class's own. Expressions that
#: a class has seen no more often than its discount are left wholly to the shared counts.
SHARED_DISCOUNT, CLASS_DISCOUNT = 0.75, 2.0
#: Words of the passages in which the strongest evidence is looked for, besides the whole text.
PASSAGES = (1, 12)
#: One in so many labelled texts is kept out of the counts to fit the logistic curve.
CALIBRATION = 4

#: The hash that stands for the empty history.
EMPTY = np.ones(1, np.uint64)

#: Count tables: for each class, how often an expression occurs, how often its history does, and
#: how much of that the discount leaves to the lower order; then the same for the shared backoff
#: counts, which count distinct left contexts instead of occurrences.
TABLES = ("toxic", "toxic_after", "toxic_left", "ordinary", "ordinary_after", "ordinary_left",
          "shared", "shared_after", "shared_left")


class Expressions:
    """Finds the row of an expression in the count tables by its 64-bit hash; row 0 stands for none.

    Rows are kept in a table with twice as many places. An expression whose place is taken has the next
    one, and its whole hash is compared, so that no two expressions share a row.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.concatenate([np.zeros(1, np.uint64), keys])
        self.places = np.zeros(1 << (2 * len(keys) + 1).bit_length(), np.int32)
        row, at = np.arange(1, len(keys) + 1, dtype=np.int32), self._first(keys)
        while len(row):
            free = self.places[at] == 0
            self.places[at[free]] = row[free]
            left = self.places[at] != row
            row, at = row[left], at[left] + 1 & len(self.places) - 1

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(20) & np.uint64(len(self.places) - 1)).astype(np.int64)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        at = self._first(keys)
        row = self.places[at]
        wrong = np.flatnonzero((row > 0) & (self.keys[row] != keys))
        while len(wrong):
            at[wrong] = at[wrong] + 1 & len(self.places) - 1
            row[wrong] = self.places[at[wrong]]
            wrong = wrong[(row[wrong] > 0) & (self.keys[row[wrong]] != keys[wrong])]
        return row


@dataclass
class ToxicityModel:
    """Count tables by name with a row per expression, and the logistic curve's weights."""

    expressions: Expressions
    tables: dict[str, np.ndarray]
    weights: tuple[float, ...] = (0.0,) * (len(PASSAGES) + 3)

    def evidence(self, words: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word."""
        return np.concatenate([self._evidence(words[i:i + PIECE_WORDS])
                               for i in range(0, len(words), PIECE_WORDS)])

    def _evidence(self, words: list[str]) -> np.ndarray:
        codes, word, place = letters([w.lower() for w in words])
        grams = [self.expressions.rows(h) for h in gram_hashes(codes, HISTORY + 1)]
        start = np.broadcast_to(self.expressions.rows(EMPTY), len(codes))
        shared = np.full(len(codes), 1e-4)
        difference = np.zeros(len(codes))
        for n in range(HISTORY + 1):
            after = np.roll(grams[n - 1], 1) if n else start
            last = np.flatnonzero((place == n) if n < HISTORY else (place >= n))
            if n:  # the word's start itself is certain
                gram, history = grams[n][last], after[last]
                difference[last] = (
                    np.log(self._smoothed("toxic", gram, history, shared[last], CLASS_DISCOUNT))
                    - np.log(self._smoothed("ordinary", gram, history, shared[last], CLASS_DISCOUNT)))
            more = np.flatnonzero(place > n)
            shared[more] = self._smoothed("shared", grams[n][more], after[more], shared[more],
                                          SHARED_DISCOUNT)
        return np.bincount(word, difference, len(words))

    def _smoothed(self, counts: str, gram, history, lower, discount: float) -> np.ndarray:
        """Interpolated Kneser-Ney: the discounted share of what was seen, and what the discount
        leaves dealt out by the lower order."""
        t = self.tables
        after = t[f"{counts}_after"][history]
        return np.where(after > 0, (np.maximum(t[counts][gram] - discount, 0)
                                    + t[f"{counts}_left"][history] * lower)
                        / np.maximum(after, 1), lower)

    def features(self, texts) -> np.ndarray:
        """Per text: evidence per word of the whole text and of its most toxic passages of each
        length in ``PASSAGES``, and the logarithm of its number of words."""
        out = np.zeros((len(texts), len(PASSAGES) + 2))
        for start, run in slices(texts, SLICE_CHARS):
            words, codes, sizes = encode_words(run, WORDS)
            if not words:
                continue
            ends, some = np.cumsum(sizes), np.flatnonzero(sizes)
            total = np.concatenate([[0], np.cumsum(self.evidence(words)[codes])])
            rows = out[start:start + len(run)]
            rows[:, 0] = (total[ends] - total[ends - sizes]) / np.maximum(sizes, 1)
            first, last = np.arange(len(codes)), np.repeat(ends, sizes)
            for i, length in enumerate(PASSAGES, 1):
                passages = total[np.minimum(first + length, last)] - total[first]
                rows[some, i] = np.maximum.reduceat(passages, (ends - sizes)[some]) / length
            rows[:, -1] = np.log1p(sizes)
        return out

    def probability(self, texts) -> np.ndarray:
        z = np.c_[np.ones(len(texts)), self.features(texts)] @ np.asarray(self.weights)
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _count_words(batches):
    """Words of labelled texts with their occurrences per class, summed within a slice."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(bool)
        for start, run in slices(batch["text"].tolist(), SLICE_CHARS):
            words, codes, sizes = encode_words(run, WORDS)
            of_toxic = np.repeat(toxic[start:start + len(run)], sizes)
            n = np.bincount(codes, minlength=len(words))
            bad = np.bincount(codes[of_toxic], minlength=len(words))
            yield pd.DataFrame({"word": [w.lower() for w in words], "toxic": bad, "ordinary": n - bad})


def _expressions(batches):
    """Letter sequences of each word with their history, the sequence without its first letter, and
    that one's history, all by hash."""
    for batch in batches:
        codes, word, place = letters(batch["word"].tolist())
        grams = [h.view(np.int64) for h in gram_hashes(codes, HISTORY + 1)]
        toxic, ordinary = batch["toxic"].to_numpy(), batch["ordinary"].to_numpy()
        for n in range(1, HISTORY + 1):
            at = np.flatnonzero(place >= n)
            gram, first, which = np.unique(grams[n][at], return_index=True, return_inverse=True)
            top = (place[at] == n) | (n == HISTORY)
            one = at[first]
            yield pd.DataFrame({
                "gram": gram, "history": grams[n - 1][one - 1], "shorter": grams[n - 1][one],
                "shorter_history": grams[n - 2][one - 1] if n > 1 else EMPTY.view(np.int64)[0],
                "toxic": np.bincount(which, toxic[word[at]] * top).astype(np.int64),
                "ordinary": np.bincount(which, ordinary[word[at]] * top).astype(np.int64)})


def _count_tables(labelled: DataFrame) -> tuple[Expressions, dict[str, np.ndarray]]:
    """The count tables over all labelled texts (columns ``text``, ``toxic``)."""
    words = (labelled.mapInPandas(_count_words, "word string, toxic long, ordinary long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    parts_of = ("history", "shorter", "shorter_history")
    grams = settled(
        words.mapInPandas(_expressions, "gram long, history long, shorter long, shorter_history long, "
                          "toxic long, ordinary long")
        .groupBy("gram").agg(*(F.first(c).alias(c) for c in parts_of),
                             F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "expressions")

    def row(key: str, **values: F.Column) -> F.Column:
        return F.struct(F.col(key).alias("key"), *(values.get(t, F.lit(0)).cast("float").alias(t) for t in TABLES))

    toxic, ordinary, n = F.col("toxic"), F.col("ordinary"), F.col("n")
    own = F.array(row("gram", toxic=toxic, ordinary=ordinary), row(
        "history", toxic_after=toxic, toxic_left=F.least(toxic, F.lit(CLASS_DISCOUNT)),
        ordinary_after=ordinary, ordinary_left=F.least(ordinary, F.lit(CLASS_DISCOUNT))))
    backoff = grams.groupBy("shorter", "shorter_history").agg(F.count("*").alias("n"))
    shared = F.array(row("shorter", shared=n), row(
        "shorter_history", shared_after=n, shared_left=F.lit(SHARED_DISCOUNT)))
    sums = (grams.select(F.explode(own).alias("e")).unionByName(backoff.select(F.explode(shared).alias("e")))
            .select("e.*").groupBy("key").agg(*(F.sum(t).cast("float").alias(t) for t in TABLES)))
    # Without its discount, a rare expression that no other depends on counts nothing.
    counts = (F.greatest("toxic", "ordinary") > CLASS_DISCOUNT) | (
        F.col("toxic_after") + F.col("ordinary_after") + F.col("shared") + F.col("shared_after") > 0)
    found = sums.where(counts).toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    return Expressions(keys), {t: np.concatenate([np.zeros(1, np.float32), found[t].to_numpy()]) for t in TABLES}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve by Newton's method; the first column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame,
                 calibration_rows: int = 50_000) -> ToxicityModel:
    """Learn from the texts of ``documents`` (``doc_id``, ``text``) that ``labels`` marks.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a document with several labels is toxic if
    any says so; null labels and texts teach nothing. Counts cover all labelled texts but one in
    ``CALIBRATION``, of which about ``calibration_rows`` at most fit the logistic curve. With no toxic
    or no ordinary text to learn from, every text scores near the share of toxic labels.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")))
    known = (join_bounded(documents.select("doc_id", "text").where(F.col("text").isNotNull()),
                          marks, "doc_id")
             .withColumn("apart", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0))
    model = ToxicityModel(*_count_tables(known.where(~F.col("apart")).select("text", "toxic")))
    shared = spark.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"x": list(shared.value.features(batch["text"].tolist())),
                                "toxic": batch["toxic"].astype(float)})

    # Texts are chosen by hash, which spreads them over the whole table.
    apart = known.where("apart")
    share = min(1.0, calibration_rows / max(1, apart.count()))
    chosen = apart.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.select("text", "toxic").mapInPandas(measure, "x array<double>, toxic double").toPandas()
    if len(rows):
        x = np.c_[np.ones(len(rows)), np.stack(rows["x"])]
        model.weights = tuple(map(float, fit_logistic(x, rows["toxic"].to_numpy())))
    shared.unpersist()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; null and empty texts get that of no
    evidence. Other columns stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability(texts.tolist()))

    return documents.withColumn(into, probability(F.col(text)))
