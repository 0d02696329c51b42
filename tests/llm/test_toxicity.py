"""Letter models against a plain Kneser-Ney version with a dictionary per count."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import toxicity
from shoplens.llm.toxicity import CLASS_DISCOUNT, HISTORY, SHARED_DISCOUNT


def plain_evidence(words: list[tuple[str, bool]], asked: list[str]) -> list[float]:
    """Toxic minus ordinary log-likelihood of words, learned from words of known class."""
    counts = {True: collections.Counter(), False: collections.Counter()}
    expressions = set()
    for word, toxic in words:
        marked = f"<{word}>"
        for end in range(1, len(marked)):
            counts[toxic][marked[max(0, end - HISTORY):end + 1], end <= HISTORY] += 1
            expressions |= {marked[end - n:end + 1] for n in range(1, min(end, HISTORY) + 1)}
    own = {c: collections.Counter() for c in counts}
    for c in counts:
        for (expression, _), n in counts[c].items():
            own[c][expression] += n
    contexts = collections.Counter(e[1:] for e in expressions)

    def after(table):
        seen, held = collections.Counter(), collections.defaultdict(list)
        for expression, n in table.items():
            seen[expression[:-1]] += n
            held[expression[:-1]].append(n)
        return seen, held

    follows = {c: after(own[c]) for c in own} | {"shared": after(contexts)}

    def smoothed(table, name, expression, lower, discount):
        seen, held = follows[name]
        history = expression[:-1]
        if not seen[history]:
            return lower
        left = sum(min(n, discount) for n in held[history])
        return (max(table[expression] - discount, 0) + left * lower) / seen[history]

    out = []
    for word in asked:
        marked, total = f"<{word}>", 0.0
        for end in range(1, len(marked)):
            shared = 1e-4
            for n in range(min(end, HISTORY)):
                shared = smoothed(contexts, "shared", marked[end - n:end + 1], shared, SHARED_DISCOUNT)
            top = marked[max(0, end - HISTORY):end + 1]
            total += (math.log(smoothed(own[True], True, top, shared, CLASS_DISCOUNT))
                      - math.log(smoothed(own[False], False, top, shared, CLASS_DISCOUNT)))
        out.append(total)
    return out


def test_evidence_equals_a_plain_version(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcde", k=rng.randrange(1, 12))) for _ in range(300)]
    texts = [(" ".join(rng.choices(words, k=12)), rng.random() < 0.4) for _ in range(80)]
    known = spark.createDataFrame(texts, "text string, toxic boolean")
    model = toxicity.ToxicityModel(*toxicity._count_tables(known))
    asked = [*words[:60], "zz", "abz", "e" * 20]
    expected = plain_evidence([(w, toxic) for text, toxic in texts for w in text.split()], asked)
    assert np.allclose(model.evidence(asked), expected, rtol=1e-4, atol=1e-4)


def test_no_two_expressions_share_a_row():
    keys = np.random.default_rng(0).integers(2, 1 << 63, 50_000).astype(np.uint64)
    keys[1:20_000] = keys[0] + (np.arange(1, 20_000).astype(np.uint64) << np.uint64(44))  # one place for all
    keys = np.unique(keys)
    found = toxicity.Expressions(keys)
    assert (found.rows(keys) == np.arange(1, len(keys) + 1)).all()
    assert not found.rows(keys + np.uint64(1)).any()


def test_calibration_is_bounded_and_spread(spark):
    texts = [(i, f"word{i % 7} other{i}") for i in range(4_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(spark, docs, labels, calibration_rows=300)
    scored = toxicity.score_toxicity(docs, model).groupBy(F.col("doc_id") % 7 == 0).agg(F.avg("toxicity").alias("p"))
    found = dict(map(tuple, scored.collect()))
    assert found[True] > 0.9 and found[False] < 0.1
