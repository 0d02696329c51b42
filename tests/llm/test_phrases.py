"""Fixed phrases against a plain count of all phrases."""

from __future__ import annotations

import collections
import random
import re

import pytest

from shoplens.llm import phrases
from shoplens.sources.sinks import checkpoint_root, list_names, path_join


def plain_phrases(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts, sizes = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i:i + n])] += 1
    found = collections.defaultdict(list)
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    for (lang, words), a in frequent.items():
        best = min((10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                   for k in range(1, len(words)))
        held = any(100 * b >= 50 * a and len(longer) > len(words) and other == lang
                   and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                   for (other, longer), b in frequent.items())
        if not held:
            k = best[1]
            found[lang].append((-best[0], -a, " ".join(words).encode(), counts[lang, words[:k]],
                                counts[lang, words[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                  for lang, own in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize("longest, shards", [(3, 3), (4, 2)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, shards):
    rng = random.Random(longest)
    vocabulary = [a + b for a in "bcdfg" for b in "aeiou"] + ["É", "ß", "New", "York"]
    fixed = [rng.sample(vocabulary, rng.randrange(2, 6)) for _ in range(12)]
    rows = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(12)):
            words += rng.choice(fixed) if rng.random() < 0.6 else [rng.choice(vocabulary)]
            words[-1:] = [words[-1] + rng.choice([".", ", ", "\n", "", "", "", ""])]
        rows.append((" ".join(words), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" ;. ", None), ("go " * 30_000, "es"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "text string, lang string, n int, phrase string").repartition(5)
    counted = phrases.count_phrases(docs, longest=longest, shards=shards)
    assert counted.where("words > 1 and n < 10").count() == 0
    monkeypatch.setattr(phrases, "SHARDS", shards)
    found = phrases.fixed_phrases(docs, longest=longest, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, longest, 10, 40)


def test_no_texts_have_no_phrases(spark):
    assert phrases.fixed_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scans_store_nothing_but_the_texts(spark):
    made = path_join(checkpoint_root(spark), "shoplens")
    before = set(list_names(spark, made))
    docs = spark.createDataFrame([(f"just once {i} and so on", "en") for i in range(40)], "text string, lang string")
    counted = {r["phrase"]: r["n"] for r in phrases.count_phrases(docs.repartition(3)).collect()}
    assert counted["and so on"] == 40 and "once 7" not in counted
    assert {name.rsplit("-", 1)[0] for name in set(list_names(spark, made)) - before} == {"phrase-shards"}
