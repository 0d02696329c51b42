"""Runs of repeated words against a plain search over all periods and places."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shoplens.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((a, length, q) for (a, length), q in found.items())


def plain_text(words: list[str]) -> str:
    dropped = {k for a, length, q in plain_runs(words) for k in range(a + q, a + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up(rng: random.Random) -> list[str]:
    """Words of a small vocabulary with repeated passages, some inside others."""
    words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(5)):
        passage = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 50))]
        if rng.random() < 0.4:
            passage = passage * rng.randrange(2, 6) + [rng.choice("abcde")]
        repeated = passage * rng.randrange(1, 7)
        words += repeated[:len(repeated) - rng.randrange(len(passage))]
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(9))]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_a_plain_search(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(30)] + [[], ["a"]]
    sizes = np.array([len(t) for t in texts])
    codes = np.array([ord(w) for t in texts for w in t], np.int64)
    runs = periodic_runs.find_word_runs(codes, sizes)
    for i, words in enumerate(texts):
        assert [tuple(r[1:]) for r in runs.tolist() if r[0] == i] == plain_runs(words), words


def test_whole_texts_are_collapsed(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up(rng)) for _ in range(40)]
    long = " ".join(["x"] + [f"w{i}" for i in range(700)] * 5 + ["y"])
    texts += [long, long, "", " \t\n", "a  a\ta\na a a a", "no run here", None]
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)] + [(None, "b " * 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, repetition int")
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = periodic_runs.WORDS(row["text"] or "")
        assert [tuple(r) for r in row["repetition"]["runs"]] == plain_runs(words)
        assert row["repetition"]["text"] == plain_text(words)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digests_describe_runs_and_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(made_up(rng)) for _ in range(30)] + [None, "", "a b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.run_digests(rows).collect():
        words = (texts[row["doc_id"]] or "").split()
        runs = plain_runs(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(plain_text(words).encode()).hexdigest()
