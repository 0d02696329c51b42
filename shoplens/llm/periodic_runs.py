"""Passages that repeat themselves: runs of words with a short period, and texts without them.

A run is a stretch of consecutive words that repeats with its smallest period at least ``REPEATS``
times and that no neighbouring word continues. Runs are found with minimizers on several scales. For
periods of up to ``2 * w`` words, every stretch of ``2 * w`` words is hashed, and of every ``w``
neighbouring hashes the least is kept. Inside a run the same hashes are kept one period apart, so two
equal ones in a row give the period and a place in the run. Seeds of one period that touch belong to
one run; its ends lie fewer than ``w`` words outside. Each scale doubles ``w`` and only looks at texts
that are long enough. Periods too short for this are found by comparing all words with those a few
places on.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ragged import slices

#: Words are what stands between spaces and ASCII control characters for white space.
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
#: Least repeats of the period in a run, and least words of a run.
REPEATS, LEAST_WORDS = 4, 6
#: Longest period that is looked for by comparing words directly; the first scale starts there.
DIRECT = 8
#: Characters of text, and compared words, that are held at a time.
SLICE_CHARS, COMPARED = 1_000_000, 1 << 21

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _matching(codes: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from each place on, in steps of 1 or -1, equal those ``lag`` words later.

    A stretch of more than ``most`` words takes several turns.
    """
    found = np.zeros(len(at), np.int64)
    rows = max(1, COMPARED // most)
    for start in range(0, len(at), rows):
        going = np.arange(start, min(start + rows, len(at)))
        while len(going):
            place = (at[going] + step * found[going])[:, None] + step * np.arange(most)
            later = place + lag[going][:, None]
            inside = (place >= 0) & (later < len(codes))
            same = inside & (codes[np.where(inside, place, 0)] == codes[np.where(inside, later, 0)])
            more = np.where(same.all(1), most, same.argmin(1))
            found[going] += more
            going = going[more == most]
    return found


def _seeds(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal minimizers in a row, and their distance, where it is a period of this scale."""
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # ties: the first place
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = place[np.flatnonzero(np.diff(place, prepend=-1))]
    place = place[np.argsort(grams[place], kind="stable")]
    lag = np.diff(place)
    seeds = np.flatnonzero((grams[place[1:]] == grams[place[:-1]]) & (lag > window) & (lag <= 2 * window))
    return place[seeds], lag[seeds]


def find_word_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs in texts whose words are given as numbers, one text after the other.

    ``sizes`` has the words of each text. Returns rows of text, first word in the text, length and
    period, ordered by these.
    """
    # A word of its own ends every text, so that nothing matches beyond it.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    words = np.empty(len(text), np.int64)
    words[ends] = -1 - np.arange(len(sizes))
    inner = np.ones(len(text), bool)
    inner[ends] = False
    words[inner] = codes
    place = np.arange(len(text))
    found = []

    def keep(start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> None:
        """Words from ``start`` to ``end`` equal those ``lag`` words later."""
        size = end - start + lag
        long = size >= np.maximum(LEAST_WORDS, REPEATS * lag)
        found.append(np.c_[place[start[long]], size[long], lag[long]])

    for lag in range(1, DIRECT + 1):
        start, end = _stretches(words[lag:] == words[:-lag])
        keep(start, end, np.full(len(start), lag))

    grams, length, window = (words.astype(np.uint64) + np.uint64(1)) * _MIX, 1, DIRECT
    while True:
        long = (sizes >= REPEATS * (window + 1))[text]
        if not long.any():
            break
        words, text, place, grams = words[long], text[long], place[long], grams[long]
        while length < 2 * window:
            later = np.zeros(len(grams), np.uint64)
            later[:-length] = grams[length:]
            grams = (grams ^ (later >> np.uint64(31)) ^ (later << np.uint64(33))) * _MIX
            grams ^= grams >> np.uint64(29)
            length *= 2
        start, lag = _seeds(grams[:len(grams) - length + 1], window)
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        if len(start):
            new = np.append(True, (np.diff(lag) != 0) | (np.diff(start) > length))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1
            start, end, lag = start[first], start[last] + length, lag[first]
            near = end - start + 2 * window >= (REPEATS - 1) * lag
            start, end, lag = start[near], end[near], lag[near]
            keep(start - _matching(words, start - 1, lag, -1, window),
                 end + _matching(words, end, lag, 1, window), lag)
        window *= 2

    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats with multiples of its period; the smallest counts.
    runs = runs[np.flatnonzero(np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[:len(runs)])]
    owner = np.searchsorted(ends, runs[:, 0])
    runs = np.c_[owner, runs[:, 0] - (ends - sizes)[owner], runs[:, 1:]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which words of all texts lie in a run behind its first period."""
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    first = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    return np.cumsum(change)[:-1] > 0


def _collapse(texts: pd.Series) -> pd.DataFrame:
    runs_of, collapsed = [], []
    for _, run in slices(texts.tolist(), SLICE_CHARS):
        words = [WORDS(text) for text in run]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = pd.factorize(np.array([w for of_text in words for w in of_text], object))[0]
        runs = find_word_runs(codes.astype(np.int64), sizes)
        keep = ~repeated_words(runs, sizes)
        cuts = np.searchsorted(runs[:, 0], np.arange(len(run) + 1))
        begin = np.cumsum(sizes) - sizes
        for i, of_text in enumerate(words):
            own = runs[cuts[i]:cuts[i + 1], 1:]
            runs_of.append([{"start": a, "length": b, "period": c} for a, b, c in own.tolist()])
            if len(own):
                of_text = [of_text[k] for k in np.flatnonzero(keep[begin[i]:begin[i] + sizes[i]])]
            collapsed.append(" ".join(of_text))
    return pd.DataFrame({"runs": runs_of, "text": collapsed})


def collapse_runs(documents: DataFrame, text: str | Column = "text", into: str = "repetition") -> DataFrame:
    """Add what repeats itself in every whole text, as a struct ``into``.

    ``runs`` lists all runs by first word (``start``, counted from 0), with ``length`` and ``period`` in
    words. ``text`` has the words of the text without those
    that a run holds behind its first period, joined by one space. Null and empty texts have no runs
    and an empty text. Equal rows get equal results; other columns stay as they are, but one named
    ``into`` is replaced.
    """
    found = F.pandas_udf(_collapse, "runs array<struct<start long, length long, period long>>, text string")
    return documents.withColumn(into, found(F.col(text) if isinstance(text, str) else text))


def run_digests(documents: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, the longest one, and digests to compare results by.

    Of equally long runs the first counts. ``exponent_milli`` is how often it repeats, in thousandths.
    ``runs_sha256`` covers a line of start, length and period per run, ``collapsed_sha256`` the text
    without what :func:`collapse_runs` leaves out. Documents without runs have nulls for the longest.
    """
    found = collapse_runs(documents.select(F.col(identity), F.col(text).alias("__text")), "__text", "__found")
    runs = F.col("__found.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform(runs, lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        identity, F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("__found.text", 256).alias("collapsed_sha256")).select(
        identity, "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
