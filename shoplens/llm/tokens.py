"""Token counts of texts under a byte-level byte-pair vocabulary.

The distinct pre-tokens of a slice of texts are held as one ragged array of symbols. In every
round each pre-token applies its own lowest-ranked pair, at all its places at once; pre-tokens
without a known pair leave the array. What remains of a pre-token is its number of tokens.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ragged import encode_words, slices

#: How byte-level vocabularies of this kind cut a text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that such vocabularies write for each byte: itself where it is
    printable Latin-1, else the next free code point from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@dataclass
class PairVocabulary:
    """Symbols of the single bytes, and the known pairs in order with their ranks and results."""

    of_byte: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    special: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> PairVocabulary:
        """Read a ``tokenizers`` JSON file of a byte-level model on the driver."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        size = max(ids.values()) + 1
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        return cls(np.array([ids[c] for _, c in sorted(byte_letters().items())], np.int64),
                   pairs[order], order, np.array([ids[a + b] for a, b in merges], np.int64)[order],
                   size, tuple(t["content"] for t in content.get("added_tokens", ()) if t["special"]))

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray):
        """Rank and result of the pairs that begin at the places ``at``."""
        key = symbols[at] * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[found] == key) & (word[at] == word[at + 1])
        return np.where(known, self.ranks[found], _NEVER), self.merged[found]

    def lengths(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        encoded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = np.append(self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)], 0)
        word = np.append(np.repeat(np.arange(len(words)), sizes), -1)  # a word of its own ends all
        rank, result = np.full(len(word), _NEVER), np.zeros(len(word), np.int64)
        fresh = np.arange(len(word) - 1)
        out = sizes.copy()
        while True:
            rank[fresh], result[fresh] = self._look_up(symbols, word, fresh)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, begins),
                               np.diff(np.append(begins, len(word))))
            stays = lowest != _NEVER
            stays[-1] = True
            merge = (rank == lowest) & (rank != _NEVER)
            # A letter run such as "aaa" holds the same pair at neighbouring places; every second
            # one of such a run merges.
            place = np.arange(len(merge))
            merge &= (place - np.maximum.accumulate(np.where(merge, -1, place))) % 2 == 1
            chosen = np.flatnonzero(merge)
            if not len(chosen):
                return out
            out -= np.bincount(word[chosen], minlength=len(out))
            symbols[chosen] = result[chosen]
            stays[chosen + 1] = False
            symbols, word, rank, result, merge = (
                x[stays] for x in (symbols, word, rank, result, merge))
            changed = np.flatnonzero(merge)
            fresh = np.union1d(changed, np.maximum(changed - 1, 0))

    def count(self, texts) -> np.ndarray:
        """Number of tokens of each text; a special token's string counts as that one token."""
        out = np.zeros(len(texts), np.int64)
        special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                ) if self.special else None

        def find(text: str) -> list[str]:
            if special is None or not special.search(text):
                return PRE_TOKENS.findall(text)
            return [w for part in special.split(text) for w in PRE_TOKENS.findall(part)]

        for start, run in slices(texts):
            words, codes, sizes = encode_words(run, find)
            if words:
                total = np.concatenate([[0], np.cumsum(self.lengths(words)[codes])])
                ends = np.cumsum(sizes)
                out[start:start + len(run)] = total[ends] - total[ends - sizes]
            if special is not None:
                out[start:start + len(run)] += [len(special.findall(x)) for x in run]
        return out


def count_tokens(documents: DataFrame, vocabulary: PairVocabulary, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have none.

    Other columns stay as they are. Memory in a task follows a slice of texts and the longest text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.count(texts.tolist()))

    return documents.withColumn(into, count(F.col(text)))
