"""Language of texts, also of texts that mix languages.

Every word gets a score per language from letter counts learned per language. The script of its
letters narrows the candidates first: a language that was never written in that script is out.
Viterbi decoding then finds the best sequence of languages over the words of a text, where every
switch costs a penalty, so that single borrowed words do not break a span. The result is a list of
spans, of which the language with the most letters names the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.ragged import encode_words, gram_hashes, letters, slices

#: Words of letters; digits and signs say nothing about the language.
WORD = regex.compile(r"\p{L}+")

#: First code points of Unicode's ranges of scripts, each up to the next entry's.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
_STARTS = np.array([first for first, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])

#: Letters that are read together.
LETTERS = 4
#: Entries of the hashed count table of each language.
SLOTS = 1 << 18
#: Cost of changing the language between two words, in log-likelihood.
SWITCH_PENALTY = 9.0
#: Share of a language's letters from which a script counts as its own.
SCRIPT_SHARE = 0.01
#: The language of texts without letters.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in order, log-probabilities by hashed letters, and the scripts of each."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language; languages of other scripts are out."""
        codes, word, place = letters([w.lower() for w in words])
        slots = _slots(codes, place)
        out = np.stack([np.bincount(word, self.scores[k][slots], len(words))
                        for k in range(len(self.languages))], axis=1)
        fits = self.scripts[:, _script_of(codes[place == 1])].T
        out[~fits & fits.any(1, keepdims=True)] -= 1e3
        return out

    def spans(self, texts) -> list[list[tuple[int, int, int]]]:
        """Per text: first character, end and language number of each span; none without letters."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, run in slices(texts):
            words, codes, sizes = encode_words(run, WORD.findall)
            if not words or not self.languages:
                continue
            path = best_path(self.word_scores(words)[codes], sizes, SWITCH_PENALTY)
            first = np.cumsum(sizes) - sizes
            for i in np.flatnonzero(sizes):
                own = path[first[i]:first[i] + sizes[i]]
                turns = np.flatnonzero(np.diff(own)) + 1
                cuts = [0, len(run[i])]
                if len(turns):
                    begins = [m.start() for m in WORD.finditer(run[i])]
                    cuts = [0, *(begins[t] for t in turns), len(run[i])]
                out[start + i] = list(zip(cuts[:-1], cuts[1:],
                                          own[np.concatenate([[0], turns])].tolist(), strict=True))
        return out


def _slots(codes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The table entry of up to ``LETTERS`` letters that end at each position of each word."""
    grams = gram_hashes(codes, LETTERS)
    longest = np.choose(np.minimum(place, LETTERS - 1), grams)
    return (longest & np.uint64(SLOTS - 1)).astype(np.int64)


def _script_of(codes: np.ndarray) -> np.ndarray:
    return _SCRIPT[np.searchsorted(_STARTS, codes.astype(np.int64), "right") - 1]


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi decoding of many sequences at once.

    ``scores`` has a row per word and a column per state, the sequences one after another. All
    sequences advance together, the longest first, so that those still running stay in front.
    """
    order = np.argsort(-sizes, kind="stable")
    first, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
    came_from = np.zeros(scores.shape, np.int16)
    path = np.zeros(len(scores), np.int16)
    states = np.arange(scores.shape[1])
    best = np.zeros((len(order), scores.shape[1]))
    for t, n in enumerate(running):
        now = best[:n]
        if t:
            top = now.argmax(1)
            switched = now[np.arange(n), top] - penalty
            came_from[first[:n] + t] = np.where(now >= switched[:, None], states, top[:, None])
            now = np.maximum(now, switched[:, None])
        best[:n] = now + scores[first[:n] + t]
    state = best.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        at = first[:running[t]] + t
        path[at] = state[:running[t]]
        state[:running[t]] = came_from[at, state[:running[t]]] if t else state[:running[t]]
    return path


def fit_language(spark: SparkSession, documents: DataFrame, text: str = "text",
                 language: str = "lang") -> LanguageModel:
    """Count letters per language over all texts with a language; rows with a null teach nothing.

    Tasks send one number per language, table entry and slice of texts at most, and the driver
    receives one per language and entry.
    """
    def count(batches):
        for batch in batches:
            for name, own in batch.groupby("language"):
                for _, run in slices(own["text"].tolist()):
                    words, codes, _ = encode_words(run, WORD.findall)
                    if not words:
                        continue
                    times = np.bincount(codes)
                    letter, word, place = letters([w.lower() for w in words])
                    seen = np.bincount(_slots(letter, place), times[word], SLOTS)
                    scripts = np.bincount(_script_of(letter[place == 1]), times, len(_NAMES))
                    both = np.concatenate([seen, scripts])
                    slot = np.flatnonzero(both)
                    yield pd.DataFrame({"language": name, "slot": slot, "n": both[slot]})

    known = documents.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    found = (known.mapInPandas(count, "language string, slot long, n double")
             .groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(found["language"].unique())
    counts = np.zeros((len(languages), SLOTS + len(_NAMES)))
    counts[found["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64),
           found["slot"].to_numpy(np.int64)] = found["n"].to_numpy()
    seen, scripts = counts[:, :SLOTS], counts[:, SLOTS:]
    scores = np.log((seen + 0.5) / (seen.sum(1, keepdims=True) + 0.5 * SLOTS)).astype(np.float32)
    own = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(languages, scores, own)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                      into: str = "language") -> DataFrame:
    """Add a struct: ``name``, ``score`` (its share of the text's characters, 0 to 1) and ``spans``
    (``start``, ``end``, ``language``, in characters).

    Null texts, empty texts and texts without letters are ``und`` with score 0 and no spans; ties
    go to the first language in order. Other columns stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, "
                  "spans array<struct<start: int, end: int, language: string>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names = shared.value.languages
        rows = []
        for spans in shared.value.spans(texts.tolist()):
            share = np.zeros(len(names) + 1)
            for start, end, k in spans:
                share[k] += end - start
            k = int(share.argmax())
            rows.append((names[k] if spans else UNDETERMINED,
                         share[k] / max(share.sum(), 1),
                         [{"start": a, "end": b, "language": names[i]} for a, b, i in spans]))
        return pd.DataFrame(rows, columns=["name", "score", "spans"])

    return documents.withColumn(into, identify(F.col(text)))
