"""Words of a batch of texts as ragged numpy arrays.

Python is only used inside Spark tasks, one Arrow batch at a time. A batch is cut into slices of
bounded size, so that temporary arrays follow the slice and not the batch; one text longer than a
slice is a slice of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

#: Characters of text whose temporary arrays are held at a time.
SLICE_CHARS = 4_000_000

#: Marks before and after each word when its letters are read as a sequence.
WORD_START, WORD_END = "\x02", "\x03"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``limit`` characters with the index of their first text.

    Null texts come out as empty ones.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text if isinstance(text, str) else "")
        size += len(run[-1])
        if size >= limit:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def encode_words(texts: list[str], find) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in order, and the number of words per text.

    ``find`` returns the words of one text, for example the ``findall`` of a compiled pattern.
    """
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    codes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = find(text)
        sizes[i] = len(words)
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    return list(numbers), np.concatenate(codes) if codes else np.zeros(0, np.int32), sizes


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the marked words as code points, each one's word, and its place in the word."""
    text = "".join(f"{WORD_START}{w}{WORD_END}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return codes, word, place


def gram_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For n = 1 to ``longest``: a 64-bit hash of the n letters that end at each position.

    Hashes of positions with fewer than n letters before them in the word reach into the word
    before and must be masked by the caller.
    """
    out = []
    for n in range(longest):
        before = np.roll(out[-1], 1) if out else np.full(len(codes), 7, np.uint64)
        h = (before ^ codes) * _MIX
        out.append(h ^ (h >> np.uint64(29)) ^ np.uint64(n + 1))
    return out
