"""Fixed phrases of a corpus, found by counting phrases of all lengths in the same scans.

A phrase can only be frequent if both phrases that are one word shorter are. Texts are dealt to shards,
which are scanned in turn, again and again. Single words are counted from the start. As soon as both
parts of a longer phrase have been seen often enough, the phrase is activated: it is counted from the
next scan on, until each shard has been scanned for it once. So lengths are counted side by side.

Often enough means, in one shard, the least number of occurrences divided by the number of shards: what is
frequent in all texts reaches that in some shard. So no frequent phrase is missed, and a scan leaves
nothing to be added up with the next one, neither stored nor shuffled again.

While phrases are counted, they are known by a hash of 40 bits. When each was found frequent is kept in a
table of ``SLOTS`` entries, whatever the size of the corpus. Phrases that share a hash or an entry can only
activate a longer one for nothing, never keep it out. At last, the phrases found are counted by their
words, so that all results are exact. For this count each entry has eight bits, one for each value of
three more bits of the hash: rare phrases that only share an entry with a frequent one are mostly left out.

A phrase is the more fixed the more often its words come together, compared with its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.ragged import slices
from shoplens.llm.tables import settled
from shoplens.sources.sinks import new_work_dir, write_table

#: Bytes between words, and the signs among them that phrases don't reach across.
SPACES, SIGNS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Words of the longest phrases, and least occurrences of a phrase.
LONGEST, LEAST = 3, 10
#: Shards that the texts are dealt to. ``LONGEST * SHARDS`` scans may be needed, 31 at most.
SHARDS = 2
#: Entries of the table of frequent phrases, one byte each.
SLOTS, NEVER = 1 << 25, 255
#: Characters of text whose words are held at a time.
SLICE_CHARS = 2_000_000
#: A phrase is left out if a longer one holds it in at least this share of its occurrences, in percent.
HELD_PERCENT = 50
#: Language of texts without one.
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_IS_SIGN, _IS_WORD = (np.isin(np.arange(256), np.frombuffer(x, np.uint8), invert=inverse)
                      for x, inverse in ((SIGNS, False), (SPACES + SIGNS, True)))


#: Bits of a phrase's full hash that are dropped: short keys make for a small shuffle.
_DROPPED = np.uint64(24)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> _DROPPED & np.uint64(SLOTS - 1)).astype(np.int64)


def _among(found: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether phrases are among those whose bits are set in their entries of ``found``."""
    bit = (grams >> _DROPPED) // np.uint64(SLOTS) & np.uint64(7)
    return (found[_slots(grams)] >> bit.astype(np.uint8) & 1).astype(bool)


class _Words:
    """The words of a slice of texts one after the other."""

    def __init__(self, texts: list[str], langs: np.ndarray, names: list[str]):
        encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
        self.text = b"\n".join([*encoded, b""]).lower()  # of these bytes, only A to Z change
        data = np.frombuffer(self.text, np.uint8)
        inside = _IS_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))  # the last byte is a sign
        self.begin, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(_IS_SIGN[data], dtype=np.int32)[self.begin]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        self.lang = langs[np.searchsorted(np.cumsum(sizes), self.begin, "right")]
        self.names = names
        self.hashes = self._hash(data[inside], self.end - self.begin)
        self.lang_hashes = pd.util.hash_array(np.array(names, object), categorize=False)[self.lang]

    @staticmethod
    def _hash(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A hash of each word, given the bytes of all words one after the other."""
        if not len(lengths):
            return np.zeros(0, np.uint64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _MIX))
        sums = np.add.reduceat(_BYTES[letters] * powers[place], first)
        return (sums ^ sums >> np.uint64(32)) * _MIX

    def phrases(self, longest: int) -> Iterator[tuple]:
        """Per length: whether a phrase of it begins at each word, and its hash."""
        grams = (self.lang_hashes ^ self.hashes) * _MIX
        whole = np.ones(len(grams), bool)
        for n in range(1, longest + 1):
            if n > 1:
                grams = (grams[:-1] ^ (self.hashes[n - 1:] >> np.uint64(1))) * _MIX
                grams ^= grams >> np.uint64(32)
                whole = self.piece[n - 1:] == self.piece[:len(grams)]
            yield n, whole, grams

    def numbered(self) -> tuple[np.ndarray, list[str]]:
        """The number of each word among the different ones, and these."""
        words = np.empty(len(self.begin), object)
        words[:] = [self.text[a:b] for a, b in zip(self.begin.tolist(), self.end.tolist())]
        codes, distinct = pd.factorize(words)
        return codes, [w.decode("utf-8", "surrogatepass") for w in distinct]


def _distinct(codes: np.ndarray, at: np.ndarray, n: int, lang: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different phrase of ``n`` words among the places, and its occurrences."""
    words = int(codes.max()) + 1
    key, bound = lang[at].astype(np.int64), int(lang.max()) + 1
    for k in range(n):
        if bound * words >= 1 << 62:
            some, key = np.unique(key, return_inverse=True)
            bound = len(some)
        key, bound = key * words + codes[at + k], bound * words
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    return at[first], count


def _slices_of(batches) -> Iterator[_Words]:
    for batch in batches:
        langs, names = pd.factorize(batch["lang"])
        for start, run in slices(batch["text"].tolist(), SLICE_CHARS):
            words = _Words(run, langs[start:start + len(run)], list(names))
            if len(words.begin):
                yield words


def _count_active(found_in, scan: int, shards: int, longest: int):
    """Occurrences of the phrases that are active in a scan, by a hash whose last bits hold their length."""
    def count(batches):
        for words in _slices_of(batches):
            since = np.zeros(len(words.begin), np.int64)  # the first scan after both parts were found
            for n, whole, grams in words.phrases(longest):
                active = whole & (since <= scan) & (scan < since + shards)
                key = grams[active] >> _DROPPED << np.uint64(3) | np.uint64(n)
                key, times = np.unique(key, return_counts=True)
                yield pd.DataFrame({"key": key.view(np.int64), "n": times})
                if n < longest:
                    scans = found_in.value[_slots(grams)].astype(np.int64)
                    since = np.maximum(scans[:-1], scans[1:]) + 1
    return count


def _count_found(found, longest: int):
    """Occurrences of the phrases found frequent, by their words, and of all words together."""
    def count(batches):
        for words in _slices_of(batches):
            codes, distinct = words.numbered()
            of_lang = np.bincount(words.lang, minlength=len(words.names))
            yield pd.DataFrame({"lang": words.names, "phrase": "", "words": 0, "n": of_lang})
            likely = np.ones(len(words.begin), bool)
            for n, whole, grams in words.phrases(longest):
                likely &= _among(found.value, grams)
                places = np.flatnonzero(whole & likely)
                if not len(places):
                    break
                likely = likely[:-1] & likely[1:]
                at, times = _distinct(codes, places, n, words.lang)
                columns = [[distinct[c] for c in codes[at + k]] for k in range(n)]
                yield pd.DataFrame({"lang": [words.names[i] for i in words.lang[at]],
                                    "phrase": list(map(" ".join, zip(*columns))), "words": n, "n": times})
    return count


def count_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (joined by spaces), ``words`` and ``n``. The empty phrase of 0 words has the
    number of all words of the language. Capital letters A to Z count as small ones. Null and empty texts have no phrases; a null language is ``UNKNOWN``.
    """
    spark = documents.sparkSession
    dealt = new_work_dir(spark, "phrase-shards")
    texts = documents.select(F.col(text).alias("text"),
                             F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                             (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    write_table(texts.where(F.length("text") > 0), dealt, partition_by=["shard"])
    texts = spark.read.schema(texts.schema).parquet(dealt)

    found_in, found, enough = np.full(SLOTS, NEVER, np.uint8), np.zeros(SLOTS, np.uint8), -(-least // shards)
    scan, last = 0, shards - 1
    while scan <= last:
        table = spark.sparkContext.broadcast(found_in)
        counts = texts.where(F.col("shard") == scan % shards).select("text", "lang").mapInPandas(
            _count_active(table, scan, shards, longest), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        entry, bit = F.shiftright("key", 3).bitwiseAND(SLOTS - 1), F.shiftright("key", 3) / SLOTS
        frequent = (counts.where(F.col("n") >= enough).groupBy(entry.cast("int").alias("slot")).agg(
            F.min(F.col("key").bitwiseAND(7)).cast("byte").alias("words"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), bit.cast("long").bitwiseAND(7).cast("int")))
            .cast("short").alias("bits"))).toArrow()  # at most SLOTS rows
        slot, words = frequent["slot"].to_numpy(), frequent["words"].to_numpy()
        found[slot] |= frequent["bits"].to_numpy().astype(np.uint8)
        new = found_in[slot] == NEVER
        if (words[new] < longest).any():
            last = scan + shards
        found_in = found_in.copy()
        found_in[slot[new]] = scan
        table.destroy()  # else its files stay until the end of the session
        scan += 1
    return (texts.select("text", "lang").mapInPandas(
        _count_found(spark.sparkContext.broadcast(found), longest),
        "lang string, phrase string, words int, n long")
        .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | (F.col("words") == 0)))


def fixed_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two words or more in each language whose words belong together most.

    A phrase of ``a`` occurrences is cut in two where that speaks least for it: ``score`` is the least
    ``1000000 * a * a / (l * r)``, rounded down, with ``l`` and ``r`` occurrences of the parts; of equal cuts
    the first counts. Phrases that mostly occur inside a longer frequent one are left out. Returns
    ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Ties go to the more frequent phrase, then to the first in byte order. See :func:`count_phrases` for
    null and empty texts; other columns play no part.
    """
    counted = settled(count_phrases(documents, text, lang, longest, least), "phrases")
    candidates = counted.where("words > 1").withColumn("__w", F.split("phrase", " "))
    sizes = counted.where("words = 0").select("lang", "n")

    def part(first, size):
        return F.array_join(F.slice("__w", first, size), " ")

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", "__w", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    counts = counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cuts = cuts.join(counts, ["lang", "left"]).join(
        counts.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]),
                            exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: part(first, size))))
    held = (candidates.where("words > 2").select("lang", F.col("n").alias("of_longer"), F.explode(inner).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("of_longer") < HELD_PERCENT * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
