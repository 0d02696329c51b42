"""Near-duplicate texts by sparse weighted signatures (DartMinHash).

A text is a set of weighted shingles of ``SHINGLE`` words. Darts are thrown at the plane of weights
and ranks above every shingle; where a dart lands depends on the shingle alone, and it hits a text if
it lands below the weight that the shingle has there. Each dart belongs to one coordinate of the
signature, and the hit of the lowest rank is kept per coordinate. Only as many darts are looked at
as are needed to fill all coordinates, whatever the length of the text. Two texts agree at a
coordinate with the probability of their weighted Jaccard similarity.

Signatures are cut into bands. Texts that share a band are first compared with the texts of their
buckets that have the most company, by the exact Jaccard similarity of their shingles. Where that
leaves a bucket with texts of several classes, these are compared with one another as well: first by
a few bits of every coordinate, which rule out pairs far below the similarity asked for, then exactly.
Linked texts form a class. Equal texts are one text throughout, however often they occur.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ragged import encode_words, slices
from shoplens.llm.tables import join_bounded, settled

WORDS = re.compile(r"\w+").findall
#: Words per shingle, and the least similarity of near-duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Bands and coordinates per band: a pair of similarity 0.8 shares a band with probability 0.9998.
BANDS, ROWS = 48, 8
#: Texts that each text is compared with at first; what these leave apart is compared afterwards.
FIRST_LINKS = 3
#: Bits kept of each coordinate, and the coordinates that may differ in them. A pair of similarity
#: 0.8 differs in 72 on average with a deviation of 7.7, so fewer than one such pair in 100,000 exceeds it.
SKETCH_BITS, MOST_DIFFERENT = 4, 106
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * _MIX
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number and the shingle's hash.

    A text of fewer words than a shingle is one shingle; a text without words has none.
    """
    words, codes, sizes = encode_words(texts, WORDS)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array([w.lower() for w in words], object), categorize=False)[codes]
    starts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), starts)
    end = np.cumsum(sizes)
    at = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + (end - sizes)[text]
    value = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < end[text]
        value = _mixed(value ^ np.where(inside, hashed[np.minimum(at + k, len(hashed) - 1)],
                                        np.uint64(0)), k + 1)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])))
    return text[first], value[first]


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int,
               coordinates: int) -> np.ndarray:
    """DartMinHash of weighted sets given as (text, element, weight), a row per text.

    The dart of the lowest rank is kept per coordinate, as one number of its rank and its identity.
    Rows of empty sets hold the largest number only.
    """
    none = np.uint64(2**64 - 1)
    out = np.full(texts * coordinates, none)
    total = np.bincount(text, weight, texts)
    darts = coordinates * (np.log(coordinates) + 2)  # enough to fill nearly all coordinates
    open_texts = total > 0
    while open_texts.any():
        reach = darts / np.maximum(total, 1e-300)  # the highest rank looked at, per text
        mine = open_texts[text]
        owner, item, height = text[mine], element[mine], weight[mine]
        # The plane above an element is cut into columns of weight 1.
        columns = np.ceil(height).astype(np.int64)
        column = np.arange(columns.sum()) - np.repeat(np.cumsum(columns) - columns, columns)
        owner, item, height = (np.repeat(x, columns) for x in (owner, item, height))
        seed = _mixed(item + column.astype(np.uint64) * _MIX, 11)
        rank, turn = np.zeros(len(seed)), 0
        while len(seed):
            turn += 1
            dart = _mixed(seed, 100 + turn)
            rank = rank - np.log(_uniform(dart))
            near = rank < reach[owner]
            owner, height, column, seed, rank, dart = (
                x[near] for x in (owner, height, column, seed, rank, dart))
            hit = column + _uniform(_mixed(dart, 12)) <= height
            value = (rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                     | dart[hit] & np.uint64(0xFFFFFFFF))
            place = (_mixed(dart[hit], 13) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(out, owner[hit] * coordinates + place, value)
        open_texts &= (out.reshape(texts, -1) == none).any(1)
        darts *= 2
    return out.reshape(texts, coordinates)


def band_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the texts that have words, a hash per band of each one's signature, and a sketch:
    the lowest bits of all coordinates, then the next ones, and so on, 64 in a number.

    Every distinct shingle weighs 1, however often it occurs, so that signatures agree as often as the
    similarity says that pairs are accepted by.
    """
    text, value = shingles(texts)
    signed = signatures(text, value, np.ones(len(text)), len(texts), BANDS * ROWS)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        keys = _mixed(keys ^ signed[:, row::ROWS], row + 1)
    keys ^= _mixed(np.arange(BANDS, dtype=np.uint64), 14)
    some = np.unique(text)
    bits = [np.packbits((signed[some] >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1)
            for bit in range(SKETCH_BITS)]
    return some, keys[some].view(np.int64), np.hstack(bits).view(np.int64)


def _sign(batches):
    for batch in batches:
        batch = batch.drop_duplicates("key", ignore_index=True)
        for start, run in slices(batch["text"].tolist()):
            some, keys, sketches = band_keys(run)
            if len(some):
                yield pd.DataFrame({"key": batch["key"].to_numpy()[start + some], "bands": list(keys),
                                    "sketch": list(sketches)})


def _shingle_sets(batches):
    for batch in batches:
        batch = batch.drop_duplicates("key", ignore_index=True)
        for start, run in slices(batch["text"].tolist()):
            text, value = shingles(run)
            if len(text):
                cuts = np.flatnonzero(np.diff(text)) + 1
                short = (value >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"key": batch["key"].to_numpy()[start + np.unique(text)],
                                    "shingles": np.split(short, cuts)})


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node (``label``) that every ``node`` of the edges (``a``, ``b``) is linked to.

    Nodes take the smallest label around them and then that label's own label, until none changes.
    """
    both = settled(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"),
                                                                   F.col("a").alias("b"))), "links")
    labels = settled(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        now = settled(labels.join(near, "node").join(jump, "label")
                      .select("node", F.least("near", "further", "label").alias("now"), "label"), "labels")
        changed = now.where("now < label").limit(1).count()
        labels = now.select("node", F.col("now").alias("label"))
        if not changed:
            return labels


def _differing(x: str, y: str) -> Column:
    """Number of coordinates in whose bits two sketches differ."""
    longs = BANDS * ROWS // 64
    return sum((F.bit_count(reduce(Column.bitwiseOR, (
        F.col(x)[bit * longs + i].bitwiseXOR(F.col(y)[bit * longs + i]) for bit in range(SKETCH_BITS))))
        for i in range(longs)), F.lit(0))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingles have a Jaccard similarity of ``SIMILARITY`` or more."""
    own = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .where(own >= SIMILARITY * (F.size("x") + F.size("y") - own)).select("a", "b"))


def duplicate_classes(texts: DataFrame) -> DataFrame:
    """Classes of linked texts of a table with a binary ``key`` per distinct ``text``.

    Returns ``key`` and ``label`` (long) of the texts that have a near-duplicate; texts of one
    class share the label.
    """
    signed = settled(texts.mapInPandas(_sign, "key binary, bands array<long>, sketch array<long>")
                     .groupBy("key").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
                     .withColumn("node", F.monotonically_increasing_id()), "signatures")
    placed = signed.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = settled(placed.join(shared, "bucket"), "buckets")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    centres = (members.join(company, "node").groupBy("bucket")
               .agg(F.max(F.struct("company", "node")).alias("centre")))
    placed = settled(members.select("bucket", "node").join(centres, "bucket"), "centres")
    # A text of a large group has another centre in nearly every bucket; the greatest link it first.
    first = (placed.where("node != centre.node").groupBy("node")
             .agg(F.slice(F.sort_array(F.collect_set("centre"), asc=False), 1, FIRST_LINKS).alias("c"))
             .select("node", F.explode("c.node").alias("centre")))

    wanted = join_bounded(signed, company.select("node"), "node")
    sets = settled(join_bounded(texts, wanted.select("key"), "key", "left_semi")
                   .mapInPandas(_shingle_sets, "key binary, shingles array<int>")
                   .groupBy("key").agg(F.first("shingles").alias("shingles"))
                   .join(wanted, "key").select("node", "shingles", "sketch", "bands"), "shingles")
    links = settled(_similar(first.select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(),
        sets), "similar")
    labels = connected(links)

    # Buckets that hold several classes: all but the largest class meet the others there.
    classed = (placed.select("bucket", "node").join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    largest = (classed.groupBy("bucket", "label").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("largest"),
                                      F.count("*").alias("classes")).where("classes > 1"))
    split = settled(classed.join(largest, "bucket")
                    .join(sets.select("node", "sketch", "bands"), "node"), "split-buckets")
    rest = (split.where("label != largest").select("bucket", F.col("node").alias("a"),
                                                   F.col("label").alias("own"),
                                                   F.col("sketch").alias("own_sketch"),
                                                   F.col("bands").alias("own_bands"))
            .join(split.select("bucket", F.col("node").alias("b"), "label", "largest", "sketch", "bands"),
                  "bucket")
            .where("own != label and (a < b or label = largest)")
            .where(_differing("own_sketch", "sketch") <= MOST_DIFFERENT)
            # Of all buckets that two texts share, one makes the pair.
            .where(F.col("bucket") == F.array_min(F.array_intersect("own_bands", "bands")))
            .select("a", "b"))
    more = settled(_similar(rest, sets), "similar-rest")
    if more.limit(1).count():
        labels = connected(links.unionByName(more))
    return labels.join(signed.select("key", "node"), "node").select("key", "label")


def near_duplicates(documents: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``class_id``, ``class_key``, ``class_size``, ``is_first`` and ``repeats`` to every row.

    Rows of a class have equal or near-duplicate texts. ``class_id`` is the least ``identity`` in it,
    and ``is_first`` marks the row that has it. If the table repeats that row, all ``repeats`` of it
    are marked; of different texts that share the least identity, one is. Empty texts equal each
    other. A null text is a class of its own.
    Classes may share a ``class_id`` where identities are null or used twice; ``class_key``, the hash of
    the text that was chosen as first, is theirs alone. It is null for null texts.
    Columns that have these names already are replaced.
    """
    documents = documents.drop("class_id", "class_key", "class_size", "is_first", "repeats")
    keyed = documents.withColumn("__key", F.unhex(F.md5(text)))
    labels = duplicate_classes(keyed.where(F.col(text).isNotNull())
                               .select(F.col("__key").alias("key"), F.col(text).alias("text")))
    copies = (keyed.where(F.col("__key").isNotNull()).groupBy("__key", F.col(identity).alias("__id"))
              .agg(F.count("*").alias("n")).groupBy("__key")
              .agg(F.min("__id").alias("least"), F.sum("n").alias("n"),
                   F.coalesce(F.min_by("n", "__id"), F.sum("n")).alias("repeats")))
    named = settled(
        copies.join(labels.withColumnRenamed("key", "__key"), "__key", "left").withColumn(
            "class", F.coalesce(F.col("label").cast("string").cast("binary"), "__key")), "texts")
    classes = named.groupBy("class").agg(
        F.min("least").alias("class_id"), F.sum("n").alias("class_size"),
        F.min_by("__key", F.struct(F.col("least").isNull(), "least", "__key")).alias("__chosen"))
    of_text = named.join(classes, "class").select("__key", "class_id", "class_size", "repeats",
                                                  "__chosen")
    alone = F.col("__key").isNull()  # null texts have no key
    return keyed.join(of_text, "__key", "left").select(
        *(F.col(f"`{c}`") for c in documents.columns),
        F.when(alone, F.col(identity)).otherwise(F.col("class_id")).alias("class_id"),
        F.lower(F.hex("__chosen")).alias("class_key"),
        F.when(alone, 1).otherwise(F.col("class_size")).alias("class_size"),
        (alone | ((F.col("__key") == F.col("__chosen"))
                  & F.col(identity).eqNullSafe(F.col("class_id")))).alias("is_first"),
        F.when(alone, 1).otherwise(F.col("repeats")).alias("repeats"))
