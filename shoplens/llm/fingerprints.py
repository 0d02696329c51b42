"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint has 64 bits, each decided by a majority of the text's shingles, so that texts with much in
common differ in few bits. Texts whose fingerprints differ in at most ``MOST_DIFFERENT`` bits are
linked, and linked texts form a component.

The links are found in an index of the distinct fingerprints. Its upper nodes are masked bit patterns:
the open bits of a node are cut into parts, one more than bits may differ, and fingerprints that agree
in a part meet below its pattern. Two linked fingerprints agree in a part at least, so no link is
lost. Nodes with many fingerprints are cut again by their open bits, which bounds every group by the
number of patterns that its last bits allow. Below the last patterns, fingerprints are sorted by their
rank in the Gray code, where neighbours differ in few bits. Runs of them are summed up as the bits that
all have in common, runs of runs likewise. Pairs of runs are searched from the top, and whole runs are
left out as soon as their common bits differ too much.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import connected
from shoplens.llm.ragged import slices
from shoplens.llm.tables import join_bounded, settled

WORDS = re.compile(rb"[^\x20\x09-\x0D]+").findall
#: Words per shingle, and the seed of their hashes.
SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ.
MOST_DIFFERENT = 2
#: Fingerprints of a node from which on it is cut again, and the open bits at which it stays whole.
NODE_SIZE, LAST_BITS = 2_000, 11
#: Children summed up in a node of the Gray order, and pairs of nodes that are looked at together.
CHILDREN, PAIRS = 8, 1 << 19
#: Characters of text whose shingles are held at a time.
SLICE_CHARS = 1_000_000

_ALL = np.uint64(2**64 - 1)


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text; capital letters A to Z count as small ones.

    A text of fewer words than a shingle is one shingle; without words all bits are 0.
    """
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = WORDS(text.encode("utf-8", "surrogatepass").lower())
        joined = (map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE
                  else [b" ".join(words)] if words else [])
        own = [xxhash.xxh64_intdigest(s, SEED) for s in joined]
        sizes[i] = len(own)
        hashes += own
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ends = np.cumsum(sizes)[some]
        ones = np.add.reduceat(bits, ends - sizes[some], axis=0, dtype=np.int64)
        most = (2 * ones > sizes[some, None]).astype(np.uint8)
        out[some] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def _fingerprint(texts: pd.Series) -> pd.Series:
    parts = [fingerprints(run) for _, run in slices(texts.tolist(), SLICE_CHARS)]
    return pd.Series(np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(node: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of codes of the same node that differ in at most ``MOST_DIFFERENT`` bits.

    Codes are ordered by node and Gray rank.
    """
    # Per level: bits that all codes below a tree node share, their values, and the first child.
    levels = [(np.full(len(codes), _ALL), codes, None)]
    while True:
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        place = np.arange(len(node)) - np.repeat(starts, np.diff(np.append(starts, len(node))))
        if not place.any():
            break
        first = np.flatnonzero(place % CHILDREN == 0)
        known, value, _ = levels[-1]
        ones = np.bitwise_and.reduceat(known & value, first)
        zeros = np.bitwise_and.reduceat(known & ~value, first)
        levels.append((ones | zeros, ones, np.append(first, len(node))))
        node = node[first]
    found = []
    roots = np.arange(len(node))
    open_pairs = [(len(levels) - 1, roots, roots)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        known, value, first = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & known[a] & known[b]) <= MOST_DIFFERENT
        a, b = a[near], b[near]
        if level == 0:
            found.append((a[a < b], b[a < b]))
            continue
        width = first[b + 1] - first[b]
        sizes = (first[a + 1] - first[a]) * width
        most = max(1, PAIRS // CHILDREN**2)
        for start in range(0, len(a), most):
            part = slice(start, start + most)
            pair = np.repeat(np.arange(len(sizes[part])), sizes[part])
            turn = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
            x = first[a[part]][pair] + turn // width[part][pair]
            y = first[b[part]][pair] + turn % width[part][pair]
            open_pairs.append((level - 1, x[x <= y], y[x <= y]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The first place that each place is linked to, over any number of links."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _link(batches):
    """Links that hold together what is linked in each node; rows come sorted by node.

    A node's last rows wait for the next batch.
    """
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        node = waiting["node"].to_numpy()
        whole = np.searchsorted(node, node[-1]) if len(node) else 0
        if whole:
            yield _links(waiting[:whole])
            waiting = waiting[whole:]
    if waiting is not None and len(waiting):
        yield _links(waiting)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    node, codes = rows["node"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
    order = np.lexsort((gray_rank(codes), node))
    codes = codes[order]
    a, b = linked_pairs(node[order], codes)
    root = _spanning(a, b, len(codes))
    other = np.flatnonzero(root != np.arange(len(codes)))
    return pd.DataFrame({"a": codes[root[other]].view(np.int64), "b": codes[other].view(np.int64)})


def _cut(paths: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """The bits that each part of each path closes, as signed masks, and the bits then left open."""
    parts, masks, left = MOST_DIFFERENT + 1, [], []
    for bits in paths:
        for part in range(parts):
            closed = bits[part * len(bits) // parts:(part + 1) * len(bits) // parts]
            mask = sum(1 << bit for bit in closed)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
            left.append([bit for bit in bits if bit not in closed])
    return masks, left


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints of a column ``code`` (long).

    They hold every component of linked fingerprints together, without naming all of its links.
    """
    parts, leaves = MOST_DIFFERENT + 1, None
    # Nodes of one path have the same open bits.
    rows, paths = codes.select("code", F.lit(0).cast("long").alias("node"), F.lit(0).alias("path")), [[*range(64)]]
    while True:
        masks, paths = _cut(paths)
        below = rows.select("code", "node", (F.col("path") * parts).alias("path"), F.posexplode(F.slice(
            F.array(*map(F.lit, masks)).cast("array<long>"), F.col("path") * parts + 1, F.lit(parts))).alias("part", "mask"))
        below = below.select("code", (F.col("path") + F.col("part")).alias("path"), F.xxhash64(
            "node", "part", F.col("code").bitwiseAND(F.col("mask"))).alias("node"))
        sizes = below.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        shared = settled(join_bounded(below, sizes, "node"), "index-nodes")
        last = max(map(len, paths)) <= LAST_BITS
        whole = shared if last else shared.where(F.col("n") <= NODE_SIZE)
        leaves = whole if leaves is None else leaves.unionByName(whole)
        rows = shared.where(F.col("n") > NODE_SIZE)
        if last or not rows.limit(1).count():
            break
    return (leaves.select("node", "code").repartition("node").sortWithinPartitions("node")
            .mapInPandas(_link, "a long, b long").distinct())


def fingerprint_components(documents: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of all rows but the text, with ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``.

    ``component_id`` is the least ``identity`` among the rows that can be reached over links. Null texts,
    empty ones and those without words have the fingerprint 0, which is linked like any other. Equal
    rows get equal results. A null identity is only returned where a component has no other. Columns that
    have these names already are replaced.
    """
    kept = [c for c in documents.columns if c not in (text, "fingerprint", "component_id")]
    coded = settled(documents.select(*(F.col(f"`{c}`") for c in kept), F.pandas_udf(_fingerprint, "long")(
        F.col(text)).alias("__code")), "fingerprints")
    least = settled(coded.groupBy("__code").agg(F.min(F.col(f"`{identity}`")).alias("__least")), "codes")
    labels = connected(fingerprint_links(least.select(F.col("__code").alias("code"))))
    named = (least.join(labels.withColumnRenamed("node", "__code"), "__code", "left")
             .withColumn("label", F.coalesce("label", "__code")))
    components = named.groupBy("label").agg(F.min("__least").alias("component_id"))
    of_code = settled(named.join(components, "label").select("__code", "component_id"), "components")
    return join_bounded(coded, of_code, "__code").select(
        *(F.col(f"`{c}`") for c in kept),
        F.lower(F.lpad(F.hex("__code"), 16, "0")).alias("fingerprint"), "component_id")
