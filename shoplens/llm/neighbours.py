"""Nearest neighbours of vectors by several shifted space-filling curves.

Each curve orders all vectors by the Hilbert index of a random projection with a random shift. Close
vectors tend to be close on at least one of the curves. Every curve is cut into blocks of equal row
counts; a query is compared with the vectors of its own block and of ``REACH`` blocks on either
side, and the results of all curves are merged and ranked by their exact distance.

The share of vectors that a query meets is fixed by the constants below, so that recall stays alike
when the table grows. They are set for vectors without structure, where neighbours lie in all
directions; clustered vectors need less.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import settled

#: Curves, dimensions of their projections, and bits per dimension.
CURVES, DIMENSIONS, BITS = 8, 8, 5
#: Blocks per curve, and blocks on either side of a query's own that it is compared with.
BLOCKS, REACH = 32, 3
#: Fewer vectors than this per block are not worth a curve; small tables get fewer blocks.
LEAST_BLOCK = 64
#: Vectors of a block that one task compares at a time.
GROUP_ROWS = 20_000
#: Vectors from which the cuts between blocks are taken; all vectors are placed by them.
SAMPLE_ROWS = 20_000


def hilbert_keys(axes: np.ndarray, bits: int) -> np.ndarray:
    """Hilbert index of rows of integer coordinates of ``bits`` bits each."""
    x = axes.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> b & 1).astype(bool)
            exchanged = np.where(is_set, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(is_set, low, exchanged)
            if axis:
                x[axis] ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for b in range(1, bits):
        flips ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flips
    key = np.zeros_like(flips)
    for b in range(bits - 1, -1, -1):
        for own in x:
            key = key << 1 | own >> b & 1
    return key


class Curves:
    """Projections, shifts and block cuts of all curves, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = min(DIMENSIONS, sample.shape[1])
        self.centre, self.blocks = sample.mean(0), int(np.clip(rows // LEAST_BLOCK, 1, BLOCKS))
        self.axes = [np.linalg.qr(rng.normal(size=(sample.shape[1], width)))[0] for _ in range(CURVES)]
        self.shifts = rng.random((CURVES, width))
        spread = np.abs(sample - self.centre).max() * np.sqrt(sample.shape[1])
        self.scale = [max(float(np.abs((sample - self.centre) @ a).max()), spread * 1e-9, 1e-300)
                      for a in self.axes]
        at = np.arange(1, self.blocks) / self.blocks
        self.cuts = [np.quantile(self.keys(sample, c), at, method="nearest") for c in range(CURVES)]

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        inside = ((vectors - self.centre) @ self.axes[curve] / self.scale[curve] + 1) / 4
        cells = (inside + self.shifts[curve] / 2) * (1 << BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)

    def block(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), "right")


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` of each query by exact distance, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the first k + 1 can be among the nearest.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.lexsort((np.arange(len(ids)), same.ravel()))
    begins = np.flatnonzero(np.diff(same.ravel()[by_vector], prepend=-1))
    turn = np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids))))
    keep = np.sort(by_vector[turn <= k])
    ids, vectors = ids[keep], vectors[keep]
    squares = (vectors ** 2).sum(1)
    out = []
    for query, own in zip(queries, query_ids, strict=True):
        rough = squares - 2 * (vectors @ query)
        rough[ids == own] = np.inf
        limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        slack = 1e-9 * (1 + squares.max() + query @ query)
        near = np.flatnonzero((rough <= limit + slack) & (ids != own))
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest of ``vectors`` but itself, by Euclidean distance.

    Both have ``vec_id`` (long) and ``embedding`` (array of numbers). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the distance; ties go to the smaller id, and a query with fewer
    than ``k`` candidates gets them all. Rows with a null id, and vectors that are null, empty, zero,
    of another length than most, or hold null or non-finite components take no part. A repeated id
    counts once, with its smallest vector. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = (F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                 & F.exists(values, lambda v: v != 0))
        return (df.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
                .groupBy("vec_id").agg(F.min(values).alias("embedding")))

    clean = settled(usable(vectors), "vectors")
    sizes = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).limit(0)
    width, rows = sizes["n"], sizes["count"]
    clean = clean.where(F.size("embedding") == width)
    sample = clean.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE_ROWS).toArrow().to_pandas()
    curves = clean.sparkSession.sparkContext.broadcast(Curves(np.stack(sample["embedding"]), rows))
    parts = max(1, -(-rows // (curves.value.blocks * GROUP_ROWS)))

    def place(reach: int):
        """Copies of each vector for the blocks of every curve that are up to ``reach`` away."""
        def run(batches):
            for batch in batches:
                if not len(batch):
                    continue
                x, ids, c = np.stack(batch["embedding"]), batch["vec_id"].to_numpy(), curves.value
                for curve in range(CURVES if c.blocks > 2 * REACH + 1 else 1):
                    own = c.block(x, curve)
                    for step in range(-reach, reach + 1):
                        # Windows at the ends of a curve reach further on the other side.
                        middle = np.clip(own, reach, max(reach, c.blocks - 1 - reach))
                        at = middle + step
                        for part in range(parts) if reach else (None,):
                            fits = np.flatnonzero(at < c.blocks)
                            if not len(fits):
                                continue
                            yield pd.DataFrame({
                                "curve": curve, "block": at[fits],
                                "part": ids[fits] % parts if part is None else part,
                                "vec_id": ids[fits], "embedding": list(x[fits])})
        return run

    where = "curve int, block int, part int, vec_id long, embedding array<double>"
    group = ("curve", "block", "part")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(np.stack(right["embedding"]), right["vec_id"].to_numpy(),
                       np.stack(left["embedding"]), left["vec_id"].to_numpy(), k)

    asked = usable(queries).where(F.size("embedding") == width)
    found = (clean.mapInPandas(place(0), where).groupBy(*group)
             .cogroup(asked.mapInPandas(place(REACH), where).groupBy(*group))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
