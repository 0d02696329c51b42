"""Shards of equal row counts that readers can skip by any of several columns.

Each metadata column is quantised into bands of about equal row counts. The bands are the axes of
a grid whose cells a Hilbert curve visits so that neighbours on the curve are neighbours on every
axis. Rows in curve order are cut into runs; each run covers a small box of the grid, so Parquet's
minima and maxima let a reader skip most files for a filter on any of the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import join_bounded, key_of, number_within

#: Bits per axis: 32 bands.
BITS = 5


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell with the given coordinates of ``bits`` bits each.

    Works from the highest bit down. Per bit and axis the lower bits of the first axis are inverted
    or exchanged with those of that axis, which turns the sub-cube into the curve's base position;
    a Gray code then orders the corners.
    """
    n = len(axes)
    at = F.array(*(a.cast("long") for a in axes))

    def exchange(x: Column, step: Column) -> Column:
        axis = F.pmod(step, F.lit(n)).cast("int")
        bit = F.element_at(F.array(*(F.lit(1 << b) for b in reversed(range(1, bits)))),
                           (F.floor(step / n) + 1).cast("int")).cast("long")
        low = bit - 1
        own = F.get(x, axis)
        is_set = own.bitwiseAND(bit) > 0
        differing = x[0].bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: (
            F.when(is_set & (i == 0), v.bitwiseXOR(low))
            .when(~is_set & ((i == 0) | (i == axis)) & (axis != 0), v.bitwiseXOR(differing))
            .otherwise(v)))

    turned = F.aggregate(F.sequence(F.lit(0), F.lit(n * (bits - 1) - 1)), at, exchange)

    def gray(x: Column) -> Column:
        out = [x[0]]
        for i in range(1, n):
            out.append(out[-1].bitwiseXOR(x[i]))
        return F.array(*out)

    def fold_down(x: Column) -> Column:
        flips = F.lit(0).cast("long")
        for b in range(1, bits):
            flips = flips.bitwiseXOR(F.when(x[n - 1].bitwiseAND(F.lit(1 << b)) > 0, (1 << b) - 1)
                                     .otherwise(0))
        return F.transform(F.array(flips), lambda f: F.transform(x, lambda v: v.bitwiseXOR(f)))[0]

    def interleave(x: Column) -> Column:
        index = F.lit(0).cast("long")
        for b in range(bits):
            for i in range(n):
                digit = F.shiftright(x[i], b).bitwiseAND(F.lit(1))
                index = index + F.shiftleft(digit, b * n + n - 1 - i)
        return index

    for step in (gray, fold_down, interleave):
        turned = F.transform(F.array(turned), step)[0]
    return turned


def shard_rows(rows: DataFrame, axes: dict[str, Column], identity: Column, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    ``axes`` names the values to prune by: columns of few distinct values, or values rounded to
    few. A null is a value of its own, before all others. ``identity`` is a 64-bit hash that orders
    rows of one cell; rows that share it too are interchangeable. Shards differ by at most one row;
    with fewer rows than shards, some stay empty.
    """
    names = list(axes)
    keyed = rows.withColumn("__cell", key_of(*axes.values())).withColumn("__order", identity)
    cells = keyed.groupBy("__cell").agg(*(F.first(c).alias(n) for n, c in axes.items()),
                                        F.count("*").alias("__n"))
    # One row per combination of axis values: bands and first positions are sums over these.
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("__n").over(everything)
    for name in names:
        up_to = F.sum("__n").over(everything.orderBy(F.col(name).asc_nulls_first())
                                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        own = F.sum("__n").over(Window.partitionBy(name))
        cells = cells.withColumn(f"__band_{name}", F.floor((up_to - own) * (1 << BITS) / total))
    cells = cells.withColumn("__curve", hilbert_index([F.col(f"__band_{n}") for n in names]))
    first = F.sum("__n").over(everything.orderBy("__curve", "__cell")) - F.col("__n")
    cells = cells.select("__cell", first.alias("__first"), total.alias("__total"))

    placed = number_within(join_bounded(keyed, cells, "__cell"), "__cell", "__order", "__position")
    at = F.col("__first") + F.col("__position")
    shard = F.expr(f"(__first + __position) * {int(shards)} div __total")
    begins = F.expr(f"(shard * __total + {int(shards) - 1}) div {int(shards)}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (at - begins).cast("long"))
            .drop("__cell", "__order", "__first", "__total", "__position"))


def in_curve_order(sharded: DataFrame, files: int | None = None) -> DataFrame:
    """The rows dealt to tasks along the curve and sorted, so that each file written holds one stretch.

    Readers that filter by an axis then skip the files, and the parts of files, of other stretches. Shards
    of any size are cut into as many stretches as tasks: ``files``, or as many as adaptive execution finds
    right for the size of the rows.
    """
    order = ("shard", "slot")
    ranged = sharded.repartitionByRange(files, *order) if files else sharded.repartitionByRange(*order)
    return ranged.sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, with files in slot order."""
    in_curve_order(sharded).write.partitionBy("shard").parquet(path)
