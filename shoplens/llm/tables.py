"""Joins and stored intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.sinks import new_work_dir, write_table

#: Rows of a joined side up to which it is sent to every executor (a few columns each).
BROADCAST_ROWS = 2_000_000


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    Cuts the lineage; the rows survive lost executors.
    """
    path = new_work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_bounded(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                 rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a side of narrow rows without moving the large side where the small one is counted to
    be small enough to broadcast; otherwise as a shuffled join with the same result."""
    fits = small.limit(rows + 1).count() <= rows
    return large.join(F.broadcast(small) if fits else small, on, how)


#: Rows of one group that are put in order by one task.
ORDERED_ROWS = 5_000


def key_of(*columns: str | Column) -> Column:
    """A 64-bit key of several columns in which null is a value like any other."""
    return F.xxhash64(*(F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                                   F.lit("\0null")) for c in columns))


def number_within(rows: DataFrame, group: str, order: str, into: str = "position") -> DataFrame:
    """Number the rows of each group from 0 in the order of a 64-bit hash column.

    Groups of any size are spread over tasks: a group of more than ``ORDERED_ROWS`` rows is cut
    into ranges of the hash, whose sizes give the first number of each range. Rows with the same
    hash take their numbers in any order. ``group`` and ``order`` are non-null long columns.
    """
    # From the least long to the greatest, as rows are ordered within a range too.
    share = F.shiftrightunsigned(F.col(order).bitwiseXOR(F.lit(-(1 << 63))), 11) / F.lit(float(1 << 53))
    large = (rows.groupBy(group).agg(F.ceil(F.count("*") / ORDERED_ROWS).alias("__ranges"))
             .where("__ranges > 1"))
    ranged = (join_bounded(rows, large, group, "left")
              .withColumn("__range", F.coalesce(F.floor(share * F.col("__ranges")), F.lit(0))))
    before = (ranged.where("__ranges > 1").groupBy(group, "__range").agg(F.count("*").alias("__n"))
              .withColumn("__before", F.sum("__n").over(
                  Window.partitionBy(group).orderBy("__range")) - F.col("__n"))
              .select(group, "__range", "__before"))
    own = F.row_number().over(Window.partitionBy(group, "__range").orderBy(order))
    return (join_bounded(ranged, before, [group, "__range"], "left")
            .withColumn(into, F.coalesce("__before", F.lit(0)) + own - 1)
            .drop("__ranges", "__range", "__before"))
