"""Customer versions over time: merging the change feed, the version history, membership moves
and the membership a customer held on the day of each purchase.

Versions of a customer are its distinct snapshot rows (time ``updated_at``) and its distinct
changes (time ``changed_at``), ordered by time; at equal times snapshot rows come first, then
changes by ``change_id``. The order is encoded as a struct ``(time, kind, change_id)`` so that the
latest version is a ``max`` aggregate and the history is a window over one customer's versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.normalize import MEMBERSHIP_ORDER
from shoplens.operators import cleaning
from shoplens.operators.profile import money_total

VALUE_COLUMNS = cleaning.CUSTOMER_VALUE_COLUMNS

MERGED_COLUMNS = ("customer_id",) + VALUE_COLUMNS + ("source", "version_time")

HISTORY_COLUMNS = ("customer_id",) + VALUE_COLUMNS + ("valid_from", "valid_to", "is_current")

SNAPSHOT, CHANGE = 0, 1


def _snapshot_versions(customers: DataFrame) -> DataFrame:
    """The rows of a customer table as versions; a merged table's rows may stem from a change."""
    kind = F.lit(SNAPSHOT)
    if "source" in customers.columns:
        kind = F.when(F.col("source") == "change", CHANGE).otherwise(SNAPSHOT)
    return customers.select(
        "customer_id",
        F.col("updated_at").alias("time"),
        kind.alias("kind"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("U").alias("op"),
        *VALUE_COLUMNS,
    )


def _change_versions(updates: DataFrame, cutoff: str | None = None) -> DataFrame:
    changes = updates.dropDuplicates(["change_id"])
    if cutoff is not None:
        changes = changes.filter(F.col("changed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return changes.select(
        "customer_id",
        F.col("changed_at").alias("time"),
        F.lit(CHANGE).alias("kind"),
        "change_id",
        F.upper(F.col("op")).alias("op"),
        *VALUE_COLUMNS,
    )


def _order_key() -> Column:
    return F.struct("time", "kind", F.coalesce(F.col("change_id"), F.lit(-1).cast("bigint")))


def _winners(current: DataFrame, updates: DataFrame, cutoff: str | None) -> DataFrame:
    """Each customer's latest version ``w``, whether it keeps or deletes the customer."""
    candidates = _snapshot_versions(current).unionByName(_change_versions(updates, cutoff))
    return candidates.groupBy("customer_id").agg(
        F.max(F.struct(_order_key().alias("k"), "op", *VALUE_COLUMNS)).alias("w")
    )


def deleted_customers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers whose latest version is a delete: ``customer_id``, once each."""
    winners = _winners(current, updates, None).filter(F.col("w.op") == "D")
    return winners.select(cleaning.normalize_customer_id("customer_id").alias("customer_id")).distinct()


def merge_customer_changes(current: DataFrame, updates: DataFrame, cutoff: str | None = None,
                           as_of: str = cleaning.DEFAULT_AS_OF) -> DataFrame:
    """Upsert and delete customers of the change feed into the customer table.

    ``current`` has ``customer_id``, the value columns and ``updated_at`` (the raw snapshot, the
    clean customer table, or a previous merge result renamed accordingly). The candidate with the
    greatest (time, change over snapshot, change_id) wins; a winning delete removes the customer.
    The winner is a ``max`` aggregate, so merging the same changes again gives the same table.
    """
    merged = _winners(current, updates, cutoff).filter(F.col("w.op") != "D").select(
        "customer_id",
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.when(F.col("w.k.kind") == CHANGE, "change").otherwise("snapshot").alias("source"),
        F.col("w.k.time").alias("version_time"),
    )
    return cleaning.normalize_customer_values(merged, as_of).select(*MERGED_COLUMNS)


def merged_as_current(merged: DataFrame) -> DataFrame:
    """A merge result in the shape :func:`merge_customer_changes` takes as ``current``."""
    return merged.select("customer_id", *VALUE_COLUMNS, F.col("version_time").alias("updated_at"), "source")


def customer_history(customers: DataFrame, updates: DataFrame,
                     as_of: str = cleaning.DEFAULT_AS_OF) -> DataFrame:
    """Each customer's versions with validity intervals ``[valid_from, valid_to)``.

    A delete ends the previous version and starts none; a version whose successor has the same
    time is dropped. The window runs over one customer's versions only.
    """
    snapshots = _snapshot_versions(customers.dropDuplicates(["customer_id", "updated_at"]))
    versions = snapshots.unionByName(_change_versions(updates))
    w = Window.partitionBy("customer_id").orderBy("time", "kind", F.coalesce("change_id", F.lit(-1)))
    sequenced = versions.withColumn("valid_to", F.lead("time").over(w))
    kept = sequenced.filter(
        (F.col("op") != "D") & (F.col("valid_to").isNull() | (F.col("valid_to") != F.col("time")))
    )
    out = kept.select(
        "customer_id",
        *VALUE_COLUMNS,
        F.col("time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return cleaning.normalize_customer_values(out, as_of).select(*HISTORY_COLUMNS)


def _level_rank(c: str) -> Column:
    expr = None
    for i, level in enumerate(MEMBERSHIP_ORDER):
        cond = F.col(c) == level
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr


def membership_changes(history: DataFrame) -> DataFrame:
    """Monthly counts of membership moves between adjacent versions, with their direction."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = history.select(
        "customer_id",
        "valid_from",
        F.col("membership_level").alias("to_level"),
        F.lag("membership_level").over(w).alias("from_level"),
        F.lag("valid_to").over(w).alias("prev_valid_to"),
    )
    moves = pairs.filter(
        (F.col("prev_valid_to") == F.col("valid_from"))
        & F.col("from_level").isNotNull()
        & F.col("to_level").isNotNull()
        & (F.col("from_level") != F.col("to_level"))
    )
    return moves.groupBy(
        F.date_format("valid_from", "yyyy-MM").alias("change_month"), "from_level", "to_level"
    ).agg(F.count(F.lit(1)).alias("change_count")).withColumn(
        "direction", F.when(_level_rank("to_level") > _level_rank("from_level"), "up").otherwise("down")
    )


def revenue_by_membership_at_purchase(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue by the membership level held on the day of each purchase.

    An as-of lookup without pairing purchases and versions: purchase days (one row per customer
    and day) and version starts are merged into one time line per customer; each purchase day
    takes the last version started at or before the start of the next day, unless that version
    had already ended (a delete), or the first version when none started before it.
    """
    days = purchases.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")
    )
    day_events = days.select(
        "customer_id",
        F.date_add("transaction_date", 1).cast("timestamp_ntz").alias("time"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<level:string,valid_to:timestamp_ntz>").alias("version"),
        "n",
        "revenue",
    )
    version_events = history.select(
        "customer_id",
        F.col("valid_from").alias("time"),
        F.lit(0).alias("kind"),
        F.struct(F.col("membership_level").alias("level"), "valid_to").alias("version"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast(days.schema["revenue"].dataType).alias("revenue"),
    )
    timeline = day_events.unionByName(version_events)
    by_customer = Window.partitionBy("customer_id").orderBy("time", "kind")
    before = F.last("version", ignorenulls=True).over(
        by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first = F.first("version", ignorenulls=True).over(
        by_customer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    looked_up = timeline.withColumns({"before": before, "first": first}).filter(F.col("kind") == 1)
    level = (
        F.when(F.col("before").isNull(), F.col("first.level"))
        .when(F.col("before.valid_to").isNull() | (F.col("time") < F.col("before.valid_to")), F.col("before.level"))
    )
    per_customer = looked_up.groupBy("customer_id", level.alias("membership_level")).agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue")
    )
    return per_customer.groupBy("membership_level").agg(
        F.sum("n").alias("transaction_count"),
        F.count(F.lit(1)).alias("buyers"),
        money_total("revenue").alias("total_revenue"),
    )
