"""The customer change feed as a stream, merged into the current customer table.

Every micro-batch stores the changes received, exactly once. The current table is the snapshot merged with
all of them, as in :func:`shoplens.operators.history.merge_customer_changes`: the latest version of a
customer wins by its own time, so a change that arrives late or again does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cleaning, history
from shoplens.sources.parts import read_parts, store_part
from shoplens.sources.raw import CUSTOMER_UPDATES_SCHEMA
from shoplens.sources.sinks import path_join
from shoplens.streaming.purchases import run_to_end


def stream_membership_state(spark: SparkSession, raw_customers: DataFrame, feed_dir: str,
                            work_dir: str, as_of: str = cleaning.DEFAULT_AS_OF,
                            files_per_trigger: int = 1) -> DataFrame:
    """Apply every change file now in ``feed_dir``; return the current customer table."""
    store = path_join(work_dir, "received")
    feed = (
        spark.readStream.schema(CUSTOMER_UPDATES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )
    run_to_end(feed, work_dir, lambda batch, number: store_part({"changes": batch}, store, number))
    changes = read_parts(spark, store, "changes", CUSTOMER_UPDATES_SCHEMA)
    return history.merge_customer_changes(cleaning.load_customers(raw_customers, as_of), changes, as_of=as_of)
