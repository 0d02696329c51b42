"""Table sinks and the shared work folder.

Jobs write their tables as Parquet folders. Intermediate results that must survive the loss of
an executor are cut from their lineage with a reliable ``checkpoint()`` or a written table in the
shared folder that the session names in ``spark.checkpoint.dir``. The folder is read from the
session; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered on the SparkContext.

    A cluster session must name one in ``spark.checkpoint.dir``; a local session without it gets
    a new folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run of a job."""
    return path_join(checkpoint_root(spark), "shoplens", f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new table under the shared checkpoint root, and read from there.

    For results that several passes read: they load only the columns they need, and none repeats the work.
    """
    path = path_join(new_work_dir(df.sparkSession, name), "table")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder.

    ``mode="overwrite"`` replaces the folder. Jobs use it only on folders they created in the
    same run; callers may pass it for folders they own.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Store ``df`` as a new catalog table in buckets of ``key``, one file each, sorted by it.

    Joins and aggregations by ``key`` of tables with equally many buckets then need no shuffle.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so that remote stores work too."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in the same run."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new small file; fails if it exists. Used as a commit marker."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def path_join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
