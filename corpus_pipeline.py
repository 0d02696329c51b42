"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

``run`` applies the stages in order. Every stage takes the documents that the one before it kept,
stored as a table, and returns documents with the same columns; the last one adds ``shard`` and
``slot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from shoplens.llm.tables import join_bounded, key_of, settled

#: Probability from which a document counts as toxic.
TOXIC = 0.5
#: Words that a benchmark item must have for its texts to be dropped: fewer are found in clean texts too.
LEAST_ITEM_WORDS = 5
#: Weights of the sources in turn, and the words added to one full pass, as a share of the corpus.
SOURCE_WEIGHTS, EXTRA_WORDS = [5, 2, 1], 0.5
SHARDS = 40


def whole(docs: DataFrame) -> Column:
    """All columns as one, so that none is taken for a column that an operator adds."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    model = toxicity.fit_toxicity(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, into="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of equal or near-duplicate texts."""
    classed = near_duplicates.near_duplicates(
        docs.select("doc_id", "text", whole(docs))).where("is_first")
    repeated = classed.where("repeats > 1").dropDuplicates(["class_key"])
    return classed.where("repeats = 1").unionByName(repeated).select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; items of a few words don't count."""
    keyed = docs.withColumn("__row", key_of("doc_id", F.md5("text")))
    leaks = decontamination.find_leaks(keyed.select("__row", "text").withColumnRenamed("__row", "row"),
                                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
                                       shortest=LEAST_ITEM_WORDS)
    rows = settled(leaks.select(F.col("row").alias("__row")).distinct(), "leaks")
    return join_bounded(keyed, rows, "__row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document once, and some twice: the added words are shared out by source weight."""
    mixed = mixing.mix_sources(
        docs.select("doc_id", "text", "source", whole(docs)), size=F.regexp_count("text", F.lit(r"\S+")), source=F.col("source"),
        identity=F.struct("doc_id", F.crc32("text")), weights=SOURCE_WEIGHTS, share=EXTRA_WORDS,
        repeats=1)
    return (mixed.select("document", F.explode(F.sequence(F.lit(0), F.col("copies"))))
            .select("document.*"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and the place in it, in the order in which the files are written, so that readers can
    skip most of them by source, language or length."""
    size = F.floor(4 * F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 16))
    return sharding.in_curve_order(sharding.shard_rows(
        docs, {"by_source": F.col("source"), "by_lang": F.col("lang"), "by_size": size},
        F.xxhash64("doc_id", F.crc32("text")), SHARDS))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("decontamination", drop_leaks), ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
