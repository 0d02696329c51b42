"""The text operators applied to whole tables of a source folder.

Each function takes a session and the folder that holds the tables, and returns one result row per
document or as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    credentials,
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    neighbours,
    phrases,
    sharding,
    tokens,
    toxicity,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of a document by its id, for held-out accuracy."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the other third is marked
    ``held_out`` and measures the accuracy."""
    documents = table(spark, source_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language.fit_language(spark, documents.where(~held_out))
    found = language.identify_language(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"),
                        F.col("language.score").alias("score"),
                        F.size("language.spans").alias("n_spans"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labelled ones;
    the rest is marked ``held_out`` and measures the accuracy."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(spark, documents.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model, into="score")
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None,
                    limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level vocabulary; it defaults to ``byte_bpe_50k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(table(spark, source_dir, "documents").select("doc_id", "text"),
                                  tokens.PairVocabulary.load(path))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document with their places, and how many of them look live.

    A document's source is its owner, and the document itself stands for a repository.
    """
    documents = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    found = credentials.find_credentials(documents, F.col("source"), F.col("doc_id"))
    base = F.filter("findings", lambda f: f["kind"] != credentials.OPAQUE.name)

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def count(test) -> Column:
        return F.size(F.filter("findings", test)).cast("long")

    def of_kind(name: str) -> Column:
        return count(lambda f: f["kind"] == name)

    return found.select(
        "doc_id",
        *(of_kind(k.name).alias(f"n_{k.name}") for k in credentials.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
        count(lambda f: f["live"]).alias("n_live"),
        count(lambda f: f["owners"] >= credentials.COPIED_OWNERS).alias("n_copied"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources, 1.5 times the corpus."""
    documents = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(
        documents, size=F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), source=F.col("source"),
        identity=F.struct("doc_id", F.crc32("text")), weights=[5, 2, 1], share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, in runs of a curve over source, language and size."""
    documents = table(spark, source_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
    sharded = sharding.shard_rows(
        documents, {"by_source": F.col("source"), "by_lang": F.col("lang"),
                    "by_size": F.floor(4 * F.log2("size"))},
        F.xxhash64("doc_id", "text_crc32"), shards)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    return decontamination.find_leaks(table(spark, source_dir, "documents").select("doc_id", "text"),
                                      table(spark, source_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of equal or near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicates(
        table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the least document that it is linked to."""
    return fingerprints.fingerprint_components(
        table(spark, source_dir, "documents").select("doc_id", "text"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of two or three words in each language."""
    return phrases.fixed_phrases(table(spark, source_dir, "documents").select("text", "lang"))
