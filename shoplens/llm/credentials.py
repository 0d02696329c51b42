"""Credentials in texts, told apart from widely copied examples by who owns them.

Patterns find candidates in every text. A candidate's hash is then counted over the whole corpus by
distinct owners and repositories: a value that many owners carry is a documented example or
boilerplate, while one that only its owner has, and that looks random enough to be live, is a
credential that must go. Ownership also decides over *opaque* strings that no pattern vouches for:
they are reported only where they are one owner's alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, the group that holds the secret, that group's least size."""

    name: str
    pattern: str
    group: int
    least: int


#: Kinds that are always reported, in the order in which spans of equal start are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long strings of mixed letters and digits, reported only if they are one owner's and look live.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_=.@-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])"
                        r"[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_=.@-])", 0, 20)

#: Distinct owners from which a value counts as copied rather than owned.
COPIED_OWNERS = 3
#: Least distinct characters of a value that looks live.
LIVE_CHARACTERS = 8
#: Parts of texts that are placed at a time when positions are summed up.
BLOCK = 256


def _place_block(parts: Column, start: Column) -> Column:
    """Struct of the position after the last part, and the parts with their start and end."""
    first = F.struct(start.alias("at"), F.array().cast(
        "array<struct<start:long,end:long,value:string>>").alias("out"))
    return F.aggregate(parts, first, lambda acc, p: F.struct(
        (acc["at"] + p["gap"] + p["size"]).alias("at"),
        F.concat(acc["out"], F.array(F.struct(
            (acc["at"] + p["gap"]).alias("start"),
            (acc["at"] + p["gap"] + p["size"]).alias("end"),
            p["value"].alias("value")))).alias("out")))


def matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``end`` in characters, and the ``value``.

    Positions are sums of the sizes of the matches and of the text between them. They are summed in
    blocks, so that the work stays in proportion to the number of matches.
    """
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    between = F.split(text, kind.pattern, -1)
    parts = F.transform(F.arrays_zip(whole.alias("whole"), value.alias("value"),
                                     F.slice(between, 1, F.size(whole)).alias("between")),
                        lambda m: F.struct(F.length(m["between"]).cast("long").alias("gap"),
                                           F.length(m["whole"]).cast("long").alias("size"),
                                           m["value"].alias("value")))

    def placed(parts: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
            "array<array<struct<start:long,end:long,value:string>>>").alias("out"))
        spans = F.aggregate(
            blocks, first,
            lambda acc, b: F.transform(
                F.array(_place_block(F.slice(parts, b * BLOCK + 1, BLOCK), acc["at"])),
                lambda x: F.struct(x["at"].alias("at"),
                                   F.concat(acc["out"], F.array(x["out"])).alias("out")))[0],
            lambda acc: F.flatten(acc["out"]))
        return F.filter(spans, lambda m: F.length(m["value"]) >= kind.least)

    none = F.array().cast("array<struct<start:long,end:long,value:string>>")
    return F.when(F.regexp_like(text, F.lit(kind.pattern)),
                  F.transform(F.array(parts), placed)[0]).otherwise(none)


def looks_live(value: Column) -> Column:
    """Whether a value is random enough to be in use: letters and digits, many of them distinct."""
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= LIVE_CHARACTERS))


def find_credentials(texts: DataFrame, owner: Column, repository: Column,
                     text: str = "text") -> DataFrame:
    """Add ``findings`` to every row: an array of ``start``, ``end`` (characters, end exclusive),
    ``rank`` (place of the kind), ``kind``, ``owners``, ``repositories`` and ``live``, by start.

    ``owners`` and ``repositories`` count those that carry the same value anywhere in ``texts``; a
    null owner or repository counts as one more. ``live`` marks values of fewer than
    ``COPIED_OWNERS`` owners that look random. Null and empty texts have no findings; repeated rows
    are each reported but count once. The text column is dropped and ``findings`` replaced if it is
    there already; other columns stay.
    """
    kinds = (*KINDS, OPAQUE)

    def named(rank: int, kind: Kind) -> Column:
        return F.transform(F.col(f"__{kind.name}"), lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"), F.xxhash64(m["value"]).alias("hash"),
            looks_live(m["value"]).alias("random")))

    found = F.flatten(F.array(*(named(i, k) for i, k in enumerate(kinds))))
    scanned = texts.withColumns({f"__{k.name}": matches(F.col(text), k) for k in kinds})
    # A string that another kind already reports ends where that finding ends.
    reported = F.flatten(F.array(*(F.col(f"__{k.name}")["end"] for k in KINDS)))
    scanned = scanned.withColumn("__new", F.array_except(F.col(f"__{OPAQUE.name}")["end"], reported))
    scanned = scanned.withColumn(f"__{OPAQUE.name}", F.filter(
        F.col(f"__{OPAQUE.name}"), lambda m: F.array_contains(F.col("__new"), m["end"])))
    # Stored once: the texts are scanned a single time, and the row numbers stay what they are.
    rows = settled(scanned.select(
        *(c for c in texts.columns if c not in (text, "findings")),
        F.monotonically_increasing_id().alias("__row"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("__owner"),
        F.coalesce(F.xxhash64(repository.cast("string")), F.lit(0)).alias("__repository"),
        found.alias("__found")), "credentials")

    candidates = (rows.where(F.size("__found") > 0)
                  .select("__row", "__owner", "__repository", F.explode("__found").alias("f")))
    owned = (candidates.select(F.col("f.hash").alias("hash"), "__owner", "__repository").distinct()
             .groupBy("hash", "__owner").agg(F.count("*").alias("n"))
             .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    live = F.col("f.random") & (F.col("owners") < COPIED_OWNERS)
    judged = (candidates.select("__row", "f", F.col("f.hash").alias("hash")).join(owned, "hash")
              .where((F.col("f.kind") != OPAQUE.name) | live)
              .groupBy("__row").agg(F.sort_array(F.collect_list(F.struct(
                  "f.start", "f.rank", "f.end", "f.kind", "owners", "repositories",
                  live.alias("live")))).alias("findings")))
    empty = F.array().cast(judged.schema["findings"].dataType)
    return (rows.join(judged, "__row", "left")
            .withColumn("findings", F.coalesce("findings", empty))
            .drop("__row", "__owner", "__repository", "__found"))
