"""Benchmark items in training texts, also with other numbers, names and units.

Texts and items are reduced to templates: numbers, names and units become typed placeholders that
keep their value. Windows of template words are joined by hash, with the values and without. Around
aligned windows, words that agree without a break form passages. A long enough passage counts as a leak
if its placeholders were filled consistently: the same value of the item always stands for the same
value of the text and the other way round. Texts that only share a sentence pattern fail that test, and
so do texts that only share scattered words with an item.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import join_bounded, key_of, settled

#: Template words per window. Items give a window at every word, texts at every ``STRIDE``-th, so
#: that any common passage of ``WINDOW + STRIDE - 1`` words has a window in common. Shorter items are
#: looked up as a whole at every word of the texts; only their very words tell them from others.
WINDOW, STRIDE = 8, 4
#: Least words that a text has in common with an item to count as a leak, unless it is the whole item.
LEAST_WORDS = 12
#: Least words that are no placeholders in a window that is looked up without its values.
LEAST_PLAIN = 5

#: Units of measure and currencies, as they follow numbers.
UNITS = ("mm|cm|m|km|inch|inches|feet|foot|ft|yards?|miles?|mg|g|kg|tons?|tonnes?|ounces?|oz|pounds?|"
         "lbs?|ml|cl|l|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
         "km/h|mph|percent|dollars?|cents?|euros?|usd|eur|degrees?|watts?|kw|mb|gb|tb")
#: Marks before the values of placeholders, from Unicode's private range.
NUMBER, NAME, UNIT = "", "", ""


def _marked(text: Column) -> Column:
    """Lower-case text with marks for names, numbers and units, followed by their values.

    Names are capitalised words inside a sentence.
    """
    named = F.lower(F.regexp_replace(
        text, r"\p{Lu}(?<=[\p{L}\p{N},;:] .)\p{Ll}[\p{L}\p{M}]*+", NAME + "$0"))
    numbers = F.regexp_replace(named, r"\p{N}+(?:[.,:/]\p{N}+)*", f" {NUMBER}$0 ")
    return F.when(named.rlike(r"\p{N}"), F.regexp_replace(
        numbers, rf"({NUMBER}\S* ) ?({UNITS})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2 ")).otherwise(named)


def template_words(text: Column) -> Column:
    """Words of a text's template; those of a placeholder are its type's mark and the value.

    Signs between words don't matter.
    """
    return F.regexp_extract_all(_marked(text), F.lit(
        rf"{NUMBER}\p{{N}}+(?:[.,:/]\p{{N}}+)*|[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+"), F.lit(0))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _where(values: Column, test: Callable[[Column], Column]) -> Column:
    """Places of the values that pass a test."""
    return F.filter(F.transform(values, lambda x, i: F.when(test(x), i)), lambda i: i.isNotNull())


def _is_slot(word: Column) -> Column:
    """Whether a template word is a placeholder: it then begins with one of three marks in a row."""
    return word.between(NUMBER, UNIT + "\uffff")


def _bare(word: Column) -> Column:
    return F.when(_is_slot(word), F.substring(word, 2, 1 << 30)).otherwise(word)


def _own_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(_bare(w)))


def _keyed_windows(rows: DataFrame, stride: int, whole: Sequence[int] = ()) -> DataFrame:
    """Hashed windows of the template ``__words`` of each row: ``__hash`` and ``__place``, without the words.

    A window has a hash of its words, and one without the values of its placeholders where enough plain
    words remain. Windows begin at every ``stride``-th word, and also where a placeholder has just been
    left or comes next: so one of any few windows in a row that have enough plain words is among them,
    wherever a passage begins. ``whole`` has further lengths whose words are hashed at every place.

    Every word is hashed once; windows are hashed from these numbers, place by place.
    """
    kinds = F.transform("__words", lambda w: F.xxhash64(F.when(_is_slot(w), F.left(w, F.lit(1))).otherwise(w)))
    rows = rows.withColumns({"__own": _own_hashes(F.col("__words")), "__kinds": kinds}).drop("__words")
    place, size = F.col("__place"), F.size("__own")

    def window(column: str, length: int) -> Column:
        return F.xxhash64(*(F.get(column, place + k) for k in range(length)))

    def is_slot(k: int) -> Column:
        return F.get("__own", place + k) != F.get("__kinds", place + k)

    first = place % stride == 0
    if stride > 1:
        first |= F.coalesce(is_slot(-1), F.lit(False)) | F.coalesce(is_slot(WINDOW), F.lit(False))
    fits = first & (place + WINDOW <= size)
    slots = sum((is_slot(k).cast("int") for k in range(WINDOW)), F.lit(0))
    hashes = [F.when(fits, window("__own", WINDOW)),
              F.when(fits & slots.between(1, WINDOW - LEAST_PLAIN), window("__kinds", WINDOW)),
              *(F.when(place + n <= size, window("__own", n)) for n in whole)]
    placed = rows.where(size > 0).select("*", F.explode(F.sequence(F.lit(0), size - 1)).alias("__place"))
    if not whole:
        placed = placed.where(fits)
    return (placed.withColumn("__hash", F.explode(F.array(*hashes))).where(F.col("__hash").isNotNull())
            .drop("__own", "__kinds"))


def _passages(own: Column, words: Column, shift: Column) -> Column:
    """Passages that an item's words have in common with a text's from the place ``shift`` on.

    These are the runs of words in which only values differ, and the runs of the very same words. A
    single other word between words that agree doesn't end a run of the first kind. A passage counts if
    it is long enough and its placeholders were filled consistently.
    """
    first = F.greatest(shift, F.lit(0))

    def pair(p: Column) -> Column:
        same = F.coalesce(_bare(p["a"]) == _bare(p["b"]), F.lit(False))
        alike = same | F.coalesce(
            _is_slot(p["a"]) & (F.left(p["a"], F.lit(1)) == F.left(p["b"], F.lit(1))), F.lit(False))
        return F.struct(_bare(p["a"]).alias("a"), _bare(p["b"]).alias("b"), _is_slot(p["a"]).alias("slot"),
                        same.alias("same"), alike.alias("alike"))

    def joined(pairs: Column) -> Column:
        """Also marks the words that interrupt a run without ending it."""
        def between(p: Column, i: Column) -> Column:
            around = (F.coalesce(F.get(pairs, i + k)["alike"], F.lit(False)) for k in (-2, -1, 1, 2))
            return p["alike"] | (~p["slot"] & next(around) & next(around) & next(around) & next(around))
        return F.transform(pairs, lambda p, i: p.withField("on", between(p, i)))

    def runs(pairs: Column, field: str) -> Column:
        ends = F.concat(F.array(F.lit(-1)), _where(pairs, lambda p: ~p[field]), F.array(F.size(pairs)))
        return _let(ends, lambda ends: F.transform(ends, lambda end, i: F.struct(
            (first + end + 1).alias("first"), F.filter(
                F.slice(pairs, end + 2, F.coalesce(F.get(ends, i + 1) - end - 1, F.lit(0))),
                lambda p: p["alike"]).alias("pairs"))))

    def counts(passage: Column) -> Column:
        slots = F.filter(passage["pairs"], lambda p: p["slot"])
        enough = F.size(passage["pairs"]) >= F.least(F.lit(LEAST_WORDS), F.size(own))

        def kinds(value: Callable[[Column], Column]) -> Column:
            return F.size(F.array_distinct(F.transform(slots, value)))

        both = kinds(lambda p: F.concat_ws(" ", p["a"], p["b"]))
        return enough & (both == kinds(lambda p: p["a"])) & (both == kinds(lambda p: p["b"]))

    pairs = F.transform(F.arrays_zip(
        F.slice(own, F.greatest(-shift, F.lit(0)) + 1, F.size(own)).alias("a"),
        F.slice(words, first + 1, F.size(own) + F.least(shift, F.lit(0))).alias("b")), pair)
    found = _let(_let(pairs, joined), lambda pairs: F.filter(
        F.concat(runs(pairs, "on"), runs(pairs, "same")), counts))
    return F.transform(found, lambda x: F.struct(
        F.size(x["pairs"]).alias("words"), (-x["first"]).alias("before"),
        F.size(F.filter(x["pairs"], lambda p: p["slot"])).alias("slots"),
        F.exists(x["pairs"], lambda p: ~p["same"]).alias("reworded")))


def find_leaks(texts: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", shortest: int = 1) -> DataFrame:
    """Passages of ``items`` in ``texts``: the columns of the leaking rows of ``texts`` but the text,
    with ``item``, ``first_word`` of the text that belongs to the item, ``words`` in common,
    ``item_share`` of the item's words, ``slots`` (number of placeholders) and ``reworded`` (whether
    any value differs).

    One row per leaking row and item, for its longest passage. Equal rows leak alike. Null and empty
    texts and items never match. An item of a few words leaks wherever a text holds them all in a row,
    which says little if they are common ones: items of fewer than ``shortest`` words are left out.
    Columns of ``texts`` that are named like a result are replaced, but one named ``item`` stays and the
    item's is called ``leaked_`` and that name.
    """
    results = ("first_word", "words", "item_share", "slots", "reworded")
    keys = [c for c in texts.columns if c != text and c not in results]
    identity = key_of(*(F.col(f"`{c}`") for c in keys), F.md5(text))
    named = items.select(F.col(item).alias("__item"), F.col(item_text).alias("__text")).distinct()
    known = settled(named.select("__item", template_words(F.col("__text")).alias("__own"))
                    .where(F.size("__own") >= max(shortest, 1)), "items")
    short = known.where(F.size("__own") < WINDOW + STRIDE - 1)
    lengths = sorted(row[0] for row in short.select(F.size("__own")).distinct().collect())
    item_windows = _keyed_windows(known.where(F.size("__own") >= WINDOW + STRIDE - 1)
                                  .select("__item", F.col("__own").alias("__words")), 1)
    for n in lengths:
        item_windows = item_windows.unionByName(short.where(F.size("__own") == n).select(
            "__item", F.lit(0).alias("__place"),
            F.xxhash64(*(F.get(_own_hashes(F.col("__own")), F.lit(k)) for k in range(n))).alias("__hash")))
    windows = _keyed_windows(texts.select(identity.alias("__row"), template_words(F.col(text)).alias("__words")),
                             STRIDE, lengths)
    aligned = settled(
        join_bounded(windows, item_windows.withColumnRenamed("__place", "__at").distinct(), "__hash")
        .groupBy("__row", "__item")
        .agg(F.collect_set(F.col("__place") - F.col("__at")).alias("__shifts")), "alignments")

    # Only texts with a common window are read again, to compare all words of the alignments.
    best = _let(template_words(F.col(text)), lambda words: F.array_max(F.flatten(F.transform(
        "__shifts", lambda shift: _passages(F.col("__own"), words, shift)))))
    found = (join_bounded(texts.select(*(F.col(f"`{c}`") for c in [*keys, text]), identity.alias("__row")),
                          aligned.join(known, "__item"), "__row")
             .select(*(F.col(f"`{c}`") for c in keys), "__item", "__own",
                     F.explode(F.array_compact(F.array(best))).alias("__best")))
    return found.select(
        *(F.col(f"`{c}`") for c in keys), F.col("__item").alias(item if item not in keys else f"leaked_{item}"),
        (-F.col("__best.before")).alias("first_word"), F.col("__best.words").alias("words"),
        (F.col("__best.words") / F.size("__own")).alias("item_share"),
        F.col("__best.slots").alias("slots"), F.col("__best.reworded").alias("reworded"))
