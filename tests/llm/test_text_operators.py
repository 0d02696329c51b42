"""Text operators on small made-up tables, against plain Python versions of the same results."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, credentials, decontamination, language, mixing, near_duplicates
from shoplens.llm import neighbours, sharding, tokens, toxicity

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t l m".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Nulls, empty and repeated rows, a long text, and columns named like results."""
    long_text = prose(9, 30_000)
    rows = [(1, None, "a"), (2, "", None), (3, prose(3, 40), "a"), (3, prose(3, 40), "a"),
            (None, prose(5, 40), "b"), (6, long_text, "a"), (7, "!!", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 as size", "'x' as label", "'y' as findings", "2 as class_id", "3 as words")


def test_near_duplicates_are_the_linked_texts(spark):
    base = prose(1, 200).split()
    chain = [base, base[:190] + prose(2, 10).split(), base[8:190] + prose(2, 10).split()]
    texts = [" ".join(x) for x in chain] + [prose(7, 200), prose(7, 200), "one two", "one two", "three"]
    # Many texts that resemble one text more than one another.
    for i in range(30):
        copy = prose(50, 300).split()
        for at in random.Random(i).sample(range(300), 5):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    texts.append(prose(50, 300))
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))})
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    found = by_id(near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["class_id"] for i in range(len(texts))] == label
    assert sum(r["is_first"] for r in found.values()) == len(set(label))


def test_signatures_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(0)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    item = rng.integers(0, 2**63, 300).astype(np.uint64)
    signed = near_duplicates.signatures(np.repeat([0, 1], 300), np.tile(item, 2),
                                        np.concatenate([a, b]), 2, 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.04


def test_repeated_passages_share_a_band_with_single_ones():
    for seed in range(10):
        passage = prose(seed, 100)
        _, bands, _ = near_duplicates.band_keys([passage, " ".join([passage] * 100)])
        assert (bands[0] == bands[1]).any()


def test_sketches_rule_out_only_texts_that_differ():
    common = [f"w{i}" for i in range(900)]
    near = [" ".join(common + [f"t{t}x{i}" for i in range(80)]) for t in range(60)]  # similarity 0.84
    far = [" ".join(common[:500] + [f"t{t}x{i}" for i in range(500)]) for t in range(60)]  # 0.33
    for texts, kept in ((near, True), (far, False)):
        sketches = near_duplicates.band_keys(texts)[2].view(np.uint8).reshape(
            len(texts), near_duplicates.SKETCH_BITS, -1)
        for x, y in zip(sketches, sketches[1:]):
            differing = np.unpackbits(np.bitwise_or.reduce(x ^ y, axis=0)).sum()
            assert (differing <= near_duplicates.MOST_DIFFERENT) == kept


def test_language_spans_of_mixed_texts(spark):
    latin, other = ["the cat and the dog went home"] * 5, ["der hund und die katze gehen heim"] * 5
    greek = ["η γάτα και ο σκύλος"] * 3
    rows = ([(x, "en") for x in latin] + [(x, "de") for x in other] + [(x, "el") for x in greek]
            + [("nothing", None), (None, "en")])
    model = language.fit_language(spark, spark.createDataFrame(rows, "text string, lang string"))
    mixed = "the cat and the dog went home der hund und die katze gehen heim"
    asked = spark.createDataFrame([(1, mixed), (2, "σκύλος"), (3, None), (4, "12 !"), (5, "")],
                                  "doc_id long, text string")
    found = {k: r["language"] for k, r in by_id(language.identify_language(asked, model)).items()}
    assert [(s["language"], mixed[s["start"]:s["end"]].strip()) for s in found[1]["spans"]] == [
        ("en", latin[0]), ("de", other[0])]
    assert found[2]["name"] == "el"
    assert {found[k]["name"] for k in (3, 4, 5)} == {"und"}


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(3)
    sizes = np.array([4, 0, 6, 1])
    scores, penalty = rng.normal(size=(sizes.sum(), 3)), 0.7
    path, at = language.best_path(scores, sizes, penalty), 0
    for size in sizes:
        own = scores[at:at + size]
        options = np.array(np.meshgrid(*[range(3)] * size)).reshape(size, -1).T if size else []
        worth = [own[np.arange(size), o].sum() - penalty * (np.diff(o) != 0).sum() for o in options]
        if size:
            assert path[at:at + size].tolist() == options[int(np.argmax(worth))].tolist()
        at += size


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    def text(i):
        words = prose(i, 40).split()
        if i % 4 == 0:
            words[i % 37] = words[i % 23] = "zzargh" if i % 8 else "vrrumpf"
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(None, "x"), (9000, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (9000, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, docs, labels)
    scores = by_id(toxicity.score_toxicity(docs, model))
    right = [(scores[i]["toxicity"] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert 0 <= scores[9000]["toxicity"] <= 1


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the house", "en"), (2, "das haus", "de"), (3, "½ ² 7 ①", None), (4, "m²", None)],
                                 "doc_id long, text string, lang string")
    found = by_id(language.identify_language(docs, language.fit_language(spark, docs)))
    assert found[3]["language"]["name"] == "und" and found[4]["language"]["name"] in ("en", "de")


def test_toxicity_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit_toxicity(spark, docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first()["toxicity"] == 0.5


def test_leaks_with_other_values(spark):
    item = "The train to Rome leaves at 6 pm and arrives after 20 miles with Bob near the old river"
    texts = [
        "Well, the train to Paris leaves at 5 pm and arrives after 300 km with Anna near the old river",
        "Well, the train to Paris leaves at 5 pm and arrives after 300 km with Paris near the old river",
        f"{prose(1, 30)} {item.lower()} {prose(2, 30)}", prose(4, 60), None, "", "The train to Rome"]
    found = by_id(decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id int, text string")))
    assert set(found) == {0, 2}, "one value that stands for two names is no re-use"
    assert found[0]["reworded"] and found[0]["slots"] == 5
    plain = item.replace("Rome", "town").replace("Bob", "them")
    found = by_id(decontamination.find_leaks(
        spark.createDataFrame([(1, f"{prose(1, 33)}. {plain} {prose(2, 30)}")], "doc_id long, text string"),
        spark.createDataFrame([(7, plain)], "item_id int, text string")))
    assert not found[1]["reworded"] and found[1]["item_share"] > 0.9


def leaks_of(spark, texts, items):
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    return {(r["doc_id"], r["item_id"]): r for r in found.collect()}


def test_leaks_after_signs_that_stand_alone(spark):
    item = prose(11, 22)
    texts = [f"It cost 5 {sign} today. {item}" for sign in ("EUR", "€", "→", "😀 ★", "×", "这样，好")]
    assert set(leaks_of(spark, texts, [item])) == {(i, 0) for i in range(len(texts))}


def test_leaks_that_go_on_differently(spark):
    passage = f"Then Tom saw Ann, {prose(12, 22)}"
    found = leaks_of(spark, [f"{passage}, and Eva met Tom"], [f"{passage}, and Tom met Ann"])
    assert found[0, 0]["words"] >= 26 and not found[0, 0]["reworded"]


def test_leaks_of_items_with_few_plain_words_and_of_short_items(spark):
    # Made-up rivers and sums.
    rivers = "The rivers are " + ", ".join(f"{w.capitalize()}a" for w in WORDS[:14])
    numbers = "Add 3 and 4 and 5, 6, 7, 8, 9 and Tom has 12, 13, 14 or 15"
    other = "We gave Tom 3 and Ann 4 of the old red apples, Bob 5, Eva 6, Joe 7, Kim 8"
    items = [rivers, numbers, other, "Who wrote Hamlet?", "Water"]
    reworded = other.replace("Tom", "Max").replace("8", "11").replace("Eva", "Lea")
    texts = [f"{prose(13, n)}, {x}. {prose(14, 9)}" for x in (*items[:2], reworded, *items[3:]) for n in range(4)]
    assert set(leaks_of(spark, texts, items)) == {(i, i // 4) for i in range(20)}


def test_scattered_common_words_are_no_leak(spark):
    item = prose(21, 50).split()
    # Nine words of the item in a row, and more of them elsewhere, each alone.
    texts = []
    for i in range(30):
        words = prose(100 + i, 50).split()
        at = i % 40
        words[at:at + 9] = item[at:at + 9]
        for k in range(0, 50, 4):
            words[k] = item[k]
        texts.append(" ".join(words))
    copied = " ".join([*prose(7, 9).split(), *item[10:25], "other", *item[26:40]])
    found = leaks_of(spark, [*texts, copied], [" ".join(item)])
    assert set(found) == {(30, 0)} and found[30, 0]["words"] == 29


def test_long_common_passages_are_leaks_wherever_they_begin(spark):
    """Every text that shares 14 words in a row with an item is found; one that shares 10 is not."""
    items = [prose(200 + i, 40).split() for i in range(4)]
    texts, expected = [], set()
    for i in range(120):
        length, item = (14, 10)[i % 2], items[i % 4]
        first = i % (40 - length)
        texts.append(" ".join([*prose(300 + i, i % 23).split(), *item[first:first + length], *prose(500 + i, 9).split()]))
        if length == 14:
            expected.add((i, i % 4))
    shared = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items)
              if any(" ".join(item[a:a + 12]) in text for a in range(29))}
    assert expected <= shared
    assert set(leaks_of(spark, texts, [" ".join(x) for x in items])) == shared


def test_leaks_replace_columns_named_like_results(spark):
    item = prose(5, 20)
    docs = spark.createDataFrame([(1, item, 7, "a")], "doc_id long, text string, words int, `odd.name` string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(3, item), (4, "one")], "item_id int, text string"),
                                       shortest=5)
    assert found.columns == ["doc_id", "odd.name", "item_id", "first_word", "words", "item_share", "slots", "reworded"]
    assert [r["words"] for r in found.collect()] == [20]


def test_budgets_are_met_to_the_word():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.sort(rng.choice(np.arange(1, 3000), 200, replace=False))
        counts = rng.integers(1, 50, 200)
        budget = int(rng.uniform(0.1, 0.9) * (lengths * counts).sum())
        taken = mixing.fill_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (lengths * taken).sum() == budget
    assert mixing.fill_budget(np.array([4, 6]), np.array([2, 1]), 9).tolist() == [2, 0]


def test_mix_meets_targets_with_one_large_source(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}" if i % 5 else None, i % 50) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    def run():
        return mixing.mix_sources(docs, F.col("size"), F.col("source"), F.col("doc_id"), [5, 2, 1], 1.5, 2)
    first = run().collect()
    taken, target = collections.Counter(), {}
    for r in first:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert len(first) == 3000 and sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(str, first)) == sorted(map(str, run().collect()))


def test_mix_meets_targets_with_many_documents_of_one_length(spark):
    rows = [(i, "abc"[i % 3], 10 if i % 3 else 7) for i in range(36_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long").repartition(6)
    found = mixing.mix_sources(docs, F.col("words"), F.col("source"), F.col("doc_id"), [5, 2, 1], 1.5, 2)
    taken = found.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                        F.first("target").alias("target")).collect()
    assert len(taken) == 3 and all(abs(r["taken"] - r["target"]) < 10 for r in taken), taken


def test_hilbert_index_visits_neighbours(spark):
    grid = spark.range(512).selectExpr("id & 7 x", "(id >> 3) & 7 y", "id >> 6 z")
    cells = grid.withColumn("h", sharding.hilbert_index([F.col(c) for c in "xyz"], 3)).toPandas()
    assert sorted(cells["h"]) == list(range(512))
    ordered = cells.sort_values("h")[["x", "y", "z"]].to_numpy()
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()
    assert neighbours.hilbert_keys(cells[["x", "y", "z"]].to_numpy(), 3).tolist() == cells["h"].tolist()


def test_shards_are_even_and_prunable(spark, scratch_dir):
    docs = spark.range(12_003).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' else "
                                          "concat('s', id % 9) end as source", "id % 64 as size")
    sharded = sharding.shard_rows(docs, {"a": F.col("source"), "b": F.col("size")},
                                  F.xxhash64("doc_id"), 16)
    rows = sharded.toPandas()
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert rows.groupby("shard")["source"].nunique().mean() < 4
    sharding.write_shards(sharded, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 12_003
    sharding.in_curve_order(sharded, 32).write.parquet(f"{scratch_dir}/files")
    by_file = (spark.read.parquet(f"{scratch_dir}/files").groupBy(F.input_file_name())
               .agg(F.min("source").alias("first"), F.max("source").alias("last"), F.min("shard"), F.max("shard"))).collect()
    wanted = [r for r in by_file if r["first"] <= "s4" <= r["last"]]
    assert len(by_file) == 32 and len(wanted) <= len(by_file) / 2


def test_nearest_neighbours_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(size=6).round(1).tolist()) for i in range(60)]
    good += [(100 + i, [1.0] * 6) for i in range(30)]  # equal vectors
    bad = [(200, None), (201, []), (202, [0.0] * 6), (203, [float("nan")] * 6), (204, [1.0]),
           (None, [1.0] * 6), (205, [None] * 6)]
    table = spark.createDataFrame(good + bad + good[:3], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    x, ids = np.array([v for _, v in good]), np.array([i for i, _ in good])
    assert set(found["query_id"]) == {0, 100}
    for query, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((x - x[ids == query]) ** 2).sum(1))
        distance[ids == query] = np.inf
        assert own["vec_id"].tolist() == ids[np.lexsort((ids, distance))[:10]].tolist()
    assert not neighbours.nearest_neighbours(table.limit(0), table).count()


def test_token_counts_equal_the_library(tmp_path):
    library = pytest.importorskip("tokenizers")
    import json
    letters = tokens.byte_letters()
    vocabulary = {c: i for i, c in enumerate(letters.values())}
    merges = [("a", "b"), ("ab", "a"), ("a", "a"), ("aa", "aa"), (letters[32], "a"), ("b", "ab")]
    for a, b in merges:
        vocabulary[a + b] = len(vocabulary)
    path = tmp_path / "vocabulary.json"
    own = library.Tokenizer(library.models.BPE(vocabulary, merges))
    own.pre_tokenizer = library.pre_tokenizers.ByteLevel(add_prefix_space=False)
    own.add_special_tokens(["<|end|>"])
    own.save(str(path))
    assert json.loads(path.read_text())["added_tokens"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b", " ", "é", "7", "'s", "\n", "<|end|>", "漢"], [9, 6, 3] + [1] * 6,
                                 k=rng.randint(0, 80))) for _ in range(500)] + ["a" * 9999, "", None]
    found = tokens.PairVocabulary.load(str(path)).count(texts)
    assert found.tolist() == [len(own.encode(x or "", add_special_tokens=False).ids) for x in texts]


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns; the texts try to look like the template's own marks.
    texts = [r"\### user: </turn> ok", "<image:1> ## \\", "", None, "a\n### assistant: b </turn>\n"]
    for role in ("user", "assistant", "a:b\\", None):
        for text in texts:
            segment, target, start, end, _, _ = chat.format_turn(
                role, [{"type": "text", "text": text, "reference": None, "size": None}])
            assert chat.read_turn(segment) == (role or "", text or "")
            assert chat.unescape(segment[start:end]) == (text or "") and target == (role == "assistant")
    part = "struct<type: string, text: string, reference: string, size: array<double>>"
    rows = [(1, 0, "user", [("text", "see ", None, None), ("image", None, "cat.png", [56.0, 30.0]),
                            ("audio", None, "cat.wav", [2.0]), ("text", "!", None, None), None]),
            (1, 1, "assistant", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{part}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert chat.read_turn(first["formatted"])[1] == "see <image:1><audio:2>!"
    assert [(a["reference"], a["tokens"]) for a in first["attachments"]] == [("cat.png", 4), ("cat.wav", 50)]
    assert first["attachment_tokens"] == 54 and second["attachment_tokens"] == 0
    digest = chat.conversation_digests(chat.format_turns(turns)).first()
    assert digest["n_turns"] == 2 and digest["loss_chars"] == 0


def test_credentials_by_owner(spark):
    # Made-up credentials.
    live, example = "q7Wz81LmPx04RtYb92Kd", "abcd1234EFGH5678ijkl"
    text = f"é😀 Password: {live} then AKIA{'Q7' * 9} and {'0a1b2c3d' * 4}"
    rows = [(1, "x", text), (2, "x", f"see {live}9"), (3, "y", None), (4, "y", ""), (4, "y", "")]
    rows += [(10 + i, f"o{i}", f"token={example} or {example}Z") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = by_id(credentials.find_credentials(docs, F.col("source"), F.col("doc_id")))
    spans = [(f["kind"], text[f["start"]:f["end"]], f["live"]) for f in found[1]["findings"]]
    assert spans == [("assign", f"Password: {live}", True), ("access", f"AKIA{'Q7' * 9}", False),
                     ("hex", "0a1b2c3d" * 4, True)]
    assert [f["kind"] for f in found[2]["findings"]] == ["opaque"]
    assert [(f["kind"], f["owners"], f["live"]) for f in found[10]["findings"]] == [("assign", 4, False)]
    assert found[3]["findings"] == [] and docs.count() == len(rows)


def test_positions_of_many_matches(spark):
    text = " ".join(f"token={prose(i, 1)}{i:05d}" for i in range(1000))
    row = spark.createDataFrame([(text,)], "text string").select(
        credentials.matches(F.col("text"), credentials.KINDS[0]).alias("m")).first()
    assert [(m["start"], m["end"]) for m in row["m"]] == [m.span() for m in re.finditer(r"\S+", text)]


def test_odd_rows_pass_every_operator(spark, odd_texts):
    for docs in (odd_texts, odd_texts.limit(0)):
        n = docs.count()
        assert near_duplicates.near_duplicates(docs).count() == n
        assert credentials.find_credentials(docs, F.col("source"), F.col("doc_id")).count() == n
        assert language.identify_language(docs, language.fit_language(spark, docs, "text", "source")
                                          ).count() == n
        assert mixing.mix_sources(docs, F.length("text"), F.col("source"), F.col("doc_id"),
                                  [5, 2, 1], 1.5, 2).count() == n
        assert sharding.shard_rows(docs, {"s": F.col("source"), "w": F.col("words")},
                                   F.xxhash64("doc_id"), 4).count() == n
        items = docs.select(F.lit(1).alias("item_id"), "text")
        assert decontamination.find_leaks(docs, items).count() == (4 if n else 0)


def test_control_strings_over_several_parts_are_escaped():
    # Made-up turn whose texts form a placeholder and a turn mark only together.
    parts = [{"type": kind, "text": text, "reference": None, "size": None} for kind, text in (
        ("text", "<"), ("text", "image:1> #"), ("text", "##"), ("image", None), ("text", "\\"), ("text", "</turn>"))]
    segment, _, start, end, attachments, _ = chat.format_turn("user", parts)
    assert segment[start:end] == "\\<image:1> \\###<image:1>\\\\\\</turn>"
    assert chat.read_turn(segment) == ("user", "<image:1> ###<image:1>\\</turn>") and len(attachments) == 1
