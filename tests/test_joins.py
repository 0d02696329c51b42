"""The skew-split join equals a plain join, with the hot key routed through a bounded broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.joins import hot_keys, skew_split_join


def _facts(spark):
    # Made-up rows: key "hot" holds a third of them; a few keys have no match; some keys are null.
    rows = [("hot", i) for i in range(3000)]
    rows += [(f"k{i % 500}", i) for i in range(6000)]
    rows += [(None, i) for i in range(20)]
    return spark.createDataFrame(rows, "key string, v int")


def _keyed(spark):
    rows = [("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 500, 2)]
    return spark.createDataFrame(rows, "key string, label string")


def test_hot_keys_are_found_and_bounded(spark):
    hot = [r[0] for r in hot_keys(_facts(spark), ["key"], hot_share=0.05).collect()]
    assert hot == ["hot"]


def test_inner_and_left_match_plain_join(spark):
    facts, keyed = _facts(spark), _keyed(spark)
    for how in ("inner", "left"):
        got = skew_split_join(facts, keyed, ["key"], how, hot_share=0.05)
        want = facts.join(keyed, ["key"], how)
        assert got.count() == want.count()
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert want.select(*got.columns).exceptAll(got).count() == 0


def test_no_hot_key_falls_back_to_shuffle_join(spark):
    facts = _facts(spark).filter(F.col("key") != "hot")
    got = skew_split_join(facts, _keyed(spark), ["key"], hot_share=0.5)
    assert got.count() == facts.join(_keyed(spark), ["key"]).count()


def test_first_rows_is_a_stable_top_k(spark):
    from shoplens.operators.reports import first_rows

    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "g int, i int")
    got = [tuple(r) for r in first_rows(df, [F.col("g").desc(), "i"], 4).collect()]
    assert got == [(2, 2), (2, 5), (2, 8), (2, 11)]
