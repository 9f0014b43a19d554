"""Winnowed fingerprints against a plain loop over windows, and their guarantee."""

import random

from pyspark.sql import functions as F

from klinekit.llm.fingerprints import as_text, likeness, winnow

ODD = [None, "", " \n\t", "one", "One", "a b c", "x " * 60, "漢字かな交じり文 and words", "    wide"]


def prints(spark, texts, *sizes):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in rows.orderBy("i").select(winnow("text", *sizes)).collect()]


def test_windows_keep_their_least_hash(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefgh", k=n)) for n in (0, 1, 4, 5, 6, 19, 20, 21, 300)]
    every = prints(spark, texts, 5, 1)  # windows of one run keep every hash
    for whole, kept in zip(every, prints(spark, texts, 5, 16), strict=True):
        rank = lambda x: (x.hash >> 32, -x.place)
        windows = [whole[i : i + 16] for i in range(max(len(whole) - 15, 1))]
        assert kept == sorted({min(w, key=rank) for w in windows if w}, key=lambda x: x.place)


def test_shared_passage_of_twenty_words_is_found(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    passage = " ".join(word() for _ in range(20))
    around = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{around(k)} {passage.upper() if k % 2 else passage} {around(30 - k)}" for k in range(30)]
    hashes = [{x.hash for x in found} for found in prints(spark, texts)]
    assert all(a & hashes[0] for a in hashes)


def test_odd_texts_and_likeness(spark):
    found = prints(spark, ODD)
    assert found[:3] == [[], [], []] and found[3] == found[4] and all(found[3:])
    assert [x.place for x in found[6]] == list(range(15, 56))
    rows = spark.createDataFrame([("", None), ("a b c", "a b c"), ("a b c", ""), ("a b c", "d e")], "a string, b string")
    assert [r[0] for r in rows.select(likeness(winnow("a"), winnow("b"))).collect()] == [1.0, 1.0, 0.0, 0.0]
    assert rows.select(as_text(winnow("b"))).first()[0] == ""


def test_no_python_runs_per_row(spark):
    plan = spark.range(1).select(winnow(F.lit("a b")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
