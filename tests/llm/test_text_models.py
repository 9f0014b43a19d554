"""Held-out accuracy of the language, toxicity and quality models on texts made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

from klinekit.llm.language import fit_languages, language
from klinekit.llm.quality import fit_quality, quality
from klinekit.llm.queries import document_quality
from klinekit.llm.toxicity import fit_toxicity, toxicity

ODD = [(9001, None), (9002, ""), (9003, "123 ... !"), (9004, "word " * 60_000), (9004, "word " * 60_000)]


def words(rng, letters, n):
    return ["".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(n)]


def scored(spark, rows, column):
    documents = spark.createDataFrame([*rows, *ODD], "doc_id long, text string")
    found = documents.select("doc_id", column.alias("found")).collect()
    assert len(found) == len(rows) + len(ODD)
    return {r["doc_id"]: r["found"] for r in found}


def test_language(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "äöüßmnop"}
    vocabulary = {name: words(rng, letters, 300) for name, letters in alphabets.items()}
    rows = [(k, " ".join(rng.choices(vocabulary[name], k=20)), name) for k, name in enumerate(sorted(alphabets) * 100)]
    filters = fit_languages(spark.createDataFrame([*rows[:200], (500, "abc", None), (501, None, "aa")], "doc_id long, text string, lang string"))
    found = scored(spark, [row[:2] for row in rows[200:]], language("text", filters))
    assert sum(found[k]["lang"] == name for k, _, name in rows[200:]) >= 98
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[k]["lang"] for k in (9001, 9002, 9003)} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(12)
    vocabulary = {f"l{k:03}": words(rng, "abcdefghijklmnopqrstuvwxyz", 60) for k in range(150)}
    rows = [(k, " ".join(rng.choices(vocabulary[name], k=30)), name) for k, name in enumerate(sorted(vocabulary) * 8)]
    filters = fit_languages(spark.createDataFrame(rows[:1050], "doc_id long, text string, lang string"))
    found = scored(spark, [row[:2] for row in rows[1050:]], language("text", filters))
    assert sum(found[k]["lang"] == name for k, _, name in rows[1050:]) >= 147


def test_no_language_to_learn(spark):
    documents = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    for known in (documents, documents.where("false")):
        assert documents.select(language("text", fit_languages(known)).alias("found")).first()["found"] == ("und", 0.0)


def test_rare_language_in_a_large_table(spark):
    common = spark.range(20_000).selectExpr("id AS doc_id", "'plain common words' AS text", "'aa' AS lang")
    rare = spark.createDataFrame([(20_000 + k, "zyxo quvi wozz", "zz") for k in range(2)], common.schema)
    filters = fit_languages(common.union(rare), max_rows=100)
    assert filters.languages == ["aa", "zz"]
    assert rare.select(language("text", filters)["lang"].alias("lang")).first()["lang"] == "zz"


def test_toxicity_of_unseen_misspellings(spark):
    rng = random.Random(9)
    plain, rude = words(rng, "abcdefghijklmnop", 400), ["grumblefoot", "snotwaffle", "dunderclod", "blatherskite", "muckspout", "fopdoodle"]
    rows = []
    for k in range(3300):
        text = rng.choices(plain, k=25)
        if k % 3 == 0:
            word = rng.choice(rude)
            text[rng.randrange(25)] = word if k < 3000 else word + rng.choice("xyz")
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    documents = spark.createDataFrame([row[:2] for row in rows[:3000]], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, y) for k, _, y in rows[:3000]), (None, 1), (3, None)], "doc_id long, toxic int")
    found = scored(spark, [row[:2] for row in rows[3000:]], toxicity("text", fit_toxicity(documents, labels)))
    assert sum((found[k] >= 0.5) == y for k, _, y in rows[3000:]) >= 285
    assert all(0 <= score <= 1 for score in found.values())


def test_quality_from_pairs_of_features(spark):
    """Neither word tells anything alone: a text is good when both or none of them occur."""
    rng = random.Random(10)
    plain, rows = words(rng, "abcdefgh", 12), []
    for k in range(1600):
        left, right = rng.random() < 0.5, rng.random() < 0.5
        rows.append((k, " ".join([*rng.choices(plain, k=4), *["left"] * 3 * left, *["right"] * 3 * right]), int(left == right)))
    documents = spark.createDataFrame([row[:2] for row in rows[:1300]], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:1300]], "doc_id long, quality int")
    found = scored(spark, [row[:2] for row in rows[1300:]], quality("text", fit_quality(documents, labels)))
    assert sum((found[k] >= 0.5) == y for k, _, y in rows[1300:]) >= 270
    assert all(0 <= score <= 1 for score in found.values())


def test_quality_from_the_stored_length(spark, tmp_folder):
    """All texts are the same, so only the stored number of characters tells them apart."""
    documents = spark.range(600).selectExpr("id AS doc_id", "'some plain words' AS text", "IF(id % 2 = 0, 5000, 50) AS n_chars")
    documents.write.parquet(os.path.join(tmp_folder, "documents.parquet"))
    documents.selectExpr("doc_id", "int(n_chars = 5000) AS quality").write.parquet(os.path.join(tmp_folder, "labels.parquet"))
    found = document_quality(spark, tmp_folder)
    assert found.where("predicted = int(doc_id % 2 = 0)").count() == 600


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_toxicity, toxicity, "toxic"), (fit_quality, quality, "quality")])
def test_without_labels(spark, fit, score, label):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit(documents, spark.createDataFrame([], f"doc_id long, {label} int"))
    assert documents.select(score("text", model).between(F.lit(0.0), F.lit(1.0)).alias("ok")).first()["ok"]
    assert documents.where("false").select(score("text", model)).count() == 0
