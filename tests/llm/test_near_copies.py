"""Components of near copies against comparing all pairs of texts."""

import math
import random
import re

import numpy as np
import pytest

from klinekit.llm import near_copies as module
from klinekit.llm.near_copies import drop_near_copies, near_copies


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()


def plain_components(rows, size):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))
    find = lambda k: k if root[k] == k else find(root[k])
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    lowest = {}
    for k, (doc_id, _) in enumerate(rows):
        lowest[find(k)] = min(doc_id, lowest.get(find(k), doc_id))
    return {doc_id: (len(sets[k]), lowest[find(k)]) for k, (doc_id, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    """Texts of random words with exact copies, light and heavy edits, chains of edits and a shared passage."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    shared = " ".join(word() for _ in range(30))
    texts = []
    for k in range(60):
        words = [word() for _ in range(rng.randrange(30, 400))]
        texts.append(" ".join(words))
        for _ in range(k % 6):
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = word()
            texts.append("  ".join(words) if k % 2 else " ".join(words).upper())
        if k % 7 == 0:
            texts.append(shared + " " + " ".join(word() for _ in range(60)))
    texts += ["one two", "One  two", "one two three", None, "", " \n", "Ä b c d", "ä b c d", "again " * 50_000, "again " * 9]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("block_rows", [2_000, 7])
def test_same_as_all_pairs(spark, monkeypatch, rows, block_rows):
    monkeypatch.setattr(module, "BUCKET_ROWS", block_rows)
    monkeypatch.setattr(module, "SET_ROWS", block_rows)
    found = near_copies(spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component_id int"), words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(rows, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_one_document_of_each_group_stays(spark, rows):
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string")
    stay = drop_near_copies(documents)
    assert stay.columns == documents.columns
    assert {r["doc_id"] for r in stay.collect()} == {doc_id for doc_id, (_, lowest) in plain_components(rows, 5).items() if doc_id == lowest}


def test_rows_without_id_and_empty_table(spark):
    documents = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in near_copies(documents).collect())
    assert found == [("2", 2, True), ("3", 2, False), ("3", 2, False), ("None", None, True), ("None", None, True)]
    assert near_copies(documents.where("false")).count() == 0 == drop_near_copies(documents.where("false")).count()


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    copy, other = "a b c d e f", "u v w x y z"
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (None, copy), (None, "k l m n o p"), (None, "k l m n o p"), (3, None), (3, None)]
    stay = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, stay))) == sorted(map(str, [(1, copy), (2, other), (None, "k l m n o p"), (3, None), (3, None)]))


def test_sketches_lose_no_more_pairs_than_the_bands():
    """For sets at the threshold: two toggled bits for every sample that differs."""
    n, bits, p = module.SAMPLES, module.SKETCH_BITS, module.SIMILARITY_PERCENT / 100
    most, k, lost = module.sketch_distance(module.SIMILARITY_PERCENT), np.arange(module.SKETCH_BITS + 1), 0.0
    odd = (k == 0).astype(float)
    for differ in range(n + 1):
        lost += math.comb(n, differ) * (1 - p) ** differ * p ** (n - differ) * odd[most + 1 :].sum()
        for _ in range(2):
            odd = np.append(0, (odd * (bits - k) / bits)[:-1]) + np.append((odd * k / bits)[1:], 0)
    assert lost <= (1 - p**module.BAND_SAMPLES) ** module.BANDS


def test_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(1, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (3, "other words", "z")], "doc_id long, text string, _row string")
    assert sorted(drop_near_copies(rows).collect()) == [(1, "a b c d e f g", "x"), (3, "other words", "z")]
