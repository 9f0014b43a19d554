"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from klinekit.llm.spelling import near_pairs, spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_all_near_pairs_are_found_once(spark):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(700)} | {"z" * 3000, "z" * 3001})
    rows = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    found = [tuple(sorted([(r.a, r.n_a), (r.b, r.n_b)])) for r in near_pairs(rows).collect()]
    expected = {((a, i), (b, k)) for i, a in enumerate(words) for k, b in enumerate(words) if i < k and abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected


def test_forms_and_roots(spark):
    # Made-up misspellings of one word.
    counts = {"colour": 40, "color": 20, "colr": 10, "colors": 9, "colour ": 1, "honor": 3, "honour": 3, "tiny": 1}
    words = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r[1:] for r in spelling_variants(spark.createDataFrame(words, "word string"), min_letters=4, min_count=3).collect()}
    assert found == {
        "colour": (None, "colour", 40, 1, None), "color": ("colour", "colour", 20, 3, 40), "colr": ("color", "colour", 10, 1, 20),
        "colors": ("color", "colour", 9, 1, 20), "honor": (None, "honor", 3, 1, None), "honour": (None, "honour", 3, 1, None),
    }


def test_words_of_texts(spark):
    rows = spark.createDataFrame([("Été is-it 3x ÀB",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(text_words("text")).collect()] == [["Été", "is", "it", "x", "Àb"], [], []]
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).collect() == []
    assert Counter(r.n for r in spelling_variants(spark.createDataFrame([("aaaaa",)] * 3, "word string")).collect()) == {3: 1}
