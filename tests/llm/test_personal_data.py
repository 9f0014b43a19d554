"""Strict spans against Python's regular expressions, and the weighing of loose ones."""

import hashlib
import random
import re

import pytest

from klinekit.llm.personal_data import KINDS, find_personal_data, fit_spans, redact

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def strict_spans(text):
    return [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) if kind in STRICT for m in re.finditer(STRICT[kind], text or "") if valid(kind, m[0])]


@pytest.fixture(scope="module")
def texts():
    """Made-up addresses and numbers between random characters."""
    rng = random.Random(2)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c@d.e-f.g", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.08.9.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "5500005555555559", "+49 (30) 1234-567", "+1", "+12 3", "+1 555 0100 555 0100 1", " ", "-", ".", "é", "😀", "\n", "call ", "0", "55", "555-234-5678", "joe [at] mail.com", "%", "("]
    found = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(600)]
    return [*found, None, "", "a" * 3_000, "a b " * 75_000, "1 " * 50_000, "+1(" * 30_000, "a@b.c " * 3_000, found[0], found[0]]


def test_strict_spans_match_plain_patterns(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(documents, fit_spans(documents), "text_spans").collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["text_spans"]]
        assert [(s["kind"], s["start"], s["end"]) for s in row["text_spans"] if s["strict"]] == strict_spans(texts[row["doc_id"]])
        assert spans == sorted(spans)


def test_redaction_keeps_the_rest_of_the_text(spark):
    rows = [(1, "Mail äb@c.de or call +49 30 1234567!", "x"), (2, None, "y"), (3, "nothing here", "z"), (4, "", None), (5, "a@b.cd", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _personal_data string")
    clean = redact(documents, fit_spans(documents))
    assert clean.columns == documents.columns
    found = {r["doc_id"]: r for r in clean.collect()}
    assert found[1]["text"] == "Mail ä[EMAIL] or call [PHONE]!" and found[1]["_personal_data"] == "x"
    assert [found[k]["text"] for k in (2, 3, 4, 5)] == [None, "nothing here", "", "[EMAIL]"]


def test_context_decides_on_loose_numbers(spark):
    """Made-up numbers: some are announced as phone numbers, others are parts of codes."""
    rows = [(k, f"please call my phone {200 + k}-555-{2000 + k} today") for k in range(60)] + [(100 + k, f"part x{100 + k}-000-{1000 + k}z of the list") for k in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(documents, fit_spans(documents)).collect()
    called = [len(r["personal_data"]) for r in found if r["doc_id"] < 100]
    coded = [len(r["personal_data"]) for r in found if r["doc_id"] >= 100]
    assert sum(called) >= 55 and sum(coded) <= 5


def test_secrets_are_told_from_other_long_words(spark):
    """Made-up access tokens, and long words with digits that are none."""
    code = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    rows = [(k, f'before token = "{code(k)}" after') for k in range(40)] + [(100 + k, f"see the-long-title-of-page-{2000 + k}-and-more here") for k in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redact(documents, fit_spans(documents)).collect()}
    assert all(clean[k] == ('before token = "[SECRET]" after' if k < 100 else text) for k, text in rows)


def test_redaction_of_many_and_overlapping_spans(spark):
    """Made-up addresses by the thousand, some within others, against plain replacing from the left."""
    rng = random.Random(4)
    parts = ["ä a@b.cd ", "+49 30 1234567@x.de ", "10.0.0.1", "word ", "é" * 50, "x@10.0.0.1 "]
    texts = ["".join(rng.choices(parts, k=n)) for n in (3, 40, 300, 5_000)] + ["a@b.cd " * 20_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_spans(documents)
    spans = {r["doc_id"]: sorted((s["start"], s["end"], s["kind"]) for s in r["personal_data"]) for r in find_personal_data(documents, model).collect()}
    for row in redact(documents, model).collect():
        text, out, done = texts[row["doc_id"]], [], 0
        for start, end, kind in spans[row["doc_id"]]:
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        assert row["text"] == "".join(out) + text[done:]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(documents, fit_spans(documents)).count() == 0
