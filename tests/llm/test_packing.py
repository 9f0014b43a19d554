"""Packed pieces put together again must give every document's tokens."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from klinekit.llm.packing import END_ID, SEQUENCE_TOKENS, choose_cuts, pack


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip(spark, tokenizer):
    words = "The quick, brown fox. Jumps! (over) Straße naïve don't 3.14 foo_bar <b> 日本語 ΟΔΟΣ é 😀 a-b   x\ty\r\nz <|endoftext|> İstanbul $5 || ...".split(" ")
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(words, rng.integers(1, 300))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "word " * 60_000, "x" * 20_000, texts[0], texts[0]]
    documents = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents).collect():
        assert len(r["tokens"]) == 4 * r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        found = sorted(pieces[i])
        assert np.frombuffer(b"".join(p[1] for p in found), "<u4").tolist() == ids, repr(text)[:80]
        assert all(start == sum(len(p[1]) // 4 for p in found[:k]) and n == len(ids) for k, (start, _, n) in enumerate(found))
    for parts in sequences.values():
        parts.sort()
        assert all(offset == sum(n for _, n in parts[:k]) for k, (offset, _) in enumerate(parts))
        assert sum(n for _, n in parts) <= SEQUENCE_TOKENS
    used = sum(n for parts in sequences.values() for _, n in parts)
    assert used / (SEQUENCE_TOKENS * (len(sequences) - 3)) > 0.97


def test_repeated_ids_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert pack(documents).count() == 3
    assert pack(documents.where("false")).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(50):
        places = np.cumsum([0, *rng.integers(1, 6, 12)]).tolist()
        costs = rng.integers(0, 9, 13).tolist()
        best = [0] + [None] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 10 + costs[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = choose_cuts(places, costs, 10)
        assert all(b - a <= 10 for a, b in zip([0, *cuts], cuts))
        assert sum(10 + costs[places.index(c)] for c in cuts) == best[-1]
