"""Aligned tokens against the libraries' own encodings and a plain comparison of offsets."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from klinekit.llm.alignment import SECOND_BITS, align_tokens, common_ends, with_pair_counts

# Made-up texts with what tokenizers treat in special ways.
TEXTS = [None, "", " ", "a", "plain words, again and again", "two  spaces \n and\n\nlines ", " \nstart", "a\tb \t c", "▁marked ▁▁ text", "naïve café №½ 漢字 🙂🙂",
         "<|endoftext|> and <s> </s> <0x0A>", "x" * 3000, "don't we'll I'm", " nbsp  and wide", "zero\u0000byte", "plain words, again and again", "ends \n"]


def plainly_aligned(text, first, second):
    """The groups as lists of ids, found by comparing all offsets."""
    if not text:
        return []
    codes = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    codes |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in codes)}
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    spelt = [[bytes(codes[c] for c in token) for token in a.tokens],
             [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if any(b"".join(x) != f" {text}".encode() for x in spelt):
        return []
    ends = [np.cumsum(list(map(len, x))) for x in spelt]
    common = np.intersect1d(*ends)
    groups = [([], []) for _ in common]
    for side, ids in enumerate((a.ids, b)):
        for end, i in zip(ends[side], ids):
            groups[np.searchsorted(common, end)][side].append(i)
    return groups


@pytest.fixture(scope="module")
def expected():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return [plainly_aligned(text, first, second) for text in TEXTS]


def test_stretches_and_groups():
    draw = random.Random(4)
    for n in (1, 2, 50, 2000):
        a, b = (sorted({*draw.sample(range(1, 3 * n), n), *range(n), 3 * n}) for _ in range(2))
        ends = common_ends(a, b)
        assert [a[i - 1] for i in ends[0]] == [b[j - 1] for j in ends[1]] == sorted(set(a) & set(b))
    assert common_ends([], []) == ([], [])


@pytest.mark.parametrize("sent_pairs", [2_000_000, 3])
def test_groups_and_counts(spark, tmp_folder, expected, sent_pairs):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "row long, text string").selectExpr("row as doc_id", "text", "'x' as pairs", "1 as row")
    path = os.path.join(tmp_folder, "aligned")
    align_tokens(rows).selectExpr("doc_id as row", "*").write.parquet(path)
    aligned = spark.read.parquet(path)
    found = {r.doc_id: r for r in with_pair_counts(aligned, sent_pairs).collect()}
    links = [Counter(a << SECOND_BITS | b for left, right in groups for a in left for b in right) for groups in expected]
    counts = Counter(pair for x in links for pair in x)
    best = {}
    for pair, n in counts.items():
        best[pair >> SECOND_BITS] = max(best.get(pair >> SECOND_BITS, 0), n)
    for k, groups in enumerate(expected):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        sums = [sum(links[k].values()), sum(n for p, n in links[k].items() if counts[p] == best[p >> SECOND_BITS]), sum(n * counts[p] for p, n in links[k].items())]
        r = found[k]
        assert [r.groups, r.n_a, r.n_b, r.n_groups] == [written, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups)]
        assert [r.n_links, r.n_best, r.count_sum] == sums
