"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are read as arrays of byte offsets at which tokens end.
Where the sequences agree token for token, these arrays are equal at a constant
shift of their indexes. Exponential probing jumps over such stretches; the
irregular group behind each is resolved token by token, which gives the next
shift. A group is a smallest run of tokens that both tokenizers end at the same
byte, and all its tokens are linked with each other.

A text that is null or empty, or that one tokenizer cannot spell out byte for
byte, has no tokens. Rows with equal ``doc_id`` are separate documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from klinekit.checkpoints import cut
from klinekit.llm.textarrays import slices, struct

#: A pair of token ids is one whole number: the first id above the lower 15 bits, which hold the second.
FIRST_IDS, SECOND_BITS = 1 << 16, 15
#: Words whose tokens are remembered, and the longest such word.
KNOWN_WORDS, KNOWN_CHARS = 300_000, 40
#: Texts that cannot be cut at their spaces without changing tokens.
BOUND_SPACES = re.compile(r"\s \s| $|▁|  ")
SPACE = re.compile(r"\s")
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs whose counts every task receives at most; the counts of rarer pairs are joined.
SENT_PAIRS = 2_000_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<int>, times array<long>"


def byte_of_character() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as visible characters: visible Latin-1 as itself, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class AlignedWord(NamedTuple):
    """``counts`` of tokens and groups, linked ``pairs`` with their ``times``, as bytes of 64-bit numbers, and the written groups."""

    counts: bytes
    pairs: bytes
    times: bytes
    groups: str


class TokenizerPair:
    """Token ids of texts by a byte-level vocabulary and a sentence-piece model.

    Neither joins words across a single space, so each distinct word is encoded and aligned once.
    """

    def __init__(self, first_file: str, second_file: str):
        import sentencepiece
        import tiktoken

        with open(first_file, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["id"] for token in model["added_tokens"] if token["special"]}
        code, vocabulary = byte_of_character(), sorted(model["model"]["vocab"].items(), key=lambda item: item[1])
        first = [bytes(code[c] for c in token) for token, _ in vocabulary]
        # Merges go by rank, which is the order of the ids.
        self.first = tiktoken.Encoding(first_file, pat_str=SPLIT, mergeable_ranks={token: i for i, token in enumerate(first) if i not in special}, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_file)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        second = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        if len(first) > FIRST_IDS or len(second) > 1 << SECOND_BITS:
            raise ValueError("the vocabularies are too large for pairs of 31 bits")
        self.spelt = [pa.array(x, pa.large_binary()) for x in (first, second)]
        self.lengths = [np.array(list(map(len, x))) for x in (first, second)]
        self.begins_word = np.array([token[:1] == b" " for token in first])
        self.known: dict[str, AlignedWord | None] = {}

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For either tokenizer the ids of all words, each with a space before it, and how many ids each word has.

        Words with white space inside or at their ends must come last.
        """
        plain = next((k for k, word in enumerate(words) if SPACE.search(word)), len(words))
        joined = np.array(self.first.encode_ordinary("".join(f" {word}" for word in words[:plain])), dtype=np.int64)
        single = [self.first.encode_ordinary(f" {word}") for word in words[plain:]]
        counts = [*np.diff(np.flatnonzero(self.begins_word[joined]), append=len(joined)).tolist(), *map(len, single)]
        second = self.second.encode(words, num_threads=1)
        flat = lambda lists: np.fromiter(chain.from_iterable(lists), dtype=np.int64)
        return [(np.concatenate([joined, flat(single)]), np.array(counts)), (flat(second), np.array(list(map(len, second))))]

    def look_up(self, texts: list[list[str]]) -> list[list[AlignedWord | None]]:
        """The alignment of every word of every text; null for one that cannot be spelt out."""
        distinct = set(chain.from_iterable(texts))
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = distinct
        if new:
            words = sorted(new, key=lambda word: SPACE.search(word) is not None)
            self.known.update(zip(words, align_words(words, self), strict=True))
        found = [list(map(self.known.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self.known[word]
        return found


@cache
def tokenizer_pair(first_file: str, second_file: str) -> TokenizerPair:
    """One pair for each Python process."""
    return TokenizerPair(first_file, second_file)


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of either sequence lie before the end of each group.

    ``a`` and ``b`` ascend and have the same last number.
    """
    ends_a: list[int] = []
    ends_b: list[int] = []
    i = j = 0
    while i < len(a):
        start, step = i, 1
        while a[i : i + step] == b[j : j + step] and i < len(a):
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        shift, i = j - i, min(i, len(a))
        j = i + shift
        ends_a.extend(range(start + 1, i + 1))
        ends_b.extend(range(start + shift + 1, j + 1))
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            ends_a.append(i)
            ends_b.append(j)
    return ends_a, ends_b


def _grouped(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the distinct ids of each group."""
    codes, n = np.unique(groups << 16 | ids, return_counts=True)
    return codes >> 16, codes & 0xFFFF, n


def links(ids: list[np.ndarray], sizes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair and number of all links, from both sequences of ids and how many of them each group has."""
    single = (sizes[0] == 1) & (sizes[1] == 1)
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    plain = [x[single[g]] for x, g in zip(ids, owner)]
    (group, a, n), (group_b, b, m) = (_grouped(x[~single[g]], g[~single[g]]) for x, g in zip(ids, owner))
    partners = np.bincount(group_b, minlength=len(single))
    first = np.cumsum(partners) - partners
    each = np.repeat(np.arange(len(a)), partners[group])
    at = np.arange(len(each)) - np.repeat(np.cumsum(partners[group]) - partners[group], partners[group]) + first[group[each]]
    pairs = np.concatenate([plain[0] << SECOND_BITS | plain[1], a[each] << SECOND_BITS | b[at]])
    return np.concatenate([np.flatnonzero(single), group[each]]), pairs, np.concatenate([np.ones(len(plain[0]), np.int64), n[each] * m[at]])


#: What follows a token in the written groups: more of its own, the other tokenizer's, or the next group.
MARKS = ",|;"


@cache
def written_ids() -> list[str]:
    """Every id with every mark behind it."""
    return [f"{i}{mark}" for mark in MARKS for i in range(FIRST_IDS)]


def written_groups(ids: list[np.ndarray], sizes: list[np.ndarray], groups: np.ndarray) -> list[str]:
    """The groups as text, such as ``12,7|9;3|5``, for runs of ``groups`` many of them."""
    a, b = sizes
    codes = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    codes[np.arange(len(ids[0])) + np.repeat(ends_b - b, a)] = ids[0]
    codes[np.arange(len(ids[1])) + np.repeat(ends_a, b)] = ids[1]
    codes[ends_a + ends_b - b - 1] += FIRST_IDS
    codes[ends_a + ends_b - 1] += 2 * FIRST_IDS
    stops = np.concatenate([[0], ends_a + ends_b])[np.cumsum(groups)]
    text = written_ids()
    return ["".join(map(text.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip([0, *stops[:-1]], stops)]


def align_words(words: list[str], pair: TokenizerPair) -> list[AlignedWord | None]:
    """Align both tokenizers on all words, one after the other."""
    expected = [f" {word}".encode() for word in words]
    ids, counts, lengths = [], [], []
    good = np.ones(len(words), dtype=bool)
    for table, sizes, (found, n) in zip(pair.spelt, pair.lengths, pair.encode(words)):
        ids.append(found)
        counts.append(n)
        lengths.append(sizes[found])
        data = memoryview(table.take(pa.array(found)).buffers()[2] or b"").cast("B")
        ends = np.concatenate([[0], np.cumsum(lengths[-1])])[np.cumsum(n)].tolist()
        good &= [data[i:j] == text for i, j, text in zip([0, *ends], ends, expected)]
    for k in range(2):
        kept = np.repeat(good, counts[k])
        ids[k], lengths[k], counts[k] = ids[k][kept], lengths[k][kept], counts[k] * good
    ends = [np.array(x, dtype=np.int64) for x in common_ends(*(np.cumsum(x).tolist() for x in lengths))]
    sizes = [np.diff(x, prepend=0) for x in ends]
    groups = np.diff(np.searchsorted(ends[0], np.cumsum(counts[0]), side="right"), prepend=0)
    group, pairs, times = links(ids, sizes)
    owner = np.repeat(np.arange(len(words)), groups)[group]
    order = np.argsort(owner, kind="stable")
    stops = (8 * np.searchsorted(owner[order], np.arange(len(words) + 1))).tolist()
    totals, pairs, times = np.stack([*counts, groups], axis=1).astype(np.int64).tobytes(), pairs[order].tobytes(), times[order].tobytes()
    written = written_groups(ids, sizes, groups)
    return [AlignedWord(totals[24 * k : 24 * k + 24], pairs[i:j], times[i:j], written[k]) if good[k] else None for k, (i, j) in enumerate(zip(stops, stops[1:]))]


def align(doc_ids: pa.Array, texts: list[str | None], pair: TokenizerPair) -> pa.RecordBatch:
    """One row per text, with the columns of ``ALIGNED``."""
    words = [[] if not text else [text] if BOUND_SPACES.search(f" {text}") else text.split(" ") for text in texts]
    found = [AlignedWord(*zip(*aligned)) if aligned and None not in aligned else AlignedWord((), (), (), ()) for aligned in pair.look_up(words)]
    join = lambda parts: np.frombuffer(b"".join(parts), dtype=np.int64)
    counts = np.stack([join(x.counts).reshape(-1, 3).sum(axis=0) for x in found], axis=1)
    pairs = [join(x.pairs) for x in found]
    codes, at = np.unique(np.repeat(np.arange(len(texts)), list(map(len, pairs))) << 31 | np.concatenate(pairs), return_inverse=True)
    times = np.bincount(at, join(chain.from_iterable(x.times for x in found)), len(codes))
    stops = pa.array(np.searchsorted(codes, np.arange(len(texts) + 1) << 31), pa.int32())
    lists = [pa.array((codes & (1 << 31) - 1).astype(np.int32)), pa.array(times.astype(np.int64))]
    groups = pa.array([";".join(x.groups) for x in found], pa.string())
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, counts), groups, *(pa.ListArray.from_arrays(stops, x) for x in lists)], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def align_tokens(documents: DataFrame, first_file: str | None = None, second_file: str | None = None) -> DataFrame:
    """Token counts, ``groups`` and links of every document.

    ``groups`` is written as in ``12,7|9;3|5``: ids of the first tokenizer, then
    of the second, group by group. ``pairs`` holds each linked pair of ids once
    (the first id times 32,768, plus the second), ``times`` how often it is
    linked. The files must exist on all executors; they default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        pair = tokenizer_pair(first_file or os.path.join(folder, "byte_bpe_50k.json"), second_file or os.path.join(folder, "piece_bpe_32k.model"))
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                yield align(batch.column(0).slice(at, len(texts)), texts.to_pylist(), pair)
                at += len(texts)
        pair.known.clear()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` is linked (``n``)."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def with_pair_counts(aligned: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Adds ``n_links``, ``n_best`` (links whose pair is counted most often of all pairs of its first id) and ``count_sum`` (over all links).

    ``aligned`` must be a written table with a unique ``row``, as it is read
    several times. The greatest counts, ``sent_pairs`` at most, go to every task.
    The rest are joined; no pair among them is frequent enough to crowd a task.
    """
    counts = cut(pair_counts(aligned))
    sizes = {r["bits"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("bits")).count().collect()}
    bits = 1
    while sum(n for b, n in sizes.items() if b >= bits) > sent_pairs:
        bits += 1
    table = counts.where(F.col("n") >= 1 << bits).orderBy("pair").toArrow()
    top = counts.groupBy(F.shiftright("pair", SECOND_BITS).alias("first")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(FIRST_IDS, dtype=np.int64)
    best[top["first"].to_numpy()] = top["n"].to_numpy()
    sent = aligned.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy(), best))

    def score(pairs: pa.Array, times: pa.Array) -> pa.Array:
        """Sums over the links with a known count, and the other pairs. What is not known is counted once if ``bits`` is 1."""
        known, n, best = sent.value
        row, pair, times = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy())), pairs.flatten().to_numpy(), times.flatten().to_numpy()
        count = np.ones(len(pair), dtype=np.int64)
        unknown = np.ones(len(pair), dtype=bool)
        if len(known):
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            unknown = known[at] != pair
            count = np.where(unknown, count, n[at])
        rare = unknown & (bits > 1)
        total = lambda values: np.bincount(row, values * ~rare, len(pairs)).astype(np.int64)
        stops = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=len(pairs)))]), pa.int32())
        rest = pa.StructArray.from_arrays([pa.array(pair[rare]), pa.array(times[rare])], names=["pair", "times"])
        return struct(n_links=np.bincount(row, times, len(pairs)).astype(np.int64), n_best=total(times * (count == best[pair >> SECOND_BITS])), count_sum=total(times * count), rare=pa.ListArray.from_arrays(stops, rest))

    scored = aligned.withColumn("sums", arrow_udf(score, "n_links long, n_best long, count_sum long, rare array<struct<pair:int,times:long>>")("pairs", "times"))
    sums = ["n_links", "n_best", "count_sum"]
    if bits == 1:
        return scored.drop("pairs", "times").select("*", *(F.col(f"sums.{name}").alias(name) for name in sums)).drop("sums")
    tops = F.broadcast(aligned.sparkSession.createDataFrame(top.to_pandas(), "first int, top long"))
    rare = scored.select("row", F.explode("sums.rare").alias("r")).select("row", "r.*").join(counts.where(F.col("n") < 1 << bits), "pair")
    rare = rare.join(tops, F.shiftright("pair", SECOND_BITS) == F.col("first")).groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("times")).alias("rare_sum"))
    known = scored.drop("pairs", "times").select("*", *(F.col(f"sums.{name}").alias(name) for name in sums)).drop("sums").join(rare, "row", "left")
    return known.withColumns({"n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))}).drop("rare_best", "rare_sum")
