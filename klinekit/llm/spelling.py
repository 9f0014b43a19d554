"""Group spelling variants of words by finite-state composition.

The vocabulary is an acceptor: a minimised automaton that reads exactly its
words. Composed with a transducer that copies a word but for one inserted,
deleted or replaced letter, and with the acceptor again, it reads exactly the
pairs of words that are one edit apart.

An edit leaves the first or the second half of a word as it is. So the work is
dealt by the state that a shared first half leads to, and for edits in the
first half by the shared second half, read backwards. Every pair is found in one
place only. A part holds the words of one or two lengths with one half in
common.

A word's form is its near word with the greatest count, if that is at least
twice its own; equal counts go to the smaller word. Null words are left out.
Words must not hold line feeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klinekit.checkpoints import cut

#: Letters that words are made of.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: A form is so many times as frequent as its variant at least.
FORM_TIMES = 2
END = "\n"
PAIRS_PER_BATCH = 10_000

Acceptor = list[dict[str, int]]


def text_words(text: Column | str) -> Column:
    """All words of a text in order, A to Z in lower case."""
    words = F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(words, lambda word: F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def acceptor(words: list[str]) -> tuple[int, Acceptor]:
    """The first state of the smallest automaton for ``words``, and every state's next state by letter."""
    tree: Acceptor = [{}]
    for word in words:
        at = 0
        for letter in word + END:
            if letter not in tree[at]:
                tree[at][letter] = len(tree)
                tree.append({})
            at = tree[at][letter]
    # States with the same continuations become one; later states never lead to earlier ones.
    known: dict[tuple[tuple[str, int], ...], int] = {}
    merged = list(range(len(tree)))
    for k in reversed(merged.copy()):
        tree[k] = {letter: merged[to] for letter, to in tree[k].items()}
        merged[k] = known.setdefault(tuple(sorted(tree[k].items())), k)
    return merged[0], tree


def endings(states: Acceptor, p: int, q: int) -> Iterator[str]:
    """What can be read from both states up to the end of a word."""
    waiting = [("", p, q)]
    while waiting:
        text, p, q = waiting.pop()
        if not states[p]:
            yield text[:-1]
        waiting += [(text + letter, to, states[q][letter]) for letter, to in states[p].items() if letter in states[q]]


def near_words(words: list[str]) -> set[tuple[str, str]]:
    """All pairs of ``words`` that are one edit apart, in either order."""
    start, states = acceptor(words)
    found, waiting = set(), [("", start)]
    while waiting:
        head, state = waiting.pop()
        arcs = [arc for arc in states[state].items() if arc[0] != END]
        for k, (letter, to) in enumerate(arcs):
            waiting.append((head + letter, to))
            found.update((head + letter + tail, head + tail) for tail in endings(states, to, state))
            for other, there in arcs[k + 1 :]:
                found.update((head + letter + tail, head + other + tail) for tail in endings(states, to, there))
    return found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str, int]]:
    """Near words with their counts, from rows sorted by part."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (length, backwards, half), part in groupby(rows, key=itemgetter(0, 1, 2)):
        counts = {word: n for *_, word, n in part}
        if len(counts) < 2:
            continue
        size, first = len(half), length // 2
        if backwards:
            whole = lambda rest: rest[::-1] + half
            pairs = near_words([word[: len(word) - size][::-1] for word in counts])
        else:
            whole = lambda rest: half + rest
            pairs = near_words([word[size:] for word in counts])
        for a, b in pairs:
            a, b = whole(a), whole(b)
            # Pairs of two longer words belong to the next length, and pairs with a common first half to that half.
            if min(len(a), len(b)) == length and not (backwards and a[:first] == b[:first]):
                yield a, counts[a], b, counts[b]


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs ``a`` and ``b`` of the distinct ``word`` values that are one edit apart, each pair once, with ``n_a`` and ``n_b``."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_pairs(batches), PAIRS_PER_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["a", "n_a", "b", "n_b"])

    word, size = F.col("word"), F.length("word")
    part = lambda length, backwards: F.struct(length.alias("length"), F.lit(backwards).alias("backwards"), (
        F.right(word, length - F.floor(length / 2).cast("int")) if backwards else F.left(word, F.floor(length / 2).cast("int"))).alias("half"))
    parts = F.array(*(part(length, backwards) for length in (size, size - 1) for backwards in (False, True)))
    dealt = counts.select(F.explode(parts).alias("part"), "word", "n").select("part.*", "word", "n")
    key = ["length", "backwards", "half"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compose, "a string, n_a long, b string, n_b long")


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``; no way has more than ``longest`` steps."""
    links, reach = forms.select("word", F.col("form").alias("root")), 1
    while reach < longest:
        links = cut(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links, reach = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), 2 * reach
    return links


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of column ``word``, which has one row per occurrence.

    Returns one row per distinct word of at least ``min_letters`` letters and
    ``min_count`` occurrences: ``word``, its ``form`` (null if it has none), its
    ``root`` (the last of the forms that follow from it, or itself), ``n``
    (occurrences), ``n_near`` (near words) and ``form_n``.
    """
    counts = cut(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    pairs = cut(near_pairs(counts))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= FORM_TIMES * F.col("n")
    found = cut(found.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n")))
    # Counts at least double with every step.
    longest = int(math.log(found.agg(F.max("n")).first()[0] or 1, FORM_TIMES)) + 1
    last = roots(found.where(F.col("form").isNotNull()), longest)
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
