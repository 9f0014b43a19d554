"""Language identification with bit-sliced Bloom filters of n-grams.

Every slot of the filter table is a bitmask with one bit per language, so the
AND of an n-gram's slots names all languages whose n-gram sets hold it. The
masks consist of as many 64-bit words as the languages need. A text's hits per
language, less those its filter yields by chance, decide.

A text that is null or has no letter gets ``und`` and score 0, as does every
text when there was no language to learn. Ties go to the language whose name
sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from klinekit.llm.textarrays import Texts, in_slices, mix, struct
from klinekit.llm.training import MAX_CHARS, MAX_ROWS, sample_each

UNKNOWN = "und"
WORD_BITS = 64
#: Slots of the filter table, shared by the words of the masks, but each word has at least the second number.
SLOTS, LEAST_SLOTS = 1 << 21, 1 << 18
GRAM_BYTES = 3


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the whole words and their n-grams, with the index of their text."""
    _, _, text = texts.words
    parts, word = texts.grams(GRAM_BYTES)
    return np.concatenate([texts.word_hashes, mix(parts)]), np.concatenate([text, text[word]])


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced filters: ``slots[w, i]`` has bit ``b`` set if language ``64 * w + b`` uses slot ``i``."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def probe(self, hashes: np.ndarray, word: int) -> np.ndarray:
        """Bitmask of the languages of one word that hold each n-gram."""
        slots = self.slots[word]
        size = np.uint64(len(slots) - 1)
        return slots[hashes & size] & slots[(hashes >> np.uint64(21)) & size] & slots[(hashes >> np.uint64(42)) & size]

    def decide(self, column: pa.Array) -> pa.Array:
        texts = Texts(column, lower=True)
        hashes, text = grams(texts)
        total, hits = np.bincount(text, minlength=texts.n), np.zeros((texts.n, len(self.languages)), dtype=np.int64)
        for k in range(len(self.languages)):
            word, bit = divmod(k, WORD_BITS)
            if bit == 0:
                masks = self.probe(hashes, word)
            hits[:, k] = np.bincount(text[(masks >> np.uint64(bit)) & np.uint64(1) == 1], minlength=texts.n)
        real = np.maximum(hits - total[:, None] * self.chance, 0) / (1 - self.chance)
        best = real.argmax(axis=1)
        score = real[np.arange(texts.n), best] / np.maximum(real.sum(axis=1), 1e-9)
        return struct(lang=pa.array(self.languages).take(pa.array(best)).cast(pa.string()), score=np.clip(score, 0, 1))


def build_filters(texts: pa.Array, languages: pa.Array, slots: int = SLOTS, share: float = 0.5) -> LanguageFilters:
    """Filters of the n-grams that are typical of each language.

    An n-gram enters a language's set when it is at least ``share`` times as
    frequent there as in the language that uses it most, so words that a few
    foreign texts quote do not count.
    """
    names = sorted(set(languages.to_pylist()))
    words = -(-len(names) // WORD_BITS)
    if not names:
        return LanguageFilters([], np.zeros((0, slots), dtype=np.uint64), np.zeros(0))
    slots = max(slots >> (words - 1).bit_length(), min(slots, LEAST_SLOTS))
    found = []
    for k, name in enumerate(names):
        part = texts.filter(pc.equal(languages, name))
        hashes, counts = np.unique(np.concatenate([grams(Texts(p, lower=True))[0] for p in _pieces(part)]), return_counts=True)
        found.append((hashes, counts / max(counts.sum(), 1), np.full(len(hashes), k, dtype=np.uint64)))
    hashes, rates, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(hashes, kind="stable")
    hashes, rates, owners = hashes[order], rates[order], owners[order]
    first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0)
    most = np.repeat(np.maximum.reduceat(rates, first), np.diff(first, append=len(hashes))) if len(hashes) else rates
    typical = rates >= share * most
    table = np.zeros((words, slots), dtype=np.uint64)
    word, bit = np.divmod(owners[typical], np.uint64(WORD_BITS))
    for shift in (0, 21, 42):
        at = (hashes[typical] >> np.uint64(shift)) & np.uint64(slots - 1)
        np.bitwise_or.at(table, (word, at), np.uint64(1) << bit)
    fill = np.array([np.mean((table[k // WORD_BITS] >> np.uint64(k % WORD_BITS)) & np.uint64(1)) for k in range(len(names))])
    return LanguageFilters(names, table, fill**3)


def _pieces(column: pa.Array) -> list[pa.Array]:
    from klinekit.llm.textarrays import slices

    return list(slices(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column))


def fit_languages(documents: DataFrame, max_rows: int = MAX_ROWS) -> LanguageFilters:
    """Learn from about ``max_rows`` of the documents that have a language and a text, rare languages included."""
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") <= MAX_CHARS)).select("doc_id", "text", "lang")
    rows = sample_each(known, "doc_id", "lang", max_rows).orderBy("doc_id").toArrow()
    return build_filters(rows["text"], rows["lang"])


def language(text: Column | str, filters: LanguageFilters) -> Column:
    """Struct of the language of a text (``lang``) and the share of hits that speak for it (``score``)."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return unknown
    text = F.col(text) if isinstance(text, str) else text
    decided = arrow_udf(lambda column: in_slices(filters.decide, column), "lang string, score double")(text)
    return F.when(text.rlike(r"\p{L}"), decided).otherwise(unknown)
