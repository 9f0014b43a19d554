"""Document fingerprints by winnowing.

Every run of five words is hashed, and of every 16 runs in a row the one with
the least hash is kept with its place, the last one if several tie. Two texts
that share a passage of 20 words therefore share a kept hash, wherever the
passage stands, while only about one word in eight leaves a trace.

Everything is built from SQL functions. Words are lower-cased runs without
white space; characters of scripts that write no spaces are words of their own.
A text of fewer than five words keeps the hash of all its words. A null, empty
or blank text has an empty fingerprint. Places count words from 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS, WINDOW_GRAMS = 5, 16
#: Thai to Burmese, and kana to Hangul.
UNSPACED = "[฀-႟぀-퟿]"
#: Hashes take the upper bits of a number, places the lower ones.
PLACES = 1 << 31


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _merged(values: Column, places: Iterable[int], merge: Callable[..., Column]) -> Column:
    """For every place the merge of the values that many ``places`` further on; those behind the end are null."""
    return _bound(values, lambda all_: F.transform(all_, lambda _, at: merge(*(F.get(all_, at + k) for k in places))))


def _whole(runs: Column, size: int) -> Column:
    """The runs of ``size`` values that end in time; the first one in any case."""
    return _bound(runs, lambda all_: F.slice(all_, F.lit(1), F.greatest(F.size(all_) - (size - 1), F.lit(1))))


def winnow(text: Column | str, gram_words: int = GRAM_WORDS, window_grams: int = WINDOW_GRAMS) -> Column:
    """The fingerprint of a text: an array of ``hash`` and ``place``, by place."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.filter(F.split(F.lower(F.coalesce(spaced, F.lit(""))), r"\s++"), lambda word: word != "")
    grams = _whole(_merged(F.transform(words, lambda word: F.xxhash64(word)), range(gram_words), F.xxhash64), gram_words)

    def kept(grams: Column) -> Column:
        ranks = F.transform(grams, lambda gram, place: F.shiftright(gram, 32) * F.lit(PLACES) + (F.lit(PLACES - 1) - place))
        # The least of a window is the least of overlapping shorter runs.
        part = math.isqrt(window_grams)
        least = _merged(_merged(ranks, range(part), _least), [*range(0, window_grams - part, part), window_grams - part], _least)
        return F.transform(F.array_distinct(_whole(least, window_grams)), lambda rank: _place(rank, grams))

    return _bound(grams, kept)


def _least(first: Column, *others: Column) -> Column:
    return F.least(first, *others) if others else first


def _place(rank: Column, grams: Column) -> Column:
    place = (F.lit(PLACES - 1) - F.pmod(rank, F.lit(PLACES))).cast("int")
    return F.struct(F.get(grams, place).alias("hash"), place.alias("place"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; 1 for two empty ones."""
    common, union = F.size(F.array_intersect(a["hash"], b["hash"])), F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(union == 0, 1.0).otherwise(common / union)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash:place``, the hash in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(":", F.hex(x["hash"]), x["place"])), ",")
