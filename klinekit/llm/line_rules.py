"""Line-first cleaning: judge every line, drop the bad ones, then judge the text by what it lost.

Lines fail for one of these reasons: navigation (many ``|`` separators),
symbols stuck to most words, shouting (capitals with exclamation marks), no
sentence end in a line long enough to be prose, boilerplate words in a short
line, or being a repeat of an earlier line. A text is rejected when the
failed lines hold too large a share of its words, when it has very few words,
or when it repeats itself too much.

A null text counts as empty and is rejected; a text is always judged whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from klinekit.llm.textarrays import SPACES, Texts, byte_table, in_slices, mix, struct

SYMBOLS = b"#*$%&|<>"
ENDINGS = b".!?"
#: Words that mark a short line as page furniture.
BOILERPLATE = ("cookie", "cookies", "javascript", "login", "subscribe", "unsubscribe", "newsletter", "copyright",
               "sitemap", "password", "checkout")
WINDOW = 5

REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lost_words long, clean_text string")


@dataclass(frozen=True)
class LineRules:
    """Thresholds; the defaults suit web prose."""

    separator_share: float = 0.25
    symbol_word_share: float = 0.4
    capital_share: float = 0.7
    prose_words: int = 30
    furniture_words: int = 10
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_share: float = 0.2


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs earlier, and whether it occurs anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere


def repeated_words(texts: Texts) -> np.ndarray:
    """For each word, whether it lies in a window of five words found twice or more in its text."""
    _, _, text = texts.words
    n = len(text)
    steps = np.zeros(n + 1, dtype=np.int64)
    if n >= WINDOW:
        keys = np.zeros(n - WINDOW + 1, dtype=np.uint64)
        for k in range(WINDOW):
            keys = mix(keys + texts.word_hashes[k : n - WINDOW + 1 + k])
        at = np.flatnonzero(text[: n - WINDOW + 1] == text[WINDOW - 1 :])
        _, again = repeated(mix(keys[at] + text[at].astype(np.uint64)))
        at = at[again]
        steps = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
    return np.cumsum(steps[:-1]) > 0


def judge(column: pa.Array, rules: LineRules, with_text: bool) -> pa.Array:
    texts = Texts(column, lower=False)
    data, (w_start, w_end, w_text), (l_start, l_end, l_text) = texts.data, texts.words, texts.lines
    line_of = np.searchsorted(l_start, w_start, side="right") - 1
    words = np.bincount(line_of, minlength=len(l_start))
    real = words > 0

    def in_lines(characters: bytes) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(byte_table(characters)[data], out=sums[1:])
        return sums[l_end] - sums[l_start]

    def words_with(flags: np.ndarray) -> np.ndarray:
        return np.bincount(line_of[flags], minlength=len(l_start))

    earlier = np.zeros(len(l_start), dtype=bool)
    at = np.flatnonzero(real)
    earlier[at], _ = repeated(mix(texts.hashes(l_start[at], l_end[at]) + l_text[at].astype(np.uint64)))

    some = np.maximum(words, 1)
    long = w_end - w_start > 1
    symbol_words = words_with(byte_table(SYMBOLS)[data[w_end - 1]] & long)
    separators = words_with((data[w_start] == ord("|")) & ~long)
    capitals = in_lines(bytes(range(65, 91)))
    letters = capitals + in_lines(bytes(range(97, 123)))
    folded = Texts(column, lower=True).word_hashes
    furniture = words_with(np.isin(folded, Texts(pa.array(BOILERPLATE), lower=True).word_hashes))
    bad = real & (
        earlier
        | (separators >= rules.separator_share * some)
        | (symbol_words >= rules.symbol_word_share * some)
        | ((capitals > rules.capital_share * letters) & (in_lines(b"!") >= 0.5 * some) & (letters > 0))
        | ((in_lines(ENDINGS) == 0) & (words >= rules.prose_words))
        | ((furniture > 0) & (words <= rules.furniture_words))
    ) if len(data) else real

    solid = ~byte_table(SPACES)[data] & ((data & 0xC0) != 0x80)
    clean = pa.nulls(texts.n, pa.string())
    if with_text:
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        stop = np.minimum(l_end + 1, texts.offsets[l_text + 1])
        np.add.at(edges, l_start[bad], 1)
        np.add.at(edges, stop[bad], -1)
        keep = np.cumsum(edges[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(texts.per_text(keep))]).astype(np.int64)
        clean = pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(ends), pa.py_buffer(data[keep].tobytes())).cast(pa.string())
    return struct(
        n_words=np.bincount(w_text, minlength=texts.n),
        word_chars=texts.per_text(solid),
        n_symbols=texts.per_text(byte_table(SYMBOLS)[data]),
        n_dup_lines=np.bincount(l_text[earlier], minlength=texts.n),
        n_repeat_words=np.bincount(w_text[repeated_words(texts)], minlength=texts.n),
        lost_words=np.bincount(l_text, weights=words * bad, minlength=texts.n).astype(np.int64),
        clean_text=clean,
    )


def line_report(text: Column | str, rules: LineRules = LineRules(), with_text: bool = False) -> Column:
    """Counts of a text and of the words in its failed lines, as one struct.

    ``with_text`` also returns the text without its failed lines.
    """
    return arrow_udf(lambda column: in_slices(lambda part: judge(part, rules, with_text), column), REPORT)(text)


def fails_base(report: Column, rules: LineRules) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (report["n_words"] < rules.min_words) | (report["n_repeat_words"] > rules.max_repeat_share * report["n_words"])


def keeps(report: Column, rules: LineRules) -> Column:
    """Whether a text passes: it meets the base rules and its failed lines hold few of its words."""
    return ~fails_base(report, rules) & (report["lost_words"] <= rules.max_lost_share * report["n_words"])


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents worth keeping, each without its failed lines; all columns stay."""
    name = "_line_report"
    while name in documents.columns:
        name += "_"
    judged = documents.withColumn(name, line_report("text", rules, with_text=True)).where(keeps(F.col(name), rules))
    return judged.withColumn("text", F.col(name)["clean_text"]).drop(name)
