"""Pack tokenised documents, in order, into sequences of bounded length.

Documents are read in their stored order and laid end to end. Where to cut is
chosen by dynamic programming: a cut at a document's end is free, one at a
sentence's end costs a little, one inside a sentence costs more, and every
unused place of a sequence costs one. The best predecessor of a cut lies in a
sliding window, so a monotone queue finds it in constant time.

Each partition is packed by itself, in blocks of bounded size, with nothing
shuffled; at most one poorly filled sequence per partition remains. A null or
empty text yields only the end mark. Rows are packed as they come, repeated
rows too.
"""

from __future__ import annotations

import os
import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from klinekit.llm.textarrays import slices

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Costs of a cut, in unused places.
SENTENCE_COST, INNER_COST = 8, 64
#: Long stretches without a sentence end may be cut every so many tokens.
INNER_STEP = 256
#: Tokens that are packed together, and distinct words whose tokens are remembered.
BLOCK_TOKENS, KNOWN_WORDS = 1_000_000, 300_000
#: Stands for the end of a text among its words: no word holds a line feed.
TEXT_END, TEXT_END_ID = "\n", 0xFFFFFFFF

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, for lower-casing tokenizers that split at spaces and between letters and marks.

    Texts share most of their words, so each distinct word is encoded once.
    """

    #: Marks that may follow a word directly and form a unit of their own there.
    MARKS = ".,!?;:*$#%&|"

    def __init__(self, file: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.units = Tokenizer.from_file(file), Tokenizer.from_file(file)
        # Units come lower-cased, composed and apart, so the same model can skip those steps.
        self.units.normalizer = normalizers.Sequence([])
        self.units.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.forget()
        n = max(self.tokenizer.get_vocab_size(), END_ID) + 1
        self.ends_unit, self.ends_sentence = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_unit[i] = token.endswith("</w>")
            self.ends_sentence[i] = self.ends_unit[i] and token[:1] in ".!?"

    def forget(self) -> None:
        """Give up the words learnt so far."""
        self.known: dict[str, bytes] = {"": b"", TEXT_END: TEXT_END_ID.to_bytes(4, "little")}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words. Runs of letters and the marks behind them are units, encoded all in one call."""
        parts = {word: word.rstrip(self.MARKS) for word in words}
        parts = {word: (base, word[len(base) :]) for word, base in parts.items() if base.isalpha() or not base}
        units = list({unit for pair in parts.values() for unit in pair}.difference(self.known))
        ids = np.array(self.units.encode_batch_fast([unicodedata.normalize("NFC", " ".join(units))], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_unit[ids]) + 1
        if len(ends) == len(units):
            data, at = ids.tobytes(), 0
            for unit, end in zip(units, (4 * ends).tolist(), strict=True):
                self.known[unit] = data[at:end]
                at = end
        else:
            self.known |= {unit: self._ids(unit) for unit in units}
        for word, (base, marks) in parts.items():
            self.known[word] = self.known[base] + self.known[marks]
        self.known |= {word: self._ids(word) for word in words if word not in parts}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end mark behind it, and where each text ends."""
        whole, pieces = {}, []
        for k, text in enumerate(texts):
            if text and ("<|" in text or "\u03a3" in text):  # special tokens, and a capital whose small form depends on its place
                whole[f"\n{k}"] = self._ids(text)
                pieces.append(f"\n{k}")
            else:
                pieces.append((text or "").lower().replace("\n", " "))
        words = f" {TEXT_END} ".join([*pieces, ""])[:-1].split(" ")
        new = set(words).difference(self.known, whole)
        if new and len(self.known) > KNOWN_WORDS:
            self.forget()
            new = set(words).difference(self.known, whole)
        self._learn(new)
        known = self.known | whole if whole else self.known
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4").copy()
        ends = np.flatnonzero(ids == TEXT_END_ID)
        ids[ends] = END_ID
        return ids, ends + 1


@cache
def word_tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for each file and Python process."""
    return WordTokenizer(file)


def choose_cuts(places: list[int], costs: list[int], limit: int) -> list[int]:
    """The cheapest way from the first to the last of ``places`` in steps of at most ``limit``.

    ``places`` ascend by at most ``limit`` at a time; ``costs`` are those of
    cutting there. Returns the chosen places, the first left out.
    """
    reach, came_from = [places[0]], [0]
    window = deque([0])
    for j in range(1, len(places)):
        at = places[j]
        while places[window[0]] < at - limit:
            window.popleft()
        came_from.append(window[0])
        total = reach[window[0]] + limit + costs[j]
        while window and reach[window[-1]] >= total:
            window.pop()
        window.append(j)
        reach.append(total)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came_from[j]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; keeps only the tokens not yet packed."""

    def __init__(self, tokenizer: WordTokenizer, limit: int, first_sequence: int):
        self.tokenizer, self.limit, self.sequence = tokenizer, limit, first_sequence
        self.ids: list[bytes] = []
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens, tokens already packed
        self.waiting = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        ids, ends = self.tokenizer.encode(texts)
        self.ids.append(ids.tobytes())
        self.docs += zip(doc_ids, np.diff(ends, prepend=0).tolist(), repeat(0))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pack what waits; unless it is the last call, the final sequence goes on waiting."""
        data = b"".join(self.ids)
        ids = np.frombuffer(data, dtype="<u4")
        left = np.array([n - done for _, n, done in self.docs])
        ends = np.cumsum(left)
        cost = np.full(len(ids) + 1, -1, dtype=np.int64)
        cost[::INNER_STEP] = INNER_COST
        cost[np.flatnonzero(self.tokenizer.ends_sentence[ids]) + 1] = SENTENCE_COST
        cost[0], cost[ends] = 0, 0
        places = np.flatnonzero(cost >= 0)
        cuts = np.array([0, *choose_cuts(places.tolist(), cost[places].tolist(), self.limit)])
        if not last:
            cuts = cuts[:-1]
        stop = cuts[-1]
        starts = np.union1d(cuts, ends - left)
        starts = starts[starts < stop]
        lengths = np.diff(starts, append=stop)
        doc, window = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right") - 1
        doc_ids, sizes, done = zip(*self.docs, strict=True)
        begun = ends - left - np.array(done)
        bounds = np.append(starts, stop).astype(np.int32) * 4
        batch = pa.RecordBatch.from_arrays([
            pa.array(doc_ids, pa.int64()).take(pa.array(doc)),
            pa.array(starts - begun[doc]),
            pa.array(lengths),
            pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]),
            pa.array(np.array(sizes)[doc]),
            pa.array(self.sequence + window),
            pa.array(starts - cuts[window]),
        ], names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(ends, stop, side="right"))
        self.docs = [(i, n, n - int(min(ends[k] - stop, left[k]))) for k, (i, n, _) in enumerate(self.docs[rest:], rest)]
        self.ids, self.waiting = [data[4 * stop :]], len(ids) - int(stop)
        return batch


def pack(documents: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of its document's ids before it, ``doc_tokens`` the
    document's ids with the end mark, and ``offset`` the piece's place in
    sequence ``sequence_id``. The file must exist on all executors; it
    defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        packer = Packer(word_tokenizer(file), sequence_tokens, TaskContext.get().partitionId() << 33)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                packer.add(batch.column(0).slice(at, len(texts)).to_pylist(), texts.to_pylist())
                if packer.waiting >= BLOCK_TOKENS:
                    yield packer.pack(last=False)
                at += len(texts)
        if packer.waiting:
            yield packer.pack(last=True)
        # The process may wait for other work with what it holds.
        packer.tokenizer.forget()

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)
