"""Many texts at once as flat NumPy arrays: words, lines and hashes of any span.

A batch of texts is one byte array plus the offsets of its texts. Prefix sums
of a polynomial hash give the 64-bit hash of any span (a word, a line, a
character n-gram) in constant time, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space, tab, and the line and page breaks.
SPACES = b" \t\n\v\f\r"
#: Texts are handled in slices of about this many bytes and at most so many rows;
#: a longer text forms a slice of its own.
SLICE_BYTES, SLICE_ROWS = 1_000_000, 8192

BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_table(characters: bytes) -> np.ndarray:
    """For each byte value, whether it is one of ``characters``."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


IS_SPACE = byte_table(SPACES)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


class Texts:
    """A batch of texts; a null text counts as empty. ``lower`` folds A-Z in hashes."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        self.n = len(column)
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + self.n + 1] if self.n else np.zeros(1, np.int64)
        self.offsets = at - at[0]
        self.data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
        self._codes = LOWER_CODES if lower else BYTE_CODES

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every run without white space."""
        solid = ~IS_SPACE[self.data]
        edge = np.zeros(len(solid) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = np.zeros_like(solid), np.zeros_like(solid)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        starts = np.flatnonzero(solid & ~(before & ~edge[:-1]))
        ends = np.flatnonzero(solid & ~(after & ~edge[1:])) + 1
        return starts, ends, self.text_of(starts)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (without the line feed) and text index of every line that is not empty."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1], feeds + 1)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts, len(self.data))[1:]
        ends = ends - (self.data[ends - 1] == 10)
        full = ends > starts
        return starts[full], ends[full], self.text_of(starts[full])

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[self.data] * powers(BASE, len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans; equal bytes give equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * powers(INVERSE, len(self.data) + 1)[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        starts, ends, _ = self.words
        return self.hashes(starts, ends)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and word indexes of all ``size``-byte n-grams inside words."""
        starts, ends, _ = self.words
        counts = np.maximum(ends - starts - size + 1, 0)
        word = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[word]
        return self.hashes(at, at + size), word


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """Cut a column of texts into slices of bounded size, in order."""
    lengths = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    ends, at = np.cumsum(lengths), 0
    while at < len(column):
        done = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, done + SLICE_BYTES, side="right"))
        to = min(max(to, at + 1), at + SLICE_ROWS)
        yield column.slice(at, to - at)
        at = to


def in_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """Apply ``function`` to bounded slices of ``column`` and join the results."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    parts = [function(piece) for piece in slices(column)]
    return pa.concat_arrays(parts) if parts else function(column)


def struct(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct column from equally long arrays."""
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
