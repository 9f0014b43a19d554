"""Quality scores from a factorisation machine.

Features are the hashed words of a text, its structure (lengths, and the
shares of capitals, symbols, repeats and so on, cut into bins) and any
metadata tokens. Every pair of features interacts through the product of their
low-rank vectors. The sum over all pairs equals half the difference between
the square of the sum and the sum of the squares, so a text is scored in time
linear in its features.

A null or empty text is scored by its structure features alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from klinekit.llm.textarrays import Texts, byte_table, mix, slices
from klinekit.llm.training import MAX_ROWS, Adam, SparseRows, labelled_texts, sigmoid

BUCKET_BITS = 17
BINS = 16
#: Characters whose count per word describes how a text is built.
KINDS = [byte_table(bytes(range(65, 91))), byte_table(b"0123456789"), byte_table(b"#*$%&<>{}"), byte_table(b"|"),
         byte_table(b"!"), byte_table(b".?"), byte_table(b"\n")]


def structure(texts: Texts) -> np.ndarray:
    """One row of bin numbers per text: length, word length, distinct words and shares of character kinds."""
    _, _, text = texts.words
    words = np.bincount(text, minlength=texts.n)
    some = np.maximum(words, 1)
    codes = np.unique(text.astype(np.uint64) << np.uint64(50) | texts.word_hashes >> np.uint64(14))
    distinct = np.bincount((codes >> np.uint64(50)).astype(np.int64), minlength=texts.n)
    shares = [texts.per_text(kind[texts.data]) / some for kind in KINDS]
    logs = [np.log2(1 + words), 2 * np.log2(1 + np.diff(texts.offsets) / some), BINS * distinct / some]
    return np.clip(np.stack([*logs, *(2 * np.log2(1 + 100 * share) for share in shares)], axis=1), 0, BINS - 1).astype(np.int64)


def features(texts: Texts, metadata: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, bucket and value of every feature."""
    _, _, text = texts.words
    _, _, owner = metadata.words
    bins = structure(texts)
    kinds = mix((np.arange(bins.shape[1]) * BINS + bins + 1).astype(np.uint64).ravel())
    hashes = np.concatenate([texts.word_hashes, kinds, mix(metadata.word_hashes + np.uint64(1))])
    weight = 1 / np.sqrt(np.maximum(np.bincount(text, minlength=texts.n), 1))
    rows = np.concatenate([text, np.repeat(np.arange(texts.n), bins.shape[1]), owner])
    return rows, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([weight[text], np.ones(len(kinds) + len(owner))])


@dataclass(frozen=True)
class FactorisationMachine:
    """``bias``, linear ``weights`` and low-rank ``vectors`` per feature bucket."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every row, and the sums of its feature vectors."""
        sums = rows.times(self.vectors)
        squares = rows.times((self.vectors**2).sum(axis=1, keepdims=True), power=2)
        return self.bias + rows.times(self.weights)[:, 0] + 0.5 * ((sums**2).sum(axis=1) - squares[:, 0]), sums


def train(texts: pa.Array, metadata: pa.Array, labels: np.ndarray, rank: int = 4, epochs: int = 60, decay: float = 1e-4, min_texts: int = 10, seed: int = 5) -> FactorisationMachine:
    """Fit by full-batch Adam on the cross-entropy. Features found in fewer than ``min_texts`` texts are left out."""
    parts, n = [], 0
    for piece in slices(texts):
        row, bucket, value = features(Texts(piece, lower=True), Texts(metadata.slice(n, len(piece))))
        parts.append((row + n, bucket, value))
        n += len(piece)
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    model = FactorisationMachine(np.full(1, np.log(share / (1 - share)), np.float32), np.zeros((1 << BUCKET_BITS, 1), np.float32), rng.normal(0, 0.02, (1 << BUCKET_BITS, rank)).astype(np.float32))
    if not n:
        return FactorisationMachine(model.bias, model.weights, model.vectors * 0)
    row, bucket, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    common = np.bincount(np.unique(row << BUCKET_BITS | bucket) & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS) >= min_texts
    model.vectors[~common] = 0
    used = common[bucket]
    rows = SparseRows(row[used], bucket[used], value[used], n, 1 << BUCKET_BITS)
    adam = Adam(model.bias, model.weights, model.vectors, rate=0.02)
    for _ in range(epochs):
        logits, sums = model.log_odds(rows)
        error = ((sigmoid(logits) - labels) / n).astype(np.float32)[:, None]
        pairs = rows.back(error * sums) - model.vectors * rows.back(error, power=2)
        adam.step(error.sum(axis=0), rows.back(error) + decay * model.weights, pairs + decay * model.vectors)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", metadata: Column | None = None, max_rows: int = MAX_ROWS) -> FactorisationMachine:
    """Learn from the texts of about ``max_rows`` labelled documents; ``metadata`` as in :func:`quality`."""
    rows = labelled_texts(documents, labels, label, max_rows, metadata)
    return train(rows["text"].combine_chunks(), rows["metadata"].combine_chunks(), rows["label"].to_numpy())


def quality(text: Column | str, model: FactorisationMachine, metadata: Column | None = None) -> Column:
    """Probability that a text is good. ``metadata`` is a text of space-separated tokens, such as ``type=news``."""

    def score(column: pa.Array, tokens: pa.Array) -> pa.Array:
        parts, at = [np.zeros(0)], 0
        for piece in slices(column):
            row, bucket, value = features(Texts(piece, lower=True), Texts(tokens.slice(at, len(piece))))
            parts.append(sigmoid(model.log_odds(SparseRows(row, bucket, value, len(piece), 1 << BUCKET_BITS))[0]))
            at += len(piece)
        return pa.array(np.concatenate(parts).astype(np.float64))

    return arrow_udf(score, "double")(text, F.lit("") if metadata is None else metadata)
