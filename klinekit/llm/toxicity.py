"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the mean of the vectors of its character n-grams and of itself, a
text is the mean of its words, and a linear softmax reads that mean. Vectors
and softmax are trained together. A misspelling that training never saw still
shares most n-gram vectors with the word it stands for.

A null or empty text gets the score of a text without evidence. Training takes
a few thousand labelled texts; from some hundred it learns them by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from klinekit.llm.textarrays import Texts, in_slices, mix, slices
from klinekit.llm.training import MAX_ROWS, Adam, SparseRows, labelled_texts, sigmoid

#: Length of the n-grams inside words, and of those that touch a word's start or end.
GRAM_BYTES, EDGE_BYTES = 5, (4, 6)
BUCKET_BITS = 18
#: Means of many words are small; training scales them up.
SCALE = 100


def bag(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, bucket and weight of every word and n-gram; a text's weights sum to 1."""
    starts, ends, text = texts.words
    inner, at = texts.grams(GRAM_BYTES)
    hashes, word = [texts.word_hashes, mix(inner)], [np.arange(len(text)), at]
    for size in EDGE_BYTES:
        at = np.flatnonzero(ends - starts >= size)
        hashes += [mix(texts.hashes(starts[at], starts[at] + size) + np.uint64(1)), mix(texts.hashes(ends[at] - size, ends[at]) + np.uint64(2))]
        word += [at, at]
    word = np.concatenate(word)
    units = np.bincount(word, minlength=len(text))
    words = np.bincount(text, minlength=texts.n)
    buckets = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return text[word], buckets, 1 / (units[word] * words[text[word]])


@dataclass(frozen=True)
class ToxicityModel:
    """``vectors`` of the subwords, and the softmax ``weights`` and ``bias`` that read their mean."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def evidence(self) -> np.ndarray:
        """What each subword adds to the log-odds: its vector seen through the softmax."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, width: int = 4, epochs: int = 60, decay: float = 1e-3, min_texts: int = 15,
          max_share: float = 0.1, seed: int = 3) -> ToxicityModel:
    """Fit vectors and softmax together by full-batch Adam on the cross-entropy.

    Subwords found in fewer than ``min_texts`` texts, or in more than
    ``max_share`` of them, keep a zero vector: the former would only help to
    learn single texts by heart, the latter say little.
    """
    rows, buckets, values, n = [], [], [], 0
    for piece in slices(texts):
        row, bucket, value = bag(Texts(piece, lower=True))
        keys, place = np.unique((row + n) << BUCKET_BITS | bucket, return_inverse=True)
        rows.append(keys >> BUCKET_BITS)
        buckets.append(keys & ((1 << BUCKET_BITS) - 1))
        values.append(np.bincount(place, weights=value))
        n += len(piece)
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    weights = rng.normal(0, 1, (width, 2)).astype(np.float32)
    bias = np.log([1 - share, share]).astype(np.float32)
    if not n:
        return ToxicityModel(vectors * 0, weights, bias)
    row, bucket, value = (np.concatenate(x) for x in (rows, buckets, values))
    spread = np.bincount(bucket, minlength=1 << BUCKET_BITS)
    common = (spread >= min_texts) & (spread <= max(max_share * n, min_texts))
    used = common[bucket]
    bags = SparseRows(row[used], bucket[used], value[used] * SCALE, n, 1 << BUCKET_BITS)
    vectors[~common] = 0
    target = np.eye(2, dtype=np.float32)[labels]
    adam = Adam(vectors, weights, bias, rate=0.05)
    for _ in range(epochs):
        mean = bags.times(vectors)
        logits = mean @ weights + bias
        error = sigmoid(logits[:, 1:] - logits[:, :1])
        error = (np.hstack([1 - error, error]) - target) / n
        adam.step(bags.back(error @ weights.T) + decay * vectors, mean.T @ error, error.sum(axis=0))
    return ToxicityModel(vectors * SCALE, weights, bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from the texts of about ``max_rows`` labelled documents."""
    rows = labelled_texts(documents, labels, label, max_rows)
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy())


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""
    evidence, bias = model.evidence(), float(model.bias[1] - model.bias[0])

    def score(column: pa.Array) -> pa.Array:
        texts = Texts(column, lower=True)
        row, bucket, value = bag(texts)
        return pa.array(sigmoid(bias + np.bincount(row, weights=evidence[bucket] * value, minlength=texts.n)))

    return arrow_udf(lambda column: in_slices(score, column), "double")(text)
