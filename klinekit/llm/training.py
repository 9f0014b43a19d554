"""Bounded training samples and the sparse arithmetic that the NumPy models share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sample holds about this many texts; longer texts than MAX_CHARS are not used for training.
MAX_ROWS, MAX_CHARS = 4000, 100_000
#: Rows that a sample by group takes of each group at least, on average, if it has them.
GROUP_ROWS = 20


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number of a key: CRC-32 of its text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def sample(rows: DataFrame, key: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """About ``max_rows`` of ``rows``, chosen by a hash of ``key``; all rows if they are no more.

    The same rows come out however the table is partitioned.
    """
    n = rows.count()
    return rows if n <= max_rows else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < (1 << 40) * max_rows // n)


def sample_each(rows: DataFrame, key: str, group: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Like :func:`sample`, but every value of ``group`` gets an equal part of ``max_rows``; smaller groups stay whole."""
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    if sum(sizes.values()) <= max_rows:
        return rows
    part = max(max_rows // len(sizes), GROUP_ROWS)
    limits = rows.sparkSession.createDataFrame([(name, (1 << 40) * part // max(n, part)) for name, n in sizes.items()], f"`{group}` string, _limit long")
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40))
    return rows.join(F.broadcast(limits), group).where(place < F.col("_limit")).select(*rows.columns)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS,
                   metadata: Column | None = None) -> pa.Table:
    """A bounded sample of ``labels`` with their texts: columns ``text``,
    ``metadata`` (a text, empty if not given) and ``label`` (0 or 1).

    The sample is drawn from the labels, so it is small enough to broadcast to
    the scan of the texts. Rows without an id, a label or a text are left out.
    """
    chosen = sample(labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")), "doc_id", max_rows)
    tokens = F.lit("") if metadata is None else metadata
    texts = documents.select("doc_id", "text", tokens.alias("metadata")).where(F.length("text") <= MAX_CHARS)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "label").select("text", "metadata", "label").toArrow()


class SparseRows:
    """Rows of (feature, value) pairs for products with a dense table and back."""

    def __init__(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, n_rows: int, n_features: int):
        self.shape = n_rows, n_features
        self.row, self.feature, self.value = row, feature, value.astype(np.float32)

    def times(self, table: np.ndarray, power: int = 1) -> np.ndarray:
        """For each row, the sum of ``table[feature] * value**power``."""
        return self._sums(self.row, table, self.feature, power, self.shape[0])

    def back(self, grad: np.ndarray, power: int = 1) -> np.ndarray:
        """For each feature, the sum of ``grad[row] * value**power``."""
        return self._sums(self.feature, grad, self.row, power, self.shape[1])

    def _sums(self, to: np.ndarray, table: np.ndarray, source: np.ndarray, power: int, n: int) -> np.ndarray:
        value = self.value**power
        return np.stack([np.bincount(to, weights=column[source] * value, minlength=n) for column in np.ascontiguousarray(table.T)], axis=1).astype(np.float32)


class Adam:
    """Adam steps on a set of arrays, in place."""

    def __init__(self, *arrays: np.ndarray, rate: float):
        self.state = [(a, np.zeros_like(a), np.zeros_like(a)) for a in arrays]
        self.rate, self.t = rate, 0

    def step(self, *grads: np.ndarray) -> None:
        self.t += 1
        rate = self.rate * (1 - 0.999**self.t) ** 0.5 / (1 - 0.9**self.t)
        for (a, m, v), g in zip(self.state, grads, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= rate * m / (np.sqrt(v) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
