"""Exact top-k search by inner product with M-trees.

Vectors are dealt into blocks, and every block gets an M-tree: pages of
vectors under a routing vector, each page with its covering radius and each
entry with its distance to the routing vector. A search takes pages in the
order of the nearest vector they might hold and stops when no page can improve
the result; within a page, the triangle inequality on the stored distances
spares most distance computations.

An M-tree needs a metric. One more component gives all stored vectors the same
length, so the nearest vector by Euclidean distance is the one with the
greatest inner product. Scores are integers and exact.

Vectors that are null, or hold a null or a value that is not finite, take no
part. Shorter vectors count as padded with zeros. Equal scores go to the
smaller ``vec_id``. Stored rows that repeat a ``vec_id`` are separate answers;
queries that do are one query, with the smallest of their vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAGE_ROWS = 128
#: Stored vectors, and queries, that meet in one task.
BLOCK_ROWS, QUERY_ROWS = 16_384, 4_096
#: Distances are rounded; bounds allow for this share of error.
SLACK = 1e-9


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector takes no part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class MTree:
    """Pages of nearby vectors, under routing vectors that are pages' members themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = squares.max(initial=0)
        self.points = np.hstack([self.vectors.astype(np.float64), np.sqrt(self.length - squares)[:, None]])
        self.pages: list[tuple[np.ndarray, np.ndarray]] = []
        routes, waiting = [], [np.arange(len(ids))]
        while waiting:
            rows = waiting.pop()
            center = rows[0]
            far = self._distances(rows, self.points[center])
            if len(rows) <= PAGE_ROWS or not far.max():
                for at in range(0, len(rows), PAGE_ROWS):
                    page = rows[at : at + PAGE_ROWS]
                    self.pages.append((page, far[at : at + PAGE_ROWS]))
                    routes.append(center)
                continue
            # Split between two distant members; equal distances split by order, so both halves hold rows.
            other = rows[far.argmax()]
            lean = far - self._distances(rows, self.points[other])
            half = np.argsort(lean, kind="stable")
            cut = int(np.clip(np.searchsorted(lean[half], 0), len(rows) // 8, len(rows) - len(rows) // 8))
            waiting += [rows[np.sort(half[:cut])], rows[np.sort(half[cut:])]]
        self.routes = self.points[np.array(routes, dtype=np.int64)]
        self.radii = np.array([far.max() for _, far in self.pages])

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(axis=1))

    def search(self, query: np.ndarray, k: int, own_id: int) -> list[tuple[int, int]]:
        """The best ``k`` of (score, id), best first, without ``own_id``."""
        point = np.append(query.astype(np.float64), 0.0)
        base, slack = (point**2).sum() + self.length, SLACK * (1 + np.sqrt((point**2).sum() + self.length))
        to_route = np.sqrt(((self.routes - point) ** 2).sum(axis=1))
        bounds = np.maximum(to_route - self.radii, 0)
        best: list[tuple[int, int]] = []  # a heap of (score, -id): the worst comes first
        reach = np.inf
        for p in np.argsort(bounds, kind="stable"):
            if bounds[p] > reach + slack:
                break
            rows, far = self.pages[p]
            rows = rows[(np.abs(to_route[p] - far) <= reach + slack) & (self.ids[rows] != own_id)]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                close = scores >= best[0][0]
                rows, scores = rows[close], scores[close]
            top = np.lexsort((self.ids[rows], -scores))[:k]
            for score, vec_id in zip(scores[top].tolist(), self.ids[rows[top]].tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, (score, -vec_id))
                elif (score, -vec_id) > best[0]:
                    heapq.heapreplace(best, (score, -vec_id))
            if len(best) == k:
                reach = np.sqrt(max(base - 2 * best[0][0], 0))
        return [(score, -vec_id) for score, vec_id in sorted(best, reverse=True)]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to ``width``."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the greatest inner product, its own id left out.

    Both have ``vec_id`` and ``vector``, an array of integers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = (x.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "vector") for x in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, query_width or 0, 1)
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-m // QUERY_ROWS) or 1
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    stored = vectors.withColumn("block", own(blocks)).withColumn("part", numbers(query_blocks))
    asked = queries.withColumn("part", own(query_blocks)).withColumn("block", numbers(blocks))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(ours) and len(theirs):
            tree = MTree(ours["vec_id"].to_numpy(), _matrix(ours["vector"], width))
            for query_id, query in zip(theirs["vec_id"].to_pylist(), _matrix(theirs["vector"], width), strict=True):
                found += ((query_id, vec_id, score) for score, vec_id in tree.search(query, k, query_id))
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    found = stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
