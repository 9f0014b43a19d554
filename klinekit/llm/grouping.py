"""Links within groups that may be very large, and the components that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinekit.checkpoints import cut


def in_blocks(members: DataFrame, key: str, rows_per_block: int, item: str) -> DataFrame:
    """Members of groups of two or more, dealt into tasks of bounded size.

    A group of more than ``rows_per_block`` members is split into blocks, and
    every pair of blocks forms a part of its own, so any two members still
    meet. Adds ``part``, which tells the parts of a group apart.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / rows_per_block)
    mine = F.pmod(F.xxhash64(item), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(mine, other) * blocks + F.greatest(mine, other))
    return members.join(sizes, key).withColumn("part", F.explode(pairs)).drop("_size")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` into tables of about ``rows`` rows that cut no group.

    Also yields each row's group number.
    """
    waiting: list[pa.RecordBatch] = []

    def cut_up(table: pa.Table, last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Tables of whole groups; unless these are the last rows, the final group goes on waiting."""
        change = np.zeros(len(table), dtype=bool)
        change[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        bounds, number, at = np.append(np.flatnonzero(change), len(table)), np.cumsum(change), 0
        stop = int(bounds[-1 if last else -2]) if len(table) else 0
        while at < stop:
            to = min(int(bounds[np.searchsorted(bounds, min(at + rows, stop))]), stop)
            yield table.slice(at, to - at).combine_chunks(), number[at:to]
            at = to
        waiting[:] = table.slice(stop).combine_chunks().to_batches()

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield from cut_up(pa.Table.from_batches(waiting), last=False)
    if waiting:
        yield from cut_up(pa.Table.from_batches(waiting), last=True)


def spanning_links(group: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows which chains of similar rows of a group connect.

    ``group`` holds ascending group numbers; ``similar(a, b)`` tells for pairs
    of row numbers whether they are linked. All groups advance together: in
    every round each takes one reached row and compares it with the rows not
    reached yet, so rows that belong together are hardly compared twice.
    """
    reached = np.zeros(len(group), dtype=bool)
    rows, found = np.arange(len(group)), [(rows_none := np.zeros(0, np.int64), rows_none)]
    while len(rows):
        first = np.flatnonzero(np.diff(group[rows], prepend=group[rows[0]] - 1))
        counts = np.diff(first, append=len(rows))
        pivots = np.minimum.reduceat(np.where(reached[rows], rows, rows + len(group)), first) % len(group)
        pivot = np.repeat(pivots, counts)
        fresh = ~reached[rows] & (rows != pivot)
        a, b = pivot[fresh], rows[fresh]
        hit = similar(a, b) if len(a) else np.zeros(0, bool)
        found.append((a[hit], b[hit]))
        reached[b[hit]] = True
        active = np.repeat(np.add.reduceat(fresh.astype(np.int64), first) > np.bincount(np.repeat(np.arange(len(first)), counts)[fresh][hit], minlength=len(first)), counts)
        rows = rows[active & (rows != pivot)]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from every node of ``links`` (columns ``a`` and ``b``), as ``component``.

    Alternating star contraction: each round points the larger neighbours of a
    node, then the smaller ones, at the smallest node known there. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
        edges = cut(small.union(lowest).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
