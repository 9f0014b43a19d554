"""Interleave sources by target weights with Pfair scheduling.

The documents of each source are dealt into blocks. Block ``k`` of a source
with share ``w`` may take a slot from ``floor(k / w)`` on and must have one
before ``ceil((k + 1) / w)``. Serving the released block with the earliest
deadline meets every deadline, so at any point each source is less than one
block away from its share. Releases and deadlines come from exact whole
numbers, so this holds for tables of any length.

Every document keeps its place in the result. Once a source has run out, its
slots are passed over and the others keep their proportions. Documents without
a source form a source of their own.

The driver runs through the schedule once and keeps only where each stretch of
it begins; tasks work out the stretches.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 16
#: Blocks that one task places.
STRETCH = 65_536
#: Up to this many blocks, their slots are broadcast instead of shuffling the documents.
BROADCAST_BLOCKS = 500_000
#: Rows that one task numbers at most, on average.
CHUNK_ROWS = 50_000


def whole_weights(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exactly the proportions of the weights, by source name."""
    if any(not 0 < w < math.inf for w in weights.values()):
        raise ValueError("weights must be positive and finite")
    exact = {s: Fraction(weights[s]) for s in sorted(weights, key=lambda s: (s is not None, s))}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def schedule(weights: list[int], blocks: list[int], done: list[int] | None = None, slot: int = 0) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) of all ``blocks``: earliest deadline first among released ones.

    Sources go by their place in the lists. To resume, give the blocks of each
    source that are ``done`` and the next ``slot``.
    """
    total, done = sum(weights), list(done or [0] * len(weights))
    waiting = [(done[i] * total // w, i) for i, w in enumerate(weights) if done[i] < blocks[i]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(done[i] + 1) * total // weights[i]), i))
        deadline, i = heapq.heappop(ready)
        assert slot < deadline
        yield i, done[i], slot
        done[i] += 1
        slot += 1
        if done[i] < blocks[i]:
            heapq.heappush(waiting, (done[i] * total // weights[i], i))


def stretches(weights: list[int], blocks: list[int], length: int) -> list[tuple[int, list[int]]]:
    """The first slot of every ``length`` blocks of the schedule, and the blocks of each source done before."""
    starts, done = [], [0] * len(weights)
    for n, (source, block, slot) in enumerate(schedule(weights, blocks)):
        if n % length == 0:
            starts.append((slot, done.copy()))
        done[source] = block + 1
    return starts


def block_slots(spark: SparkSession, weights: list[int], blocks: list[int]) -> DataFrame:
    """The slot (``_mix_at``) of every block (``_mix_turn``) of every source (``_mix_source``)."""
    length = max(STRETCH, len(weights))
    starts = stretches(weights, blocks, length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.to_pylist():
                columns = zip(*islice(schedule(weights, blocks, start["done"], start["slot"]), length), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["_mix_source", "_mix_turn", "_mix_at"])

    rows = spark.createDataFrame(starts, "slot long, done array<long>").repartition(max(len(starts), 1))
    slots = rows.mapInArrow(place, "_mix_source long, _mix_turn long, _mix_at long")
    return F.broadcast(slots) if sum(blocks) <= BROADCAST_BLOCKS else slots


def tempered_weights(documents: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Weights proportional to a power of each source's number of documents; below 1 it lifts small sources."""
    return {source: float(n) ** power for source, n in _sizes(documents).items()}


def _sizes(documents: DataFrame) -> dict[str | None, int]:
    return {r["source"]: r["count"] for r in documents.groupBy("source").count().collect()}


def _numbered(documents: DataFrame, source: str, number: str, rows: int) -> DataFrame:
    """Number the ``rows`` rows by source from 0, in an order given by a hash.

    Rows are numbered within chunks of a source and then shifted by what the
    chunks before hold, so no task receives a whole source.
    """
    chunks = max(rows // CHUNK_ROWS, 1) * 4
    key = F.xxhash64("doc_id")
    chunked = documents.withColumn(f"{number}_chunk", F.pmod(key, F.lit(chunks)))
    place = [source, f"{number}_chunk"]
    sizes = chunked.groupBy(*place).agg(F.count("*").alias(f"{number}_size"))
    before = F.sum(f"{number}_size").over(Window.partitionBy(source).orderBy(f"{number}_chunk")) - F.col(f"{number}_size")
    starts = sizes.select(*place, before.alias(f"{number}_before"))
    order = Window.partitionBy(*place).orderBy(key, "doc_id")
    ranked = chunked.withColumn(number, F.row_number().over(order) - 1)
    return ranked.join(starts, place).withColumn(number, F.col(number) + F.col(f"{number}_before")).drop(f"{number}_chunk", f"{number}_before")


def mix(documents: DataFrame, weights: dict[str | None, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``mix_slot`` (the slot of the document's block) and ``mix_position``, by which to sort.

    A source that ``weights`` does not name is an error, so that nothing gets lost.
    """
    clashing = {c: "own" + "_" * len(documents.columns) + c for c in documents.columns if c.startswith("_mix_")}
    if clashing:
        mixed = mix(documents.withColumnsRenamed(clashing), weights, block_rows)
        return mixed.withColumnsRenamed({new: old for old, new in clashing.items()})
    spark, whole, sizes = documents.sparkSession, whole_weights(weights), _sizes(documents)
    for source in sizes:
        if source not in whole:
            raise PySparkValueError(f"no weight for source {'null' if source is None else source}")
    slots = block_slots(spark, list(whole.values()), [-(-sizes.get(source, 0) // block_rows) for source in whole])
    codes = spark.createDataFrame(list(enumerate(whole)), "_mix_source long, _mix_name string")
    coded = documents.join(F.broadcast(codes), F.col("source").eqNullSafe(F.col("_mix_name"))).drop("_mix_name")
    placed = (
        _numbered(coded, "_mix_source", "_mix_number", sum(sizes.values()))
        .withColumn("_mix_turn", F.floor(F.col("_mix_number") / block_rows))
        .join(slots, ["_mix_source", "_mix_turn"])
        .withColumn("mix_slot", F.col("_mix_at"))
    )
    position: Column = F.col("mix_slot") * block_rows + F.col("_mix_number") % block_rows
    return placed.withColumn("mix_position", position).select(*(c for c in documents.columns if c not in ("mix_slot", "mix_position")), "mix_slot", "mix_position")


def in_mixed_order(documents: DataFrame, weights: dict[str | None, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents sorted by the schedule; columns as before."""
    return mix(documents, weights, block_rows).orderBy("mix_position").select(*documents.columns)
