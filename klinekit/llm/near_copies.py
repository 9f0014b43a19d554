"""Near-copy detection with MinHash bands and odd sketches.

Every text becomes a set of word shingles. Texts with equal sets form a class
that goes on as one. MinHash samples of a set give band keys: sets that share
one meet in a bucket. Folded into a parity bitmap (an odd sketch), the samples
also tell, by the bits in which two bitmaps differ, how similar two sets of a
bucket are. What passes is confirmed on the full sets, and confirmed links
form the components.

With 32 bands of 4 samples, a pair at the threshold of 0.8 shares no band once
in 20 million cases; the bitmaps turn away fewer such pairs than that.

A text without words has an empty set and is linked with nothing, as is a row
without a ``doc_id``. Rows that repeat a ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from klinekit.checkpoints import cut, new_folder
from klinekit.llm.grouping import components, in_blocks, spanning_links, whole_groups
from klinekit.llm.textarrays import Texts, in_slices, mix, struct

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
SAMPLES, BANDS, BAND_SAMPLES = 256, 32, 4
SKETCH_BITS = 1024
#: Bitmaps may show this much less similarity than asked for, as samples vary.
SKETCH_MARGIN = 0.17
#: Members of a bucket, and full sets, that one task compares at most (twice that, for two blocks).
BUCKET_ROWS, SET_ROWS = 20_000, 2_000
#: Below this many ids, a list of ids is broadcast instead of shuffling the texts.
BROADCAST_IDS = 2_000_000

_seeds = np.random.default_rng(11).integers(0, 2**32, (2, SAMPLES), dtype=np.uint32) | np.uint32(1)


def shingles(texts: Texts, size: int) -> np.ndarray:
    """Sorted distinct codes of all shingles: 14 bits of text index, then 50 of hash.

    A text of fewer than ``size`` words has one shingle, its whole sequence of words.
    """
    _, _, text = texts.words
    words = np.bincount(text, minlength=texts.n)
    length = np.minimum(words, size)[text]
    first = np.arange(len(text)) - np.repeat(np.cumsum(words) - words, words)
    at = np.flatnonzero(first + length <= words[text])
    at = at[(words[text[at]] >= size) | (first[at] == 0)]
    codes = length[at].astype(np.uint64)
    for k in range(size):
        inside = k < length[at]
        codes[inside] = mix(codes[inside] + texts.word_hashes[at[inside] + k])
    return np.unique(text[at].astype(np.uint64) << np.uint64(50) | codes >> np.uint64(14))


def split_codes(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the codes, and where those of each of ``n`` texts begin and end."""
    return codes & np.uint64((1 << 50) - 1), np.searchsorted(codes, np.arange(n + 1).astype(np.uint64) << np.uint64(50))


def signature(column: pa.Array, size: int) -> pa.Array:
    texts = Texts(column, lower=True)
    codes, bounds = split_codes(shingles(texts, size), texts.n)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    keys = np.zeros((2, texts.n), dtype=np.uint64)
    samples = np.zeros((SAMPLES, len(full)), dtype=np.uint64)
    if len(full):
        spread = mix(codes)
        keys[0, full] = np.add.reduceat(spread, bounds[full])
        keys[1, full] = np.add.reduceat(mix(spread + np.uint64(1)), bounds[full])
        small = (spread >> np.uint64(32)).astype(np.uint32)
        for k in range(SAMPLES):
            x = small * _seeds[0, k]
            x ^= x >> np.uint32(15)
            x *= _seeds[1, k]
            samples[k] = np.minimum.reduceat(x, bounds[full])
    bands = np.zeros((len(full), BANDS), dtype=np.uint64)
    for k in range(BANDS):
        for sample in samples[k * BAND_SAMPLES : (k + 1) * BAND_SAMPLES]:
            bands[:, k] = mix(bands[:, k] + sample + np.uint64(k << 40))
    bits = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))[:, None]) % np.uint64(SKETCH_BITS)
    places = (np.arange(len(full)) * SKETCH_BITS + bits.astype(np.int64)).ravel()
    odd = np.bincount(places, minlength=len(full) * SKETCH_BITS).astype(np.uint8) & 1
    width = SKETCH_BITS // 8
    return struct(
        n_shingles=counts,
        key_a=keys[0].view(np.int64),
        key_b=keys[1].view(np.int64),
        bands=pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts > 0) * BANDS]), pa.int32()), pa.array(bands.view(np.int64).ravel())),
        sketch=pa.BinaryArray.from_buffers(pa.binary(), texts.n, [None, pa.py_buffer(np.concatenate([[0], np.cumsum(counts > 0) * width]).astype(np.int32)), pa.py_buffer(np.packbits(odd).tobytes())]),
    )


def shingle_set(text: Column | str, size: int) -> Column:
    """The full set of a text's shingles, as 50-bit hashes."""

    def sets(column: pa.Array) -> pa.Array:
        codes, bounds = split_codes(shingles(Texts(column, lower=True), size), len(column))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes.view(np.int64)))

    return arrow_udf(lambda column: in_slices(sets, column), "array<long>")(text)


def sketch_distance(percent: int) -> int:
    """Bits in which two odd sketches differ when the sets are similar enough, less the margin."""
    toggles = 2 * SAMPLES * (1 - percent / 100 + SKETCH_MARGIN)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** toggles))


def link_sketches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for table, group in whole_groups(batches, ["bucket", "part"], BUCKET_ROWS):
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
        yield _links(table, *spanning_links(group, lambda a, b, bits=bits: np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= most))


def link_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, group in whole_groups(batches, ["cluster", "part"], SET_ROWS // 4):
        sets = table["shingles"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        sizes = np.diff(sets.offsets.to_numpy())
        hashes = sets.flatten().to_numpy().view(np.uint64)
        _, ids = np.unique(mix(hashes + np.repeat(group.astype(np.uint64) << np.uint64(50), sizes)), return_inverse=True)
        ends = np.cumsum(sizes)
        marked = np.zeros(len(hashes), dtype=np.int64)

        def members(rows: np.ndarray) -> np.ndarray:
            """Positions of the hashes of all ``rows``, one row after the other."""
            n = sizes[rows]
            return np.arange(n.sum()) + np.repeat(ends[rows] - np.cumsum(n), n)

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            pivots = ids[members(a[np.flatnonzero(np.diff(a, prepend=-1))])]
            marked[pivots] = 1
            common = np.add.reduceat(marked[ids[members(b)]], np.cumsum(sizes[b]) - sizes[b])
            marked[pivots] = 0
            return 100 * common >= percent * (sizes[a] + sizes[b] - common)

        yield _links(table, *spanning_links(group, similar))


def _links(table: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    ids = table["class_id"].to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])


def with_ids(rows: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """Semi- or anti-join of ``rows`` with a checkpointed column of ids, broadcast only if they are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts whose shingle sets have at least ``percent`` hundredths of their
    union in common are linked; ``component_id`` is the smallest ``doc_id``
    that links lead to, and the document with that id is kept. A row without a
    ``doc_id`` is kept and has no component.
    """
    column = arrow_udf(lambda texts: in_slices(lambda part: signature(part, words), texts), "n_shingles long, key_a long, key_b long, bands array<long>, sketch binary")
    signed = cut(documents.select(F.col("doc_id").cast("long"), column("text").alias("s")).select("doc_id", "s.*"))
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut(full.groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select("key_a", "key_b", F.col("first.doc_id").alias("class_id"), "first.bands", "first.sketch"))

    buckets = classes.select("class_id", F.explode("bands").alias("bucket"))
    met = in_blocks(buckets, "bucket", BUCKET_ROWS, "class_id").join(classes.select("class_id", "sketch"), "class_id")
    most = sketch_distance(percent)
    likely = met.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(lambda batches: link_sketches(batches, most), "a long, b long")
    clusters = components(likely).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    wanted = cut(clusters)
    texts = with_ids(documents.select("doc_id", "text"), wanted.select("doc_id"), "left_semi")
    sets = texts.select("doc_id", shingle_set("text", words).alias("shingles")).where(F.size("shingles") > 0).join(wanted, "doc_id").withColumnRenamed("doc_id", "class_id")
    parts = in_blocks(wanted.withColumnRenamed("doc_id", "class_id"), "cluster", SET_ROWS, "class_id")
    compared = sets.drop("cluster").join(parts, "class_id").select("cluster", "part", "class_id", "shingles")
    links = compared.repartition("cluster", "part").sortWithinPartitions("cluster", "part").mapInArrow(lambda batches: link_sets(batches, percent), "a long, b long")
    linked = components(links).withColumnRenamed("node", "class_id")

    owner = classes.select("key_a", "key_b", "class_id").join(linked, "class_id", "left").select("key_a", "key_b", F.coalesce("component", "class_id").alias("component"))
    empty = F.col("n_shingles") == 0
    return (
        signed.select("doc_id", "n_shingles", "key_a", "key_b").join(owner, ["key_a", "key_b"], "left")
        .withColumn("component_id", F.when(empty | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents with one row left of each component of near copies; all columns stay.

    That is the row with the smallest ``doc_id``. Rows count by themselves,
    whether their ``doc_id`` is missing or repeated, so they are written once
    with a key of their own.
    """
    spark, row = documents.sparkSession, "_row"
    while row in documents.columns:
        row += "_"
    path = new_folder(spark, "rows")
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    found = near_copies(rows.select(F.col(row).alias("doc_id"), "text"), words, percent).select(F.col("doc_id").alias("row"), F.col("component_id").alias("component"))
    members = cut(found.join(rows.select(F.col(row).alias("row"), "doc_id"), "row"))
    first = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = cut(members.select("row").join(first.select(F.col("first.row").alias("row")), "row", "left_anti")).withColumnRenamed("row", row)
    return with_ids(rows, dropped, "left_anti", row).select(*documents.columns)
