"""Tables kept current while minute candles are appended to the candle table.

The candle table itself is the stream source: a file stream over its
partitioned folder yields the appended rows. Each micro-batch names the
buckets it touches; those buckets are recomputed from the table and merged
into the rollup table, so a late minute updates its bucket, a repeated row
changes nothing, and no bucket is final before its inputs are. The coverage
table follows from each symbol's first and last minute so far, which every
batch writes down, one row per symbol, beside the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from klinekit import schema as S
from klinekit.operators.coverage import coverage_labels
from klinekit.plans.jobs import merge_rollups, path_exists, remove_own_folder
from klinekit.sources.tables import read_stored

RANGES = "symbol STRING, min_open_time BIGINT, max_open_time BIGINT"


def candle_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.STORED_CANDLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table)


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def start_rollup_maintenance(
    spark: SparkSession, table: str, rollup_path: str, width_ms: int, checkpoint: str, *,
    available_now: bool = False, interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the rollup of width ``width_ms`` at ``rollup_path`` equal to the rollup
    of the whole candle table at ``table``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_rollups(spark, table, rollup_path, batch.select("symbol", "open_time"), width_ms)

    writer = candle_stream(spark, table, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_coverage_maintenance(
    spark: SparkSession, table: str, symbols: DataFrame, coverage_path: str, checkpoint: str, *,
    available_now: bool = False, interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each configured symbol's first and last stored minute at ``coverage_path``.

    Each batch widens the ranges that the one before left, and rewrites the small
    coverage table from them. A batch that runs again after a stop, a repeated
    row or a late one never narrows a range.
    """
    universe, ranges = symbols.select("symbol"), checkpoint.rstrip("/") + "_ranges"
    written = []

    def handle(batch: DataFrame, epoch: int) -> None:
        before, now = os.path.join(ranges, str(epoch - 1)), os.path.join(ranges, str(epoch))
        known = path_exists(spark, os.path.join(before, "_SUCCESS"))
        rows = batch if known or epoch == 0 else read_stored(spark, table)
        found = rows.select("symbol", F.col("open_time").alias("min_open_time"), F.col("open_time").alias("max_open_time"))
        if known:
            found = found.union(spark.read.schema(RANGES).parquet(before))
        extent = found.groupBy("symbol").agg(F.min("min_open_time").alias("min_open_time"), F.max("max_open_time").alias("max_open_time"))
        extent.coalesce(1).write.mode("overwrite").parquet(now)
        coverage_labels(universe.join(spark.read.schema(RANGES).parquet(now), "symbol", "left")).coalesce(1).write.mode("overwrite").parquet(coverage_path)
        written.append(now)
        if len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    writer = candle_stream(spark, table, max_files_per_trigger).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_coverage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.COVERAGE).parquet(path)
