"""Keeps the index of stored minutes current while candles are appended.

Every batch writes the bits of its rows under ``changes``, as a partition named
for the batch. Now and then a batch also writes all bits so far under
``merged``, so readers take the newest merged index and only the changes after
it. Bits are only ever added: a batch that runs again after a stop, a repeated
row or a late one leaves the same index.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from klinekit.operators.minute_index import index_minutes, merge_indexes
from klinekit.plans.jobs import finished_folders, path_exists
from klinekit.streaming.rollups import candle_stream

INDEX = "symbol STRING, day_start BIGINT, n_minutes BIGINT, minutes BINARY"


def start_minute_index(
    spark: SparkSession, table: str, index: str, *, merge_every: int = 100,
    available_now: bool = False, interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the index in folder ``index`` equal to the minutes stored in the candle table at ``table``.

    The stream's checkpoint lies in the same folder, so an index belongs to one
    stream. Every ``merge_every`` batches the changes are merged.
    """
    changes = os.path.join(index, "changes")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = index_minutes(batch).withColumn("batch", F.lit(epoch).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(changes)
        merged = os.path.join(index, "merged", str(epoch))
        if (epoch + 1) % merge_every == 0 and not path_exists(spark, os.path.join(merged, "_SUCCESS")):
            read_minute_index(spark, index).write.mode("overwrite").parquet(merged)

    writer = candle_stream(spark, table, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", os.path.join(index, "checkpoint"))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def read_minute_index(spark: SparkSession, index: str) -> DataFrame:
    """The index as of the last batch: one row per symbol and UTC day with a stored minute."""
    merged = max(map(int, finished_folders(spark, os.path.join(index, "merged"))), default=-1)
    parts = spark.read.schema(INDEX + ", batch BIGINT").parquet(os.path.join(index, "changes")).where(F.col("batch") > merged).drop("batch")
    if merged >= 0:
        parts = parts.union(spark.read.schema(INDEX).parquet(os.path.join(index, "merged", str(merged))))
    return merge_indexes(parts)
