"""Structured Streaming ingest of landed feed pages.

Feed pages land as Parquet files in a landing folder. A file stream source
reads them with the fixed page schema; each micro-batch is handled in
``foreachBatch``:

* pages of symbols outside the configured universe are ignored;
* payloads are decoded and validated, bad content goes to the rejects table
  as a partition named for the checkpoint and the batch (rewritten, not duplicated,
  on replay);
* finished candles are reduced to their first arrival within the batch and
  appended insert-if-absent, so a batch replayed after a crash only adds
  what is still missing.

There is no watermark: the stored table is the only state, and late minutes
of any age are accepted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from klinekit import schema as S
from klinekit.checkpoints import cut
from klinekit.operators.dedupe import first_arrival
from klinekit.operators.ingest import new_keys_only
from klinekit.plans.jobs import append_new, ensure_candle_table, path_exists, rejects_path, run_id, summary_path, write_batch
from klinekit.sources import feed
from klinekit.sources.tables import read_stored


def page_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed pages as a stream, with their fixed schema."""
    reader = spark.readStream.schema(S.FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def start_continuous_ingest(
    spark: SparkSession, table: str, symbols: DataFrame, landing: str, checkpoint: str, *,
    rejects: str | None = None, available_now: bool = False, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the candle table at ``table`` current as feed pages land.

    ``available_now`` processes what has landed and stops (for scheduled runs
    and tests); otherwise the query polls every ``interval``. Restarting with
    the same ``checkpoint`` resumes from the recorded source offsets.
    """
    ensure_candle_table(spark, table)
    rejects = rejects or rejects_path(table)
    universe = symbols.select("symbol")

    def handle(batch: DataFrame, epoch: int) -> None:
        pages = batch.join(universe, "symbol", "left_semi")
        elements = feed.parse_elements(pages)
        write_batch(feed.rejects(elements).dropDuplicates(["page_id", "pos"]), rejects, f"stream-{run_id(checkpoint)}-{epoch:09d}")
        decoded = feed.finished_candles(elements).select(*S.DECODED.fieldNames())
        append_new(spark, table, first_arrival(decoded).select(*S.CANDLE_COLUMNS))

    writer = page_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_tail_repair(
    spark: SparkSession, table: str, symbols: DataFrame, landing: str, checkpoint: str, *,
    rejects: str | None = None, summary: str | None = None, available_now: bool = False,
    interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Repair each symbol's recent tail as pages with its newest rows land.

    Every such page fills the whole stretch it holds, so a minute of an early
    page is stored even if later pages no longer reach back to it. A minute
    keeps its first arrival, and stored rows always win. Ranged pages are left
    to the backfill. Each batch writes its rejects, and for every symbol whose
    pages it read the minutes added and the feed's newest minute (the table at
    :func:`summary_path`). A batch that is run again after a stop adds what is
    missing and writes the same summary.
    """
    ensure_candle_table(spark, table)
    rejects, summary = rejects or rejects_path(table), summary or summary_path(table)
    universe = symbols.select("symbol")

    def handle(batch: DataFrame, epoch: int) -> None:
        tag = f"repair-{run_id(checkpoint)}-{epoch:09d}"
        elements = feed.parse_elements(batch.where(F.col("start_time").isNull()).join(universe, "symbol", "left_semi"))
        write_batch(feed.rejects(elements).dropDuplicates(["page_id", "pos"]), rejects, tag)
        firsts = cut(first_arrival(feed.finished_candles(elements).select(*S.DECODED.fieldNames())).select(*S.CANDLE_COLUMNS))
        # What is new is written down before it is stored, so a batch that is run again still knows it.
        added = os.path.join(new_minutes, tag)
        if not path_exists(spark, os.path.join(added, "_SUCCESS")):
            new_keys_only(firsts, read_stored(spark, table)).select(*S.KEY).write.mode("overwrite").parquet(added)
        counts = spark.read.schema(S.CANDLE).parquet(added).groupBy("symbol").agg(F.count("*").alias("minutes_added"))
        newest = firsts.groupBy("symbol").agg(F.max("open_time").alias("feed_last_open_time"))
        write_batch(newest.join(counts, "symbol", "left").fillna(0, ["minutes_added"]), summary, tag)
        append_new(spark, table, firsts)

    new_minutes = checkpoint.rstrip("/") + "_minutes"
    writer = page_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_stream_decode(
    spark: SparkSession, landing: str, candles_out: str, rejects_out: str, checkpoint: str, *,
    available_now: bool = False, interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode pages into typed candles and rejects as they land, without storing
    them as candles in the table.

    A page landed twice is decoded once, also when its second landing comes
    in a later batch: the stream keeps the set of seen ``page_id`` values as
    de-duplication state in its checkpoint. Outputs are written per batch as
    a partition named for the checkpoint and the batch, and replaced on replay.
    """
    pages = page_stream(spark, landing, max_files_per_trigger).dropDuplicates(["page_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        elements = feed.parse_elements(batch)
        tag = f"stream-{run_id(checkpoint)}-{epoch:09d}"
        write_batch(feed.rejects(elements), rejects_out, tag)
        (
            feed.finished_candles(elements).select(*S.DECODED.fieldNames())
            .withColumn("batch", F.lit(tag))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(candles_out)
        )

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written by a streaming decoder, without the batch column."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    return spark.read.schema(with_batch).parquet(path).drop("batch")
