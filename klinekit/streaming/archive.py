"""Keeps a mirror of the exchange's published candles as daily files land.

Each batch first writes the candles of its files, then the list of those files.
Readers take candles only from the listed file that landed last for each day,
so a republished day changes at once and whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from klinekit import schema as S
from klinekit.plans.jobs import run_id, write_batch
from klinekit.sources.archive import ARCHIVED, FILES, intact_files, parse_files, published_candles, rejected_lines


def start_archive_mirror(
    spark: SparkSession, landing: str, mirror: str, checkpoint: str, *,
    available_now: bool = False, interval: str = "1 hour", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Mirror the archive files landing as Parquet in ``landing`` to the folder ``mirror``.

    Damaged files and bad lines go to ``rejects`` in that folder. A batch that
    runs again after a stop replaces what it had written.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        tag, lines = f"{run_id(checkpoint)}-{epoch:09d}", parse_files(batch)
        write_batch(rejected_lines(lines), os.path.join(mirror, "rejects"), tag)
        write_batch(lines.where("reason IS NULL").drop("raw", "reason"), os.path.join(mirror, "candles"), tag)
        write_batch(intact_files(batch), os.path.join(mirror, "files"), tag)

    reader = spark.readStream.schema(S.ARCHIVE_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return reader.parquet(landing).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_mirror(spark: SparkSession, mirror: str) -> DataFrame:
    """The published candles as of the last batch, with the ``file_id`` each comes from."""
    part = lambda name, schema: spark.read.schema(schema).parquet(os.path.join(mirror, name))
    return published_candles(part("candles", ARCHIVED), part("files", FILES))
