"""Jobs between the stored candles and the exchange's published files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinekit import schema as S
from klinekit.checkpoints import cut
from klinekit.functions.times import utc_day
from klinekit.operators.dedupe import dedupe_stored
from klinekit.plans.jobs import append_new, rejects_path, write_batch
from klinekit.sources.archive import archive_candles, intact_files, parse_files, published_candles, rejected_lines
from klinekit.sources.tables import read_stored


def imports_path(table_path: str) -> str:
    """Where imports list the files they loaded: next to the candle table."""
    return table_path.rstrip("/") + "_imports"


def import_archive(spark: SparkSession, path: str, files: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add every published candle of a configured symbol that the candle table at ``path`` lacks.

    Stored rows always win. A run that stopped is simply run again. Damaged files
    and bad lines go to a table beside the rejects of the feed, and each file that
    counts is listed at :func:`imports_path` with its candles and their first and
    last minute. Returns the table afterwards.
    """
    run, files = uuid.uuid4().hex, files.join(symbols.select("symbol"), "symbol", "left_semi")
    lines = parse_files(files)
    candles = cut(published_candles(lines.where("reason IS NULL"), intact_files(files)))
    write_batch(rejected_lines(lines), rejects_path(path) + "_archive", run)
    append_new(spark, path, candles.select(*S.CANDLE_COLUMNS))
    loaded = candles.groupBy("symbol", "file_id").agg(
        F.count("*").alias("candles"), F.min("open_time").alias("first_open_time"), F.max("open_time").alias("last_open_time"))
    write_batch(loaded, imports_path(path), run)
    return read_stored(spark, path)


def reconcile_archive(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Stored against published candles for every symbol and UTC day with an intact file.

    Counts minutes that are equal in all value columns, that differ, and that
    only one side has, and names the columns that differ. A null stored value
    differs from any other.
    """
    day = ["symbol", "day"]
    side = lambda rows, name: rows.select(*S.KEY, F.struct(*S.VALUE_COLUMNS).alias(name))
    days = intact_files(files).select(*day).distinct()
    kept = dedupe_stored(stored.select(*S.CANDLE_COLUMNS)).withColumn("day", utc_day("open_time")).join(days, day, "left_semi")
    both = side(kept, "ours").join(side(archive_candles(files), "theirs"), S.KEY, "full").withColumn("day", utc_day("open_time"))
    paired = F.col("ours").isNotNull() & F.col("theirs").isNotNull()
    other = {name: paired & ~F.col(f"ours.{name}").eqNullSafe(F.col(f"theirs.{name}")) for name in S.VALUE_COLUMNS}
    changed = F.coalesce(*(F.when(c, True) for c in other.values()), F.lit(False))
    counts = both.groupBy(*day).agg(
        F.count_if(paired & ~changed).alias("equal_minutes"), F.count_if(changed).alias("different_minutes"),
        F.count_if(F.col("theirs").isNull()).alias("only_stored"), F.count_if(F.col("ours").isNull()).alias("only_archive"),
        F.array_compact(F.array(*(F.when(F.bool_or(c), name) for name, c in other.items()))).alias("differing"))
    return days.join(counts, day, "left").fillna(0, ["equal_minutes", "different_minutes", "only_stored", "only_archive"]).withColumn(
        "differing", F.coalesce("differing", F.array().cast("array<string>")))
