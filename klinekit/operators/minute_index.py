"""A bitmap index of stored minutes: 180 bytes per symbol and UTC day.

Minute m of a day is bit m mod 8 of byte m div 8, counted from the first byte
and from the highest bit. Holes, coverage and newest minutes are read from the
index alone. Rows stored off the minute have no bit.

While bits are gathered, each hour is one number of 60 bits. So an aggregate
holds 24 numbers per symbol and day, whatever the number of rows, and is
combined before the shuffle. Windows over a symbol see one row per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klinekit import schema as S
from klinekit.functions.times import bucket_start

HOURS = range(24)
DAY = ["symbol", "day_start"]


def _gather(rows: DataFrame, hour_bits: Callable[[int], Column]) -> DataFrame:
    """One index row per symbol and day; ``hour_bits(h)`` gives a row's minutes of hour ``h`` as a number."""
    words = rows.groupBy(*DAY).agg(*(F.coalesce(F.bit_or(hour_bits(h)), F.lit(0).cast("bigint")).alias(f"h{h}") for h in HOURS))
    count = sum((F.bit_count(f"h{h}") for h in HOURS), F.lit(0).cast("bigint"))
    digits = F.concat(*(F.lpad(F.hex(f"h{h}"), 15, "0") for h in HOURS))
    return words.select(*DAY, count.alias("n_minutes"), F.unhex(digits).alias("minutes"))


def index_minutes(stored: DataFrame) -> DataFrame:
    """The index of candle rows: ``symbol``, ``day_start``, ``n_minutes`` and the bitmap ``minutes``."""
    rows = stored.where(F.col("open_time") % S.MINUTE_MS == 0).select(
        "symbol", bucket_start("open_time", S.DAY_MS).alias("day_start"),
        F.floor(F.pmod("open_time", F.lit(S.DAY_MS)) / S.HOUR_MS).alias("hour"),
        F.expr(f"shiftleft(1L, CAST(59 - pmod(open_time, {S.HOUR_MS}) / {S.MINUTE_MS} AS INT))").alias("bit"))
    return _gather(rows, lambda h: F.when(F.col("hour") == h, F.col("bit")))


def _hour(h: int) -> Column:
    """The minutes of hour ``h`` of an index row, as a number."""
    return F.conv(F.substring(F.hex("minutes"), h * 15 + 1, 15), 16, 10).cast("bigint")


def merge_indexes(parts: DataFrame) -> DataFrame:
    """One row per symbol and day from several index rows; a minute is stored if any of them says so."""
    return _gather(parts, _hour)


def _with_times(index: DataFrame) -> DataFrame:
    """Adds ``times``: the stored minutes of each day as ascending epoch ms."""
    bits = F.split(F.concat(*(F.lpad(F.bin(_hour(h)), 60, "0") for h in HOURS)), "")
    times = F.transform(bits, lambda bit, m: F.when(bit == "1", F.col("day_start") + m * S.MINUTE_MS))
    return index.withColumn("times", F.array_compact(times))


def indexed_coverage(index: DataFrame) -> DataFrame:
    """First and last stored minute of each symbol, and how many minutes are stored."""
    return _with_times(index).groupBy("symbol").agg(
        F.min(F.element_at("times", 1)).alias("min_open_time"), F.max(F.element_at("times", -1)).alias("max_open_time"),
        F.sum("n_minutes").alias("n_minutes"))


def indexed_gaps(index: DataFrame) -> DataFrame:
    """Runs of missing minutes between each symbol's first and last stored minute."""
    before = F.lag(F.element_at("times", -1)).over(Window.partitionBy("symbol").orderBy("day_start"))
    days = _with_times(index).select("symbol", "times", before.alias("before"))
    gap = lambda t, i: F.struct(
        (F.when(i == 0, F.col("before")).otherwise(F.get("times", i - 1)) + S.MINUTE_MS).alias("gap_start"), (t - S.MINUTE_MS).alias("gap_end"))
    gaps = F.filter(F.transform("times", gap), lambda g: g["gap_start"] <= g["gap_end"])
    return days.select("symbol", F.inline(gaps)).withColumn(
        "missing_minutes", F.expr(f"(gap_end - gap_start) div {S.MINUTE_MS} + 1"))


def indexed_latest(index: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS) -> DataFrame:
    """The ``n`` newest stored minutes of each symbol; only the days that hold them are unpacked."""
    later = Window.partitionBy("symbol").orderBy(F.desc("day_start")).rowsBetween(Window.unboundedPreceding, -1)
    days = index.withColumn("wanted", n - F.coalesce(F.sum("n_minutes").over(later), F.lit(0))).where("wanted > 0")
    newest = F.slice(F.reverse("times"), F.lit(1), F.col("wanted").cast("int"))
    return _with_times(days).select("symbol", F.explode(newest).alias("open_time"))
