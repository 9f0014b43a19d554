"""Ingest planning: resume points, backfill pages, failures, tail repair.

These are pure DataFrame functions; the jobs in :mod:`klinekit.plans.jobs`
write their results. ``now`` is always an argument (epoch ms) so that a run is
reproducible and a restart sees the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klinekit import schema as S
from klinekit.checkpoints import cut
from klinekit.functions.times import month_of
from klinekit.operators.dedupe import first_arrival
from klinekit.sources.feed import finished_candles, parse_elements

PAGE_SPAN_MS = S.PAGE_ROWS * S.MINUTE_MS


def last_open_times(symbols: DataFrame, stored: DataFrame) -> DataFrame:
    """High-water mark of every configured symbol; null when it has no row."""
    marks = stored.groupBy("symbol").agg(F.max("open_time").alias("last_open_time"))
    return symbols.select("symbol").join(marks, "symbol", "left")


def resume_points(symbols: DataFrame, stored: DataFrame) -> DataFrame:
    """Next minute to load: after the last stored minute, else the configured start,
    else 2022-01-01. Only the absence of rows means empty (0 is data)."""
    marks = stored.groupBy("symbol").agg(F.max("open_time").alias("_last"))
    return symbols.select("symbol", "earliest_time").join(marks, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_last") + S.MINUTE_MS, F.col("earliest_time"),
                   F.lit(S.DEFAULT_HISTORY_START_MS)).cast("bigint").alias("resume_time"),
    )


def pages_from(resume: DataFrame, now: int) -> DataFrame:
    """Pages of at most 1000 minutes from each resume point while start < now."""
    return resume.where(F.col("resume_time") < F.lit(now)).select(
        "symbol",
        F.explode(F.sequence(F.col("resume_time"), F.lit(now - 1), F.lit(PAGE_SPAN_MS))).alias("start_time"),
    ).withColumn(
        "request_limit",
        F.least(F.lit(S.PAGE_ROWS), F.floor((F.lit(now) - F.col("start_time")) / S.MINUTE_MS) + 1).cast("int"),
    )


def backfill_pages(symbols: DataFrame, stored: DataFrame, now: int) -> DataFrame:
    return pages_from(resume_points(symbols, stored), now)


def landed_ranges(pages: DataFrame) -> DataFrame:
    """``(symbol, start_time)`` of ranged pages whose payload is a JSON array ([] counts)."""
    return (
        pages.where(F.col("start_time").isNotNull() & F.json_array_length("payload").isNotNull())
        .select("symbol", "start_time").distinct()
    )


def failed_from(plan: DataFrame, pages: DataFrame) -> DataFrame:
    return (
        plan.join(landed_ranges(pages), ["symbol", "start_time"], "left_anti")
        .groupBy("symbol").agg(F.min("start_time").alias("first_failed_start"))
    )


def failed_pages(symbols: DataFrame, stored: DataFrame, pages: DataFrame, now: int) -> DataFrame:
    """Per symbol, the first planned page with no usable landed reply."""
    return failed_from(backfill_pages(symbols, stored, now), pages)


def history_source(pages: DataFrame) -> DataFrame:
    """First arrival per minute from ranged pages, each clipped to its own range."""
    ranged = finished_candles(parse_elements(pages.where(F.col("start_time").isNotNull())))
    clipped = ranged.where(
        (F.col("open_time") >= F.col("start_time"))
        & (F.col("open_time") < F.col("start_time") + F.col("request_limit").cast("bigint") * S.MINUTE_MS)
    )
    return first_arrival(clipped.select(*S.DECODED.fieldNames()))


def latest_source(pages: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS) -> DataFrame:
    """Per symbol the feed's newest ``n`` finished candles from newest-rows pages."""
    newest = finished_candles(parse_elements(pages.where(F.col("start_time").isNull())))
    # Decoded once: the rows are counted before they are read.
    return latest_rows(cut(first_arrival(newest.select(*S.DECODED.fieldNames())).select(*S.CANDLE_COLUMNS)), n)


def latest_rows(rows: DataFrame, n: int) -> DataFrame:
    """Per symbol the ``n`` rows with the largest ``open_time`` (rows unique per key); all if ``n`` is negative.

    Rows are counted by day first, so only the newest days are put in order: no
    more than ``n`` rows and one day of each symbol.
    """
    dated = rows.where("symbol IS NOT NULL AND open_time IS NOT NULL").withColumn("_day", F.expr(f"open_time div {S.DAY_MS}"))
    if n < 0:
        return dated.select(*rows.columns)
    newer = Window.partitionBy("symbol").orderBy(F.desc("_day"))
    days = dated.groupBy("symbol", "_day").agg(F.count("*").alias("_n")).withColumn("_newer", F.sum("_n").over(newer) - F.col("_n"))
    newest = dated.join(days.where(F.col("_newer") < n), ["symbol", "_day"])
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("open_time")))
    return newest.withColumn("_place", place).where(F.col("_place") <= n).select(*rows.columns)


def latest_keys(stored: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS) -> DataFrame:
    """Per symbol the ``n`` largest distinct stored ``open_time`` values."""
    return latest_rows(stored.select(*S.KEY).distinct(), n)


def missing_candles(pages: DataFrame, stored: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS, latest: DataFrame | None = None) -> DataFrame:
    """Newest feed rows whose minute is not among the newest ``n`` stored minutes.

    ``latest`` is the :func:`latest_source` of ``pages``, if the caller has it already.
    """
    return (latest_source(pages, n) if latest is None else latest).join(latest_keys(stored, n), S.KEY, "left_anti")


def repair_summary(pages: DataFrame, stored: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS, latest: DataFrame | None = None) -> DataFrame:
    """Per symbol with something to repair: attempted inserts and the feed's newest time.

    ``latest`` as in :func:`missing_candles`.
    """
    latest = latest_source(pages, n) if latest is None else latest
    missing = missing_candles(pages, stored, n, latest)
    counts = missing.groupBy("symbol").agg(F.count(F.lit(1)).alias("repaired_count"))
    newest = latest.groupBy("symbol").agg(F.max("open_time").alias("feed_last_open_time"))
    return counts.join(newest, "symbol").select(
        "symbol", F.col("repaired_count").cast("bigint"), "feed_last_open_time"
    )


def ingest_lag(symbols: DataFrame, stored: DataFrame, now: int) -> DataFrame:
    """How far each symbol trails ``now`` and how many backfill pages it still needs."""
    marks = stored.groupBy("symbol").agg(F.max("open_time").alias("last_open_time"))
    resume = F.coalesce(F.col("last_open_time") + S.MINUTE_MS, F.col("earliest_time"),
                        F.lit(S.DEFAULT_HISTORY_START_MS))
    behind = F.lit(now) - F.col("resume_time")
    return (
        symbols.select("symbol", "earliest_time").join(marks, "symbol", "left")
        .withColumn("resume_time", resume.cast("bigint"))
        .select(
            "symbol", "last_open_time", "resume_time",
            F.greatest(behind, F.lit(0)).cast("bigint").alias("behind_ms"),
            F.when(behind > 0, F.floor((behind - 1) / PAGE_SPAN_MS) + 1).otherwise(F.lit(0))
            .cast("bigint").alias("pages_needed"),
        )
    )


def with_month(candles: DataFrame) -> DataFrame:
    """Candle rows with their ``month`` partition value."""
    return candles.select(*S.CANDLE_COLUMNS, month_of("open_time").alias("month"))


def backfill_rows(symbols: DataFrame, stored: DataFrame, pages: DataFrame, now: int,
                  plan: DataFrame | None = None) -> DataFrame:
    """Rows a backfill adds: first arrivals from the pages planned before each
    symbol's first failed page, clipped to their planned ranges, whose key is not
    stored. ``plan`` defaults to the plan from the current resume points."""
    if plan is None:
        plan = backfill_pages(symbols, stored, now)
    failed = failed_from(plan, pages)
    used = plan.join(failed, "symbol", "left").where(
        F.col("first_failed_start").isNull() | (F.col("start_time") < F.col("first_failed_start"))
    ).select("symbol", "start_time", F.col("request_limit").alias("_planned_limit"))
    planned = pages.join(used.select("symbol", "start_time"), ["symbol", "start_time"], "left_semi")
    ranged = finished_candles(parse_elements(planned))
    clipped = ranged.join(used, ["symbol", "start_time"]).where(
        (F.col("open_time") >= F.col("start_time"))
        & (F.col("open_time") < F.col("start_time") + F.col("_planned_limit").cast("bigint") * S.MINUTE_MS)
    )
    firsts = first_arrival(clipped.select(*S.DECODED.fieldNames()))
    return new_keys_only(firsts.select(*S.CANDLE_COLUMNS), stored)


def new_keys_only(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose key is not stored, with ``month``; the stored row always wins.

    Keys are compared on ``(symbol, open_time)`` only, so a stored row filed
    under a wrong month still counts. The anti-join reads all of ``stored``;
    callers with few candidates narrow it first.
    """
    keys = stored.select(*S.KEY)
    return with_month(candidates.join(keys, S.KEY, "left_anti")).select(*S.STORED_CANDLE.fieldNames())


def repair_rows(pages: DataFrame, stored: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS) -> DataFrame:
    """Rows the tail repair adds: missing candles whose key is not stored at all."""
    return new_keys_only(missing_candles(pages, stored, n), stored)


def ingest_cycle_report(symbols: DataFrame, stored: DataFrame, pages: DataFrame, now: int,
                        n: int = S.REPAIR_LOOKBACK_ROWS) -> DataFrame:
    """Per configured symbol what one ingest cycle does, computed without writing:
    resume point, pages planned, first failed page, rows backfilled and rows the
    tail repair adds (none for a symbol whose backfill failed)."""
    resume = resume_points(symbols, stored)
    plan = pages_from(resume, now)
    failed = failed_from(plan, pages)
    added = backfill_rows(symbols, stored, pages, now, plan=plan)
    after = stored.select(*S.STORED_CANDLE.fieldNames()).unionByName(added)
    healthy = symbols.select("symbol").join(failed.select("symbol"), "symbol", "left_anti")
    repaired = new_keys_only(missing_candles(pages, after, n).join(healthy, "symbol", "left_semi"), after)

    def per_symbol(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias(name))

    return (
        resume.join(per_symbol(plan, "planned_pages"), "symbol", "left")
        .join(failed, "symbol", "left")
        .join(per_symbol(added, "backfilled_rows"), "symbol", "left")
        .join(per_symbol(repaired, "repaired_rows"), "symbol", "left")
        .select(
            "symbol", "resume_time",
            F.coalesce("planned_pages", F.lit(0)).cast("bigint").alias("planned_pages"),
            "first_failed_start",
            F.coalesce("backfilled_rows", F.lit(0)).cast("bigint").alias("backfilled_rows"),
            F.coalesce("repaired_rows", F.lit(0)).cast("bigint").alias("repaired_rows"),
        )
    )
