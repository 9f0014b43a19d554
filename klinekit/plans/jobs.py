"""Jobs that write the candle table and the tables derived from it.

Layout: the candle table is Parquet at a caller-chosen location, partitioned
by ``symbol`` and ``month`` (UTC ``yyyyMM``), rows sorted by ``open_time``
within files so range predicates skip row groups. Parquet enforces no key, so
every write is insert-if-absent: new rows are anti-joined on
``(symbol, open_time)`` against the table as it is when the write runs. A
batch replayed after a crash therefore adds only what is still missing.

Partition rewrites of the candle table (corrections, compaction, repair) first
write the new contents and a record of what is to be replaced to a folder beside
the table, then replace exactly those partitions with Spark's dynamic partition
overwrite. A run that stops between the two is finished by the next job that
changes the table (:func:`finish_replacements`). Rollup merges stage their rows
in the work folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from klinekit import schema as S
from klinekit.checkpoints import cut, new_folder
from klinekit.functions.times import bucket_start, month_of
from klinekit.operators import ingest
from klinekit.operators.dedupe import dedupe_stored
from klinekit.operators.rollup import rollup_stored
from klinekit.sources import feed
from klinekit.sources.tables import read_stored

PARTITIONS = ["symbol", "month"]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write has finished."""
    parent, fs = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(parent)] if fs.exists(parent) else []
    return [name for name in names if path_exists(spark, os.path.join(path, name, "_SUCCESS"))]


def _mark_finished(spark: SparkSession, path: str) -> None:
    """Make ``path`` one of the :func:`finished_folders`."""
    mark, fs = _hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    fs.create(mark, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging and scratch folders only)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_candles(rows: DataFrame, path: str, mode: str = "append", folders: bool = True) -> None:
    """Write candle rows partitioned by symbol and month, one sorted file per
    partition from each write. A ``(symbol, month)`` partition holds at most
    44,640 one-minute rows, so no task receives an unbounded group. The number of
    tasks is fixed: what takes time is the number of files, not their size. Without
    ``folders`` the rows are only set aside, in as few files as they come."""
    if not folders:
        rows.select(*S.STORED_CANDLE.fieldNames()).write.mode(mode).parquet(path)
        return
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.select(*S.STORED_CANDLE.fieldNames())
        .repartition(tasks, *PARTITIONS)
        .sortWithinPartitions(*PARTITIONS, "open_time")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def ensure_candle_table(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty candle table at ``path`` if none exists; keep existing rows.

    A file without rows carries the schema, so any reader finds the columns
    before the first append. Returns the table's rows afterwards. Running it
    again changes nothing.
    """
    if not path_exists(spark, path):
        spark.createDataFrame([], S.STORED_CANDLE).write.parquet(path)
    return read_stored(spark, path)


def append_new(spark: SparkSession, path: str, candidates: DataFrame) -> int:
    """Insert-if-absent: append candidate candles whose key is not stored.

    ``candidates`` holds one row per ``(symbol, open_time)`` with the 13 candle
    columns. The stored row always wins. Returns the number of rows appended.
    Candidates and new rows are cut from their lineage, so that the count and
    the write see the same rows. Of the stored rows only those of the candidates'
    symbols and time span are read.
    """
    finish_replacements(spark, path)
    candidates = cut(candidates)
    first, last = candidates.agg(F.min("open_time"), F.max("open_time")).first()
    if first is None:
        return 0
    near = read_stored(spark, path).where(F.col("open_time").between(first, last)).join(
        candidates.select("symbol").distinct(), "symbol", "left_semi")
    new_rows = cut(ingest.new_keys_only(candidates, near))
    n = new_rows.count()
    if n:
        write_candles(new_rows, path)
    return n


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write rows as partition ``batch=<id>``; rewriting the same batch replaces
    it, so replays do not duplicate rows."""
    write_batches(rows.withColumn("batch", F.lit(batch)), path)


def write_batches(rows: DataFrame, path: str) -> None:
    """:func:`write_batch` for rows that name their ``batch``."""
    (
        rows.hint("rebalance")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch").parquet(path)
    )


def run_id(folder: str) -> str:
    """A short name for the run that keeps its state in ``folder``: the same after a restart, another for any other run."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def rejects_path(table_path: str) -> str:
    """Default location of the rejects table: next to the candle table."""
    return table_path.rstrip("/") + "_rejects"


def summary_path(table_path: str) -> str:
    """Default location of the repair summaries: next to the candle table."""
    return table_path.rstrip("/") + "_repairs"


def pages_path(table_path: str) -> str:
    """Where ingest cycles list the pages they read: next to the candle table."""
    return table_path.rstrip("/") + "_pages"


def append_new_candles(spark: SparkSession, path: str, pages: DataFrame) -> DataFrame:
    """Decode all pages, keep first arrivals and append minutes not yet stored.
    Returns the table after the append."""
    decoded = feed.finished_candles(feed.parse_elements(pages)).select(*S.DECODED.fieldNames())
    from klinekit.operators.dedupe import first_arrival
    append_new(spark, path, first_arrival(decoded).select(*S.CANDLE_COLUMNS))
    return read_stored(spark, path)


@dataclass
class BackfillResult:
    run_dir: str
    appended: int
    finished: bool


def _recorded_plan(spark: SparkSession, path: str, symbols: DataFrame, now: int, run_dir: str,
                   symbols_per_round: int | None) -> DataFrame:
    """The page plan of a backfill run with each symbol's ``round`` (from 1), made at the first start."""
    start_path, plan_path = os.path.join(run_dir, "start"), os.path.join(run_dir, "plan")
    if path_exists(spark, os.path.join(start_path, "_SUCCESS")):
        planned = spark.read.parquet(start_path).first()["now"]
        if planned != now:
            raise ValueError(f"the backfill in {run_dir} was planned up to {planned}, not {now}; start a new run")
    else:
        spark.createDataFrame([(now,)], "now BIGINT").write.mode("overwrite").parquet(start_path)
    if not path_exists(spark, os.path.join(plan_path, "_SUCCESS")):
        pages = cut(ingest.backfill_pages(symbols, read_stored(spark, path), now))
        # One row per configured symbol, so a single window can number them.
        place = F.row_number().over(Window.orderBy("symbol")) - 1
        number = F.floor(place / symbols_per_round) + 1 if symbols_per_round else F.lit(1)
        rounds = pages.select("symbol").distinct().withColumn("round", number.cast("int"))
        pages.join(rounds, "symbol").write.mode("overwrite").parquet(plan_path)
    return spark.read.parquet(plan_path)


def backfill(spark: SparkSession, path: str, symbols: DataFrame, pages: DataFrame, now: int,
             run_dir: str | None = None, symbols_per_round: int | None = None,
             max_rounds: int | None = None, rejects: str | None = None) -> BackfillResult:
    """Load every symbol's history from its resume point to ``now``; rerunnable.

    The page plan is written to ``run_dir`` at the first start and reused on
    every restart, so rows loaded before a stop do not shift the remaining
    pages. Symbols are processed in rounds of ``symbols_per_round`` (default:
    all at once). The plan records each symbol's round, so a restart keeps the
    rounds whatever size it names; each finished round leaves a marker and is
    skipped. Every start reads the pages once, for all rounds it will do, and
    sets aside the candles that are not stored yet; a round only appends its
    own. As a symbol belongs to one round, no round changes what another has to
    add. An interrupted round is prepared again by the next start, against the
    table as it is then, so nothing is stored twice. ``max_rounds`` stops the run
    early, as an operator would stop a long backfill. A restart with another
    ``now`` is an error, because the plan would not reach it.
    """
    run_dir = run_dir or new_folder(spark, "backfill")
    plan = _recorded_plan(spark, path, symbols, now, run_dir, symbols_per_round)
    rounds = (plan.agg(F.max("round")).first()[0] or 0)
    finished = set(finished_folders(spark, os.path.join(run_dir, "rounds")))
    left = [k for k in range(rounds) if f"{k:06d}" not in finished]
    todo = left if max_rounds is None else left[:max_rounds]
    if not todo:
        return BackfillResult(run_dir, 0, not left)
    finish_replacements(spark, path)
    part = plan.where((F.col("round") - 1).isin(todo))
    round_of = part.select("symbol", "round").distinct()
    prepared = new_folder(spark, "backfill-rows")
    rows = ingest.backfill_rows(symbols, read_stored(spark, path), pages, now, plan=part.drop("round"))
    rows.join(F.broadcast(round_of), "symbol").repartition("round", *PARTITIONS).sortWithinPartitions("round", *PARTITIONS, "open_time").write.partitionBy("round").parquet(prepared)
    read_pages = pages.where(F.col("start_time").isNotNull()).join(round_of, "symbol", "left_semi")
    batch = F.format_string(f"backfill-{run_id(run_dir)}-%06d", F.col("round") - 1)
    write_batches(feed.feed_rejects(read_pages).join(F.broadcast(round_of), "symbol").withColumn("batch", batch).drop("round"), rejects or rejects_path(path))
    schema = T.StructType(S.STORED_CANDLE.fields + [T.StructField("round", T.IntegerType())])
    new = spark.read.schema(schema).parquet(prepared)
    counts = {row["round"] - 1: row["count"] for row in new.groupBy("round").count().collect()}
    for k in todo:
        if counts.get(k):
            write_candles(new.where(F.col("round") == k + 1), path)
        _mark_finished(spark, os.path.join(run_dir, "rounds", f"{k:06d}"))
    return BackfillResult(run_dir, sum(counts.values()), todo == left)


def repair_recent(spark: SparkSession, path: str, pages: DataFrame, n: int = S.REPAIR_LOOKBACK_ROWS,
                  only_symbols: DataFrame | None = None) -> DataFrame:
    """Store missing candles among the feed's newest ``n`` rows per symbol; older
    holes stay. Returns the repair summary (per symbol with something to repair)."""
    stored = read_stored(spark, path)
    latest = cut(ingest.latest_source(pages, n))
    missing = ingest.missing_candles(pages, stored, n, latest)
    if only_symbols is not None:
        missing = missing.join(only_symbols, "symbol", "left_semi")
    missing = cut(missing)
    summary = ingest.repair_summary(pages, stored, n, latest).join(missing.select("symbol").distinct(), "symbol", "left_semi")
    summary = cut(summary)
    append_new(spark, path, missing)
    return summary


def ingest_cycle(spark: SparkSession, path: str, symbols: DataFrame, pages: DataFrame, now: int,
                 n: int = S.REPAIR_LOOKBACK_ROWS, run_dir: str | None = None) -> DataFrame:
    """One full cycle: ensure the table, backfill to ``now``, then repair the recent
    tail of every symbol whose backfill did not fail.

    Each cycle also writes the rejects of all pages it read, what those pages held
    (:func:`pages_path`) and what was repaired (:func:`summary_path`). Returns the table.
    """
    ensure_candle_table(spark, path)
    run_dir = run_dir or new_folder(spark, "cycle")
    backfill(spark, path, symbols, pages, now, run_dir=os.path.join(run_dir, "backfill"))
    plan = spark.read.parquet(os.path.join(run_dir, "backfill", "plan")).drop("round")
    failed = ingest.failed_from(plan, pages).select("symbol")
    healthy = symbols.select("symbol").join(failed, "symbol", "left_anti")
    repaired, tag = repair_recent(spark, path, pages, n, only_symbols=healthy), f"cycle-{run_id(run_dir)}"
    newest = pages.where(F.col("start_time").isNull()).join(symbols.select("symbol"), "symbol", "left_semi")
    write_batch(feed.feed_rejects(newest), rejects_path(path), tag)
    write_batch(feed.page_summary(pages), pages_path(path), tag)
    write_batch(repaired.select("symbol", "feed_last_open_time", F.col("repaired_count").alias("minutes_added")), summary_path(path), tag)
    return read_stored(spark, path)


def replacements_path(table_path: str) -> str:
    """Where rewrites of the candle table are prepared: next to the table."""
    return table_path.rstrip("/") + "_replacements"


def replaced_path(table_path: str) -> str:
    """Where corrected rows keep their old values: next to the candle table."""
    return table_path.rstrip("/") + "_replaced"


def _replace_partitions(spark: SparkSession, path: str, rows: DataFrame, emptied: DataFrame | None = None, replaced: DataFrame | None = None) -> None:
    """Replace the ``(symbol, month)`` partitions present in ``rows`` with ``rows``.

    Partitions named in ``emptied`` lose all their rows, and the ``replaced``
    rows are kept with their old values. Everything is written first; the last
    write, ``ready``, turns it into a replacement that will be carried out
    whatever happens. A run stopped before that has changed nothing.
    """
    folder = os.path.join(replacements_path(path), uuid.uuid4().hex)
    none = spark.createDataFrame([], S.STORED_CANDLE)
    write_candles(rows, os.path.join(folder, "rows"), mode="errorifexists", folders=False)
    (none if emptied is None else emptied).select(*PARTITIONS).write.parquet(os.path.join(folder, "emptied"))
    (none if replaced is None else replaced).select(*S.STORED_CANDLE.fieldNames()).write.parquet(os.path.join(folder, "replaced"))
    spark.range(1).write.parquet(os.path.join(folder, "ready"))
    _carry_out(spark, path, folder)
    remove_own_folder(spark, folder)


def _carry_out(spark: SparkSession, path: str, folder: str) -> None:
    """Carry out a prepared replacement; doing so twice changes nothing."""
    write_candles(read_stored(spark, os.path.join(folder, "rows")), path, mode="overwrite")
    _empty_partitions(spark, path, spark.read.parquet(os.path.join(folder, "emptied")))
    replaced = read_stored(spark, os.path.join(folder, "replaced"))
    if replaced.limit(1).count():
        write_batch(replaced, replaced_path(path), os.path.basename(folder))
    spark.range(1).write.mode("overwrite").parquet(os.path.join(folder, "done"))


def finish_replacements(spark: SparkSession, path: str) -> int:
    """Carry out what stopped runs had prepared in full, and return how many replacements that were.

    Every job that changes the candle table starts with this, so no row is added
    to a partition that is still to be replaced. The folders of stopped runs stay,
    marked as done.
    """
    pending, fs = _hadoop_path(spark, replacements_path(path))
    folders = [os.path.join(replacements_path(path), f.getPath().getName()) for f in fs.listStatus(pending)] if fs.exists(pending) else []
    marked = lambda folder, mark: path_exists(spark, os.path.join(folder, mark, "_SUCCESS"))
    left = [folder for folder in folders if marked(folder, "ready") and not marked(folder, "done")]
    for folder in left:
        _carry_out(spark, path, folder)
    return len(left)


def apply_feed_corrections(spark: SparkSession, path: str, pages: DataFrame) -> DataFrame:
    """Replace stored candles that the feed has since corrected, or that were stored half-finished.

    The last finished version of a stored minute to arrive replaces all its
    stored rows, whole. Minutes that are not stored are not added. Rows whose
    values differed are kept as they were in the table at :func:`replaced_path`,
    one ``batch`` per run. Only partitions with a change are rewritten, so a
    second run writes nothing. Returns the table afterwards.
    """
    finish_replacements(spark, path)
    decoded = feed.finished_candles(feed.parse_elements(pages)).select(*S.DECODED.fieldNames())
    arrival = F.struct("fetched_at", "page_id", "pos")
    latest = cut(decoded.groupBy(*S.KEY).agg(F.max_by(F.struct(*S.VALUE_COLUMNS), arrival).alias("new")))
    first, last = latest.agg(F.min("open_time"), F.max("open_time")).first()
    stored = read_stored(spark, path)
    if first is None:
        return stored
    old = stored.where(F.col("open_time").between(first, last)).join(latest, S.KEY).withColumn("same", F.struct(*S.VALUE_COLUMNS).eqNullSafe(F.col("new")))
    filed = F.col("month").eqNullSafe(month_of("open_time"))
    changed = cut(old.groupBy(*S.KEY).agg(F.count("*").alias("n"), F.bool_and(F.col("same") & filed).alias("kept"), F.any_value("new").alias("new"), F.collect_set("month").alias("months")).where("n > 1 OR NOT kept"))
    if changed.limit(1).count():
        fixed = changed.select(*S.KEY, "new.*").withColumn("month", month_of("open_time")).select(*S.STORED_CANDLE.fieldNames())
        touched = cut(changed.select("symbol", F.explode("months").alias("month")).union(fixed.select(*PARTITIONS)).distinct())
        others = stored.join(touched, PARTITIONS, "left_semi").join(changed, S.KEY, "left_anti")
        rows = cut(others.unionByName(fixed))
        replaced = old.where(~F.col("same")).join(changed.select(*S.KEY), S.KEY, "left_semi")
        _replace_partitions(spark, path, rows, touched.join(rows, PARTITIONS, "left_anti"), replaced)
    return read_stored(spark, path)


def compact_closed_months(spark: SparkSession, path: str, now: int) -> DataFrame:
    """Rewrite each closed month of each symbol into one file sorted by open time.

    A month is closed when it precedes the UTC month of ``now``; open months
    are untouched. The multiset of rows (repeats included) does not change.
    Run it while ingest is stopped.
    """
    finish_replacements(spark, path)
    current = spark.range(1).select(month_of(F.lit(now)).alias("m")).first()["m"]
    closed = read_stored(spark, path).where(F.col("month") < F.lit(current))
    if closed.limit(1).count():
        _replace_partitions(spark, path, closed)
    return read_stored(spark, path)


def dedupe_stored_candles(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the partitions holding repeated keys so each key occurs once.

    Only ``(symbol, month)`` partitions with a repeated key are rewritten, also
    where a key was filed under two months. Partitions that lose all their rows
    are emptied last, so a run stopped at any point has lost no minute and can
    be run again.
    """
    finish_replacements(spark, path)
    stored = read_stored(spark, path)
    months = stored.groupBy(*S.KEY).agg(F.count("*").alias("n"), F.collect_set("month").alias("months")).where("n > 1")
    repeated = cut(months.select("symbol", F.explode("months").alias("month")).distinct())
    fixed = cut(dedupe_stored(stored.join(repeated, PARTITIONS, "left_semi")))
    if fixed.limit(1).count():
        _replace_partitions(spark, path, fixed, repeated.join(fixed, PARTITIONS, "left_anti"))
    return read_stored(spark, path)


def _empty_partitions(spark: SparkSession, path: str, partitions: DataFrame) -> None:
    """Overwrite each of the few ``partitions`` with a file without rows."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    files = spark.read.schema(S.STORED_CANDLE).parquet(path).select(*PARTITIONS, folder.alias("folder"))
    empty = spark.createDataFrame([], S.STORED_CANDLE).drop(*PARTITIONS)
    for row in files.join(partitions, PARTITIONS, "left_semi").select("folder").distinct().toLocalIterator():
        empty.write.mode("overwrite").parquet(unquote(row["folder"]))


# Rollup tables ---------------------------------------------------------------------

#: A symbol has at most 744 hourly rows a month: all symbols share the files of a month.
ROLLUP_PARTITIONS = ["month"]


def read_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(S.ROLLUP.fields + [T.StructField("month", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*S.ROLLUP.fieldNames())


def _write_rollup(rows: DataFrame, path: str, mode: str) -> None:
    (
        rows.withColumn("month", month_of("open_time"))
        .repartition(*ROLLUP_PARTITIONS)
        .sortWithinPartitions(*ROLLUP_PARTITIONS, "symbol", "open_time")
        .write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy(*ROLLUP_PARTITIONS).parquet(path)
    )


def build_rollup_table(spark: SparkSession, candle_path: str, rollup_path: str, width_ms: int) -> DataFrame:
    """Write the rollup of the whole candle table to ``rollup_path``."""
    _write_rollup(rollup_stored(read_stored(spark, candle_path), width_ms), rollup_path, "overwrite")
    return read_rollup_table(spark, rollup_path)


def merge_rollups(spark: SparkSession, candle_path: str, rollup_path: str, touched: DataFrame,
                  width_ms: int) -> None:
    """Recompute the buckets named in ``touched`` (``symbol``, ``open_time`` of
    any minute in the bucket) from the candle table and merge them into the
    rollup table by ``(symbol, bucket)``.

    Only month partitions holding a touched bucket are rewritten; within
    them, untouched buckets are copied unchanged. A recomputed bucket replaces
    the old row, a bucket complete for the first time is inserted, and one
    that became incomplete is dropped. Merging the same minutes twice changes
    nothing.
    """
    buckets = touched.select("symbol", bucket_start("open_time", width_ms).alias("_bucket")).distinct()
    buckets = cut(buckets)
    if not buckets.limit(1).count():
        return
    # The span of the buckets reaches the scan, so old history is not read for new minutes.
    first, last = buckets.agg(F.min("_bucket"), F.max("_bucket")).first()
    minutes = read_stored(spark, candle_path).select(*S.CANDLE_COLUMNS).where(F.col("open_time").between(first, last + (width_ms - 1)))
    minutes = minutes.withColumn("_bucket", bucket_start("open_time", width_ms)).join(
        buckets, ["symbol", "_bucket"], "left_semi").drop("_bucket")
    fresh = rollup_stored(minutes, width_ms)
    if path_exists(spark, rollup_path):
        existing = read_rollup_table(spark, rollup_path)
        months = buckets.select(month_of("_bucket").alias("month")).distinct()
        keep = (
            existing.withColumn("month", month_of("open_time"))
            .join(months, "month", "left_semi")
            .join(buckets.withColumnRenamed("_bucket", "open_time"), ["symbol", "open_time"], "left_anti")
            .select(*S.ROLLUP.fieldNames())
        )
        merged = keep.unionByName(fresh)
    else:
        merged = fresh
    staging = new_folder(spark, "rollup-merge")
    merged.write.parquet(staging)
    _write_rollup(read_rollup_table(spark, staging), rollup_path, "overwrite")
    remove_own_folder(spark, staging)


def upsert_hourly_rollups(spark: SparkSession, candle_path: str, hourly_path: str, pages: DataFrame) -> DataFrame:
    """Append new minutes from ``pages`` and merge their recomputed hourly buckets
    into the hourly table. Returns the hourly table.

    The buckets recomputed are those of every minute the pages deliver, not
    only of the rows appended this time, so a run interrupted between the
    append and the merge is completed by running it again.
    """
    from klinekit.operators.dedupe import first_arrival
    decoded = feed.finished_candles(feed.parse_elements(pages)).select(*S.DECODED.fieldNames())
    firsts = cut(first_arrival(decoded).select(*S.CANDLE_COLUMNS))
    append_new(spark, candle_path, firsts)
    merge_rollups(spark, candle_path, hourly_path, firsts.select("symbol", "open_time"), S.HOUR_MS)
    return read_rollup_table(spark, hourly_path)
