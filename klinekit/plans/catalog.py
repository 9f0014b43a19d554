"""Read-only jobs over a data folder, one function per job, with default parameters.

Each function takes a ``SparkSession`` and the folder holding the tables (see
:mod:`klinekit.sources.tables`) and returns a lazy DataFrame. Jobs that need a
current time use :func:`feed_now`: the arrival time of the newest landed feed
reply, so that results are reproducible for a given folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinekit import schema as S
from klinekit.operators import coverage, dedupe, ingest, ranges, refetch, rollup, series
from klinekit.plans import archive, demand
from klinekit.plans import requests as R
from klinekit.sources import feed
from klinekit.sources.tables import (
    list_symbols as _list_symbols,
    read_archive_files,
    read_feed_pages,
    read_range_requests,
    read_reply_log,
    read_stored,
    read_symbols,
    scan_candles as _scan,
    table_path,
)


def _symbols(spark, folder):
    return read_symbols(spark, table_path(folder, "symbols"))


def _stored(spark, folder):
    return read_stored(spark, table_path(folder, "candle_store"))


def _pages(spark, folder):
    return read_feed_pages(spark, table_path(folder, "feed_pages"))


def _requests(spark, folder):
    return read_range_requests(spark, table_path(folder, "range_requests"))


def feed_now(spark: SparkSession, folder: str) -> int:
    """Arrival time of the newest landed feed reply (epoch ms): the ``now`` of the folder."""
    value = _pages(spark, folder).agg(F.max("fetched_at")).first()[0]
    if value is None:
        raise ValueError("no feed pages have landed, so there is no current time")
    return int(value)


# Scans, sources and sinks ----------------------------------------------------

def scan_candles(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(spark, table_path(folder, "candle_store"))


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return _list_symbols(_symbols(spark, folder))


def decode_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.decode_feed_pages(_pages(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_rejects(_pages(spark, folder))


def dedupe_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.first_arrival(feed.decode_feed_pages(_pages(spark, folder)))


def history_source(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.history_source(_pages(spark, folder))


def latest_source(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.latest_source(_pages(spark, folder))


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed.page_summary(_pages(spark, folder))


# Ingest planning ---------------------------------------------------------------

def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resume_points(_symbols(spark, folder), _stored(spark, folder))


def backfill_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.backfill_pages(_symbols(spark, folder), _stored(spark, folder), feed_now(spark, folder))


def failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.failed_pages(_symbols(spark, folder), _stored(spark, folder), _pages(spark, folder),
                               feed_now(spark, folder))


def missing_candles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missing_candles(_pages(spark, folder), _stored(spark, folder))


def repair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.repair_summary(_pages(spark, folder), _stored(spark, folder))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_lag(_symbols(spark, folder), _stored(spark, folder), feed_now(spark, folder))


def unrepairable_holes(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    cutoffs = ingest.latest_source(_pages(spark, folder)).groupBy("symbol").agg(F.min("open_time").alias("cutoff"))
    return coverage.holes_before(coverage.stored_gaps(stored), cutoffs)


# Stored-table quality ------------------------------------------------------------

def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.duplicate_keys_report(_scan(spark, table_path(folder, "candle_store")))


def check_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.check_stored_rows(_stored(spark, folder), _symbols(spark, folder))


def feed_value_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from klinekit.operators.audit import feed_value_conflicts as conflicts
    return conflicts(feed.decode_feed_pages(_pages(spark, folder)))


def feed_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    from klinekit.operators.audit import feed_revision_audit as audit
    return audit(feed.decode_feed_pages(_pages(spark, folder)),
                 dedupe.dedupe_stored(_scan(spark, table_path(folder, "candle_store"))))


# Queries over stored candles -------------------------------------------------------

def filter_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.filter_symbols(_stored(spark, folder), _symbols(spark, folder))


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.filter_time_range(_stored(spark, folder))


def ordered_range(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.ordered_range(_stored(spark, folder))


def first_n_candles(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.first_n_candles(_stored(spark, folder))


def latest_n_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.latest_n_keys(_stored(spark, folder))


def paginate_klines(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.paginate_klines(_stored(spark, folder))


def last_open_time(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.last_open_times(_symbols(spark, folder), _stored(spark, folder))


def available_range(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.available_range(_symbols(spark, folder), _stored(spark, folder))


def format_times(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.format_times(_stored(spark, folder))


def assign_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.assign_buckets(_stored(spark, folder))


def stored_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stored_gaps(_stored(spark, folder))


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.monthly_coverage(_stored(spark, folder))


def coverage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.coverage_calendar(_stored(spark, folder))


def _minutes(spark, folder):
    return dedupe.dedupe_stored(_scan(spark, table_path(folder, "candle_store")))


def rollup_minute(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.ordered_range(_stored(spark, folder))


def rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.rollup_stored(_scan(spark, table_path(folder, "candle_store")), S.HOUR_MS)


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.rollup_stored(_scan(spark, table_path(folder, "candle_store")), S.DAY_MS)


def rollup_all_timeframes(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.rollup_timeframes(_minutes(spark, folder), ["1m", "1h", "1d"])


def drop_empty_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.incomplete_buckets_of_stored(_scan(spark, table_path(folder, "candle_store")), S.HOUR_MS)


def regular_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.regular_minute_series(_stored(spark, folder))


def rolling_day_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return series.rolling_day_ticker(_stored(spark, folder))


def turnover_bars(spark: SparkSession, folder: str) -> DataFrame:
    return series.turnover_bars(_stored(spark, folder))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return series.return_correlations(rollup_hourly(spark, folder))


# Requests ------------------------------------------------------------------------------

def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalize_times(_requests(spark, folder))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_requests(_requests(spark, folder), _symbols(spark, folder))


def answer_klines_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.answer_klines_requests(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def answer_agg_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.answer_agg_requests(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def answer_export_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.answer_export_requests(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def answer_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.answer_range_requests(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def request_result_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_result_sizes(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def json_responses(spark: SparkSession, folder: str) -> DataFrame:
    return R.json_responses(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def ingest_cycle_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_cycle_report(_symbols(spark, folder), _stored(spark, folder), _pages(spark, folder),
                                      feed_now(spark, folder))


def plan_hole_refetch(spark: SparkSession, folder: str) -> DataFrame:
    return refetch.plan_hole_refetch(_stored(spark, folder), _pages(spark, folder), _symbols(spark, folder))


def demand_by_stretch(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_by_stretch(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder))


def request_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    replies = read_reply_log(spark, table_path(folder, "reply_log"))
    return demand.request_latency_profile(_requests(spark, folder), _symbols(spark, folder), _stored(spark, folder), replies)


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive.reconcile_archive(_stored(spark, folder), read_archive_files(spark, table_path(folder, "archive_files")))
