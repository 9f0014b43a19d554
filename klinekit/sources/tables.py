"""Readers for the stored tables, each with its fixed schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files, possibly partitioned):

* ``symbols``: the configured symbol universe,
* ``candle_store``: the stored one-minute candles, partitioned by symbol and month,
* ``feed_pages``: raw feed replies as they landed,
* ``range_requests``: API requests with their raw parameters,
* ``reply_log``: when replies to them began and ended,
* ``archive_files``: daily candle files as the exchange published them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from klinekit import schema as S


def table_path(folder: str, table: str) -> str:
    """Location of ``table`` inside a data folder."""
    return os.path.join(folder, f"{table}.parquet")


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.SYMBOLS).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The candle table as stored, with its ``month`` partition column.

    The schema is given, never inferred; a missing location raises an error
    rather than giving an empty result.
    """
    return spark.read.schema(S.STORED_CANDLE).parquet(path).select(*S.STORED_CANDLE.fieldNames())


def scan_candles(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows (repeats included) with the 13 candle columns in feed order."""
    return read_stored(spark, path).select(*S.CANDLE_COLUMNS)


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.FEED_PAGES).parquet(path)


def read_range_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.RANGE_REQUESTS).parquet(path)


def read_reply_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.REPLY_LOG).parquet(path)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.ARCHIVE_FILES).parquet(path)


def list_symbols(symbols: DataFrame) -> DataFrame:
    """The configured symbols in declared order, with or without data."""
    return symbols.select("symbol", "position").orderBy("position")

