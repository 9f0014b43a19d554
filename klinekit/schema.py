"""Fixed schemas and constants of the candle data model.

Every reader and writer in the package uses these explicit schemas; nothing is
inferred from the data. Times are epoch milliseconds in UTC throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Default history start for a symbol with no stored rows and no configured
# start: 2022-01-01 00:00:00 UTC.
DEFAULT_HISTORY_START_MS = 1_640_995_200_000

# Rows requested per backfill page and rows looked back by the tail repair.
PAGE_ROWS = 1000
REPAIR_LOOKBACK_ROWS = 1000
DEFAULT_ROW_LIMIT = 1000

# Supported rollup timeframes and their bucket widths.
TIMEFRAME_MS = {"1m": MINUTE_MS, "1h": HOUR_MS, "1d": DAY_MS}

PRICE = T.DecimalType(28, 8)
SUM = T.DecimalType(38, 8)

# The twelve fields of a feed element, in feed (and table) order.
FEED_COLUMNS = [
    "open_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
]
KEY = ["symbol", "open_time"]
# The eleven value columns of a candle (everything after open_time).
VALUE_COLUMNS = FEED_COLUMNS[1:]
DECIMAL_COLUMNS = [
    "open", "high", "low", "close", "volume", "quote_asset_volume",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
]
INTEGER_COLUMNS = ["open_time", "close_time", "number_of_trades"]
SUMMED_COLUMNS = [
    "volume", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
]
CANDLE_COLUMNS = ["symbol"] + FEED_COLUMNS


def _feed_type(name: str) -> T.DataType:
    if name in INTEGER_COLUMNS:
        return T.LongType()
    if name in DECIMAL_COLUMNS:
        return PRICE
    return T.StringType()


CANDLE = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(c, _feed_type(c)) for c in FEED_COLUMNS]
)
STORED_CANDLE = T.StructType(CANDLE.fields + [T.StructField("month", T.IntegerType())])

ROLLUP = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [
        T.StructField(c, SUM if (c in SUMMED_COLUMNS and c != "number_of_trades") else _feed_type(c))
        for c in FEED_COLUMNS
    ]
)

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("earliest_time", T.LongType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("payload", T.StringType()),
])

DECODED = T.StructType(
    CANDLE.fields
    + [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

REJECTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])

RANGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_raw", T.StringType()),
    T.StructField("end_raw", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("row_limit", T.LongType()),
])

REPLY_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("landed_at", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("content", T.StringType()),
])

COVERAGE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("min_open_time", T.LongType()),
    T.StructField("max_open_time", T.LongType()),
    T.StructField("min_time_human", T.StringType()),
    T.StructField("max_time_human", T.StringType()),
])
