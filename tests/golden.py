"""Small hand-built candle tables for golden tests (values made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from klinekit import schema as S

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
MIN = 60_000

# symbol, minute, open, high, low, close, volume, quote, trades, taker_base, taker_quote, ignore
GOLDEN = [
    ("AAA", 0, "9.0", "9.5", "8.5", "9.25", "1.5", "13.5", 4, "0.5", "4.5", "0"),
    ("AAA", 1, "10.0", "10.5", "10.0", "10.25", "2.5", "25.5", 3, "1.0", "10.25", "0"),
    ("AAA", 59, "10.25", "10.25", "10.25", "10.25", "0", "0", 0, "0", "0", "x"),
    ("AAA", 60, "11", "12", "11", "11.5", "2", "23", 3, "1", "11.5", "0"),
    ("AAA", 180, "99", "101", "98", "100", "1", "100", 5, "0.25", "25", "0"),
    ("AAA", 1440, "100", "100", "100", "100", "0.00000001", "0.000001", 1, "0", "0", "0"),
    ("BBB", 0, "1", "2", "1", "2", "10", "15", 2, "5", "10", "0"),
]
UNIVERSE = ["AAA", "BBB", "CCC"]


def d(x):
    return None if x is None else Decimal(x)


def candle_row(sym, m, o, h, lo, c, v, q, n, tb, tq, ig, month=True):
    t = T0 + MIN * m
    row = (sym, t, d(o), d(h), d(lo), d(c), d(v), t + 59_999, d(q), n, d(tb), d(tq), ig)
    return row + (202401,) if month else row


def stored_df(spark, rows=GOLDEN):
    return spark.createDataFrame([candle_row(*r) for r in rows], S.STORED_CANDLE)


def symbols_df(spark, names=UNIVERSE, earliest=None):
    earliest = earliest or {}
    return spark.createDataFrame(
        [(s, i, s, "USDX", earliest.get(s)) for i, s in enumerate(names)], S.SYMBOLS)


def feed_row(t, close="9.25", open_="9.0"):
    """One feed element as JSON text for minute start ``t``."""
    return (f'[{t},"{open_}","9.5","8.5","{close}","1.5",{t + 59_999},"13.5",4,"0.5","4.5","0"]')


def pages_df(spark, pages):
    """``pages``: list of (page_id, symbol, start_time, limit, fetched_at, payload)."""
    return spark.createDataFrame(pages, S.FEED_PAGES)
