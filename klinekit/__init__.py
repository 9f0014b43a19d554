"""Spark-native engine for one-minute market candles (open, high, low, close, volume).

Loads candles from landed feed pages into a Parquet table partitioned by symbol
and month, repairs holes, answers coverage and range queries, rolls minutes up
to hourly and daily candles in exact decimal arithmetic, and exports results as
CSV or JSON. Every job is a composition of DataFrame operations.
"""

__all__ = ["schema"]
