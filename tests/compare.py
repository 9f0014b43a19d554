"""Compare Spark query results with DuckDB reference SQL over one data folder."""

from __future__ import annotations

import decimal
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("symbols", "candle_store", "feed_pages", "range_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def compare(spark, fn, sql: str, sf_dir: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    df = fn(spark, sf_dir)
    got = rows_of_spark(df)
    cols, want = rows_of_duck(duck(sf_dir), sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    key = lambda r: tuple((x is None, str(x)) for x in r)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    if got == want:
        return None
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return f"{len(got)} vs {len(want)} rows; spark-only {extra}; sql-only {missing}"
