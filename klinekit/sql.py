"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``sql_reference/<query>.sql`` file computes one query's result from views
named after the tables (``symbols``, ``candle_store``, ``feed_pages``,
``range_requests``). Tests run them with DuckDB and compare with the Spark
jobs at their default parameters.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql_reference")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_FOLDER.glob("*.sql"))}
