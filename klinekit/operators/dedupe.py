"""One row per minute: de-duplication of stored and decoded candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinekit import schema as S


def keep_smallest(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: among rows of a key the smallest whole row survives.

    Rows compare column by column in table order (nulls first, decimals by
    value), so the survivor does not depend on partitioning, file order or a
    recomputation after a lost executor, and columns are never mixed across
    rows. A ``min`` over one struct per row; if the input is already clustered
    on part of ``key`` no shuffle is added.
    """
    cols = [c for c in rows.columns if c not in key]
    if not cols:
        return rows.distinct()
    picked = rows.groupBy(*key).agg(F.min(F.struct(*cols)).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in cols]).select(*rows.columns)


def dedupe_stored(candles: DataFrame) -> DataFrame:
    """One row per ``(symbol, open_time)``; among repeats one whole stored row survives.

    Replayed appends leave exact repeats, so any survivor is right; where
    repeats differ the smallest row is kept (:func:`keep_smallest`), so every
    job reading the table sees the same survivor.
    """
    return keep_smallest(candles, S.KEY)


def first_arrival(decoded: DataFrame) -> DataFrame:
    """Per ``(symbol, open_time)`` the decoded row that arrived first.

    Arrival order is ``(fetched_at, page_id, pos)``; the whole row comes from
    that one element, later versions (corrections) are discarded. Implemented
    as ``min_by`` over a packed struct so the choice is made in a hash
    aggregate with partial aggregation, and is independent of input order.
    """
    cols = [c for c in decoded.columns if c not in S.KEY]
    arrival = F.struct("fetched_at", "page_id", "pos")
    picked = decoded.groupBy(*S.KEY).agg(
        F.min_by(F.struct(*cols), arrival).alias("_row")
    )
    return picked.select(*S.KEY, *[F.col("_row")[c].alias(c) for c in cols]).select(*decoded.columns)


def duplicate_keys_report(candles: DataFrame) -> DataFrame:
    """Stored minutes occurring more than once, with row and distinct-version counts.

    Versions compare whole rows with nulls equal to nulls and decimals by value.
    """
    versions = candles.groupBy(*candles.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*S.KEY)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where("n_rows > 1")
    )
