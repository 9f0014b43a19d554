"""Data-quality reports comparing feed versions with each other and with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinekit import schema as S


def feed_value_conflicts(decoded: DataFrame) -> DataFrame:
    """Minutes the feed delivered with different values in different pages.

    A version is the tuple of the eleven value columns (decimals by value,
    nulls equal). Reports the number of versions, the page the first arrival
    comes from, and the columns taking more than one value, in schema order.
    """
    versions = decoded.groupBy(*S.KEY, *S.VALUE_COLUMNS).agg(F.min(F.struct("fetched_at", "page_id", "pos")).alias("_arrival"))
    # A column differs if its ends do or if only some values are null; so no row is copied per column.
    per_col = {c: (F.min(c) < F.max(c)) | (F.count(c).between(1, F.count("*") - 1)) for c in S.VALUE_COLUMNS}
    stats = versions.groupBy(*S.KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"), F.min("_arrival").alias("_first"),
        *[v.alias(f"_differs_{c}") for c, v in per_col.items()],
    ).where("versions > 1")
    differing = F.filter(F.array(*[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in S.VALUE_COLUMNS]),
                         lambda x: x.isNotNull())
    return stats.select(*S.KEY, "versions", F.col("_first.page_id").alias("kept_page_id"), differing.alias("differing"))


def feed_revision_audit(decoded: DataFrame, stored_once: DataFrame) -> DataFrame:
    """Decoded feed rows of stored minutes whose values differ from the stored row,
    with the differing columns in schema order."""
    s = stored_once.select(*S.KEY, *[F.col(c).alias(f"_s_{c}") for c in S.VALUE_COLUMNS])
    joined = decoded.join(s, S.KEY)
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in S.VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return joined.select(*S.KEY, "page_id", "pos", "fetched_at", differing.alias("differing")).where(
        F.size("differing") > 0
    )
