"""Minutes that the feed delivered with different values; the pages are made up for the test."""

from pyspark.sql import functions as F

from klinekit.operators.audit import feed_value_conflicts
from klinekit.sources.feed import decode_feed_pages
from tests.golden import T0, feed_row, pages_df


def test_conflicts_are_found_in_one_pass(spark):
    page = lambda k, at, *rows: (k, "AAA", None, 1000, T0 + at, f"[{','.join(rows)}]")
    same, late = feed_row(T0 + 60_000), feed_row(T0 + 120_000)
    pages = pages_df(spark, [page(1, 10**8, feed_row(T0), same), page(2, 10**7, feed_row(T0, close="77"), same), page(3, 10**9, feed_row(T0), late)])
    decoded = decode_feed_pages(pages)
    without = decoded.withColumn("ignore", F.when(F.col("page_id") != 3, F.col("ignore")))
    found = feed_value_conflicts(without)
    assert [tuple(r) for r in found.collect()] == [("AAA", T0, 3, 2, ["close", "ignore"])]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "Join" not in plan
