"""Results do not depend on input order or partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from klinekit.operators.dedupe import first_arrival
from klinekit.sources.feed import decode_feed_pages
from tests.golden import T0, feed_row, pages_df

MIN = 60_000


def made_up_pages(seed):
    rnd = random.Random(seed)
    pages = []
    for pid in range(12):
        minutes = sorted(rnd.sample(range(0, 300), 20))
        body = ",".join(feed_row(T0 + m * MIN, close=f"{rnd.randint(1, 99)}.{rnd.randint(0, 99)}") for m in minutes)
        pages.append((pid, rnd.choice(["AAA", "BBB"]), None, 1000, T0 + rnd.randint(300, 400) * MIN, f"[{body}]"))
    return pages


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_first_arrival_ignores_order(spark, seed, parts):
    pages = made_up_pages(seed)
    base = sorted(first_arrival(decode_feed_pages(pages_df(spark, pages))).collect())
    shuffled = pages_df(spark, list(reversed(pages))).repartition(parts, F.rand(seed))
    assert sorted(first_arrival(decode_feed_pages(shuffled)).collect()) == base
