"""Streaming ingest and maintained rollups end in the batch results, also after a restart."""

import glob
import os
from klinekit.operators.dedupe import dedupe_stored
from klinekit.plans import jobs
from klinekit.sources.tables import read_stored
from klinekit.streaming import ingest as stream_ingest
from klinekit.streaming import rollups as stream_rollups
from tests.golden import T0, feed_row, pages_df, stored_df, symbols_df

MIN = 60_000


def land(spark, landing, pages):
    pages_df(spark, pages).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_restart(spark, tmp_folder):
    path, landing, ckpt = (os.path.join(tmp_folder, x) for x in ("candles", "landing", "ckpt"))
    jobs.write_candles(stored_df(spark), path)
    sy = symbols_df(spark)
    body = ",".join(feed_row(T0 + m * MIN) for m in (2, 3, 4))
    land(spark, landing, [(1, "AAA", None, 1000, T0 + 10**8, f"[{body}]"), (2, "ZZZ", None, 1000, T0 + 10**8, f"[{body}]")])
    stream_ingest.start_continuous_ingest(spark, path, sy, landing, ckpt, available_now=True).awaitTermination()
    assert read_stored(spark, path).count() == 7 + 3
    late = ",".join([feed_row(T0 - 5 * MIN), feed_row(T0 + 3 * MIN, close="77"), feed_row(T0 + 10**7, close="1")])
    land(spark, landing, [(3, "BBB", None, 1000, T0 + 10**8, f"[{late}]"),
                          (1, "AAA", None, 1000, T0 + 10**8, f"[{body}]")])
    stream_ingest.start_continuous_ingest(spark, path, sy, landing, ckpt, available_now=True).awaitTermination()
    table = read_stored(spark, path)
    assert table.count() == 7 + 3 + 3
    assert table.groupBy("symbol", "open_time").count().where("count > 1").count() == 0


def test_coverage_widens_across_restarts(spark, tmp_folder):
    path, cov, ck = (os.path.join(tmp_folder, name) for name in ("candles", "coverage", "checkpoint"))
    row = lambda minute: ("AAA", minute, "5", "5", "5", "5", "1", "1", 1, "1", "1", "0")
    ranges = []
    for minute in (50, 10, 30, 90):
        jobs.write_candles(stored_df(spark, [row(minute)]), path)
        stream_rollups.start_coverage_maintenance(spark, path, symbols_df(spark), cov, ck, available_now=True).awaitTermination()
        ranges += [((r.min_open_time - T0) // 60_000, (r.max_open_time - T0) // 60_000)
                   for r in stream_rollups.read_coverage(spark, cov).collect() if r.symbol == "AAA"]
    assert ranges == [(50, 50), (10, 50), (10, 50), (10, 90)]
    assert not os.path.exists(os.path.join(ck, "state")), "no state is kept for every shuffle partition"
