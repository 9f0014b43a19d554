"""Tail repair as a stream: first arrivals fill the table, also after a batch was run again."""

import os

from klinekit.plans import jobs
from klinekit.sources.tables import read_stored
from klinekit.streaming.ingest import start_tail_repair, summary_path
from tests.golden import T0, feed_row, pages_df, stored_df, symbols_df

MIN = 60_000
END = T0 + 10**9


def run(spark, folder, path):
    start_tail_repair(spark, path, symbols_df(spark), os.path.join(folder, "landing"), os.path.join(folder, "checkpoint"),
                      available_now=True, max_files_per_trigger=1).awaitTermination()


def test_repairs_survive_a_restart(spark, tmp_folder):
    path, landing = os.path.join(tmp_folder, "candles"), os.path.join(tmp_folder, "landing")
    jobs.write_candles(stored_df(spark), path)
    rows = lambda *minutes, close="9.25": "[" + ",".join(feed_row(T0 + m * MIN, close) for m in minutes) + "]"
    first = [(1, "AAA", None, 9, END, rows(0, 2, close="5")), (2, "AAA", T0, 9, END, rows(3)), (3, "XXX", None, 9, END, rows(3)), (4, "BBB", None, 9, END, "oops")]
    second = [(5, "AAA", None, 9, END + 1, rows(2, 4)), (1, "AAA", None, 9, END, rows(0, 2, close="5"))]
    pages_df(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run(spark, tmp_folder, path)
    pages_df(spark, second).coalesce(1).write.mode("append").parquet(landing)
    run(spark, tmp_folder, path)
    jobs.remove_own_folder(spark, os.path.join(tmp_folder, "checkpoint", "commits", "1"))
    run(spark, tmp_folder, path)
    old = {(r.symbol, r.open_time): str(r.close) for r in stored_df(spark).collect()}
    found = [((r.symbol, r.open_time), str(r.close)) for r in read_stored(spark, path).collect()]
    assert sorted(found) == sorted((old | {("AAA", T0 + 2 * MIN): "5.00000000", ("AAA", T0 + 4 * MIN): "9.25000000"}).items())
    summary = spark.read.parquet(summary_path(path)).orderBy("batch").select("symbol", "feed_last_open_time", "minutes_added")
    assert [tuple(r) for r in summary.collect()] == [("AAA", T0 + 2 * MIN, 1), ("AAA", T0 + 4 * MIN, 1)]
    assert [r.page_id for r in spark.read.parquet(jobs.rejects_path(path)).collect()] == [4]
