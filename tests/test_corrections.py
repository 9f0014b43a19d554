"""Corrected candles replace stored ones, and a run stopped anywhere loses no row."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from klinekit.plans import jobs
from klinekit.sources.tables import read_stored
from tests.golden import GOLDEN, T0, feed_row, pages_df, stored_df

MIN = 60_000
END = T0 + 10**9


def prepared(spark, folder):
    """A table with a repeated row and one filed under a wrong month, and pages that correct three of its minutes."""
    path = os.path.join(folder, "candles")
    rows = stored_df(spark, GOLDEN + GOLDEN[3:4])
    jobs.write_candles(rows.withColumn("month", F.when(F.col("symbol") == "BBB", 202402).otherwise(F.col("month"))), path)
    pages = pages_df(spark, [
        (2, "AAA", None, 1000, END + 1, f"[{feed_row(T0 + MIN, close='7.5')},{feed_row(T0 + 2 * MIN)}]"),
        (1, "AAA", T0, 1000, END, f"[{feed_row(T0 + MIN, close='6.5')},{feed_row(T0 + 60 * MIN)}]"),
        (3, "BBB", T0, 1000, END, f"[{feed_row(T0)}]"),
    ])
    return path, pages


def expected(spark):
    value = {("AAA", T0 + MIN): "7.50000000", ("AAA", T0 + 60 * MIN): "9.25000000", ("BBB", T0): "9.25000000"}
    return sorted((r.symbol, r.open_time, value.get((r.symbol, r.open_time), str(r.close)), 202401) for r in stored_df(spark).collect())


def closes(table):
    return sorted((r.symbol, r.open_time, str(r.close), r.month) for r in table.collect())


def test_last_arrival_replaces_stored_rows(spark, tmp_folder):
    path, pages = prepared(spark, tmp_folder)
    assert closes(jobs.apply_feed_corrections(spark, path, pages)) == expected(spark)
    old = spark.read.parquet(jobs.replaced_path(path))
    assert sorted((r.symbol, r.open_time) for r in old.collect()) == [("AAA", T0 + MIN), ("AAA", T0 + 60 * MIN), ("AAA", T0 + 60 * MIN), ("BBB", T0)]
    files = sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))
    assert closes(jobs.apply_feed_corrections(spark, path, pages)) == expected(spark)
    assert sorted(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files


@pytest.mark.parametrize("step", range(5))
def test_stopped_between_any_two_steps(spark, tmp_folder, monkeypatch, step):
    path, pages = prepared(spark, tmp_folder)
    before = closes(read_stored(spark, path))
    names = ["write_candles", "_carry_out", "_empty_partitions", "write_batch", "remove_own_folder"]
    whole = getattr(jobs, names[step])

    def stop(*args, **options):
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, names[step], stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.apply_feed_corrections(spark, path, pages)
    monkeypatch.setattr(jobs, names[step], whole)
    if step < 2:
        assert closes(read_stored(spark, path)) == before
    if step == 1:  # as if the swap had removed a partition and not yet put the new one there
        spark.createDataFrame([], "open_time long").write.mode("overwrite").parquet(os.path.join(path, "symbol=AAA", "month=202401"))
    assert jobs.finish_replacements(spark, path) == (1 if 1 <= step <= 3 else 0)
    if step:
        assert closes(read_stored(spark, path)) == expected(spark)
        assert spark.read.parquet(jobs.replaced_path(path)).count() == 4
    assert closes(jobs.apply_feed_corrections(spark, path, pages)) == expected(spark)


def test_every_run_keeps_its_rejects(spark, tmp_folder):
    from tests.golden import symbols_df

    path = os.path.join(tmp_folder, "candles")
    jobs.ensure_candle_table(spark, path)
    for k in range(2):
        start = T0 + k * 1000 * MIN
        pages = pages_df(spark, [(k, "AAA", start, 1000, END, f"[{feed_row(start + 999 * MIN)},[1]]")])
        jobs.backfill(spark, path, symbols_df(spark, ["AAA"], earliest={"AAA": T0}), pages, start + 1000 * MIN)
    assert sorted(r.page_id for r in spark.read.parquet(jobs.rejects_path(path)).collect()) == [0, 1]
