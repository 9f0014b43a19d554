"""The index of stored minutes against plain Python, and kept by a stream that stops and restarts."""

import os
import random

import pytest

from klinekit.operators import minute_index as M
from klinekit.plans import jobs
from klinekit.streaming.minute_index import read_minute_index, start_minute_index
from tests.golden import MIN, T0, candle_row
from klinekit import schema as S

DAY = 1440


@pytest.fixture(scope="module")
def minutes():
    """Made-up minutes: dense and sparse days, an empty day, single minutes, and both ends of a day."""
    rng = random.Random(5)
    dense = {("AAA", m) for m in range(3 * DAY) if rng.random() < 0.9} | {("AAA", 5 * DAY), ("AAA", 6 * DAY - 1)}
    sparse = {("BBB", rng.randrange(-2 * DAY, 9 * DAY)) for _ in range(40)} | {("BBB", 0), ("BBB", DAY - 1)}
    return sorted(dense | sparse | {("CCC", 77)})


def candles(spark, keys, extra=()):
    rows = [candle_row(symbol, m, *["1"] * 6, 1, "1", "1", "0") for symbol, m in keys]
    return spark.createDataFrame(rows + [(r[0], r[1] + 5, *r[2:]) for r in rows[:1] for _ in extra], S.STORED_CANDLE)


def plain(keys):
    days = {}
    for symbol, m in keys:
        days.setdefault((symbol, T0 + m // DAY * DAY * MIN), bytearray(180))[m % DAY // 8] |= 128 >> m % 8
    return sorted((*day, sum(b.bit_count() for b in bits), bytes(bits)) for day, bits in days.items())


def found(index):
    return sorted((r.symbol, r.day_start, r.n_minutes, bytes(r.minutes)) for r in index.collect())


def test_bits_match_plain_python(spark, minutes):
    index = M.index_minutes(candles(spark, minutes + minutes[:50], extra=[1]))
    assert found(index) == plain(minutes)
    assert found(M.merge_indexes(index.union(M.index_minutes(candles(spark, minutes[5:90]))))) == plain(minutes)
    assert M.index_minutes(candles(spark, [])).count() == 0


def test_stream_keeps_every_bit(spark, minutes, tmp_folder):
    """Late and repeated rows arrive in later batches; the last batch runs twice."""
    table, index = os.path.join(tmp_folder, "candles"), os.path.join(tmp_folder, "index")
    run = lambda: start_minute_index(spark, table, index, merge_every=2, available_now=True, max_files_per_trigger=2).awaitTermination()
    random.Random(1).shuffle(shuffled := list(minutes))
    for part in (shuffled[:900], shuffled[700:2000], shuffled[2000:]):
        jobs.write_candles(candles(spark, part), table)
        run()
    last = max(int(name) for name in os.listdir(os.path.join(index, "checkpoint", "commits")) if name.isdigit())
    jobs.remove_own_folder(spark, os.path.join(index, "checkpoint", "commits", str(last)))
    run()
    assert found(read_minute_index(spark, index)) == plain(minutes)
    assert len(jobs.finished_folders(spark, os.path.join(index, "merged"))) == (last + 1) // 2
