"""Ingest planning and repair scenarios on small made-up feeds."""

from klinekit import schema as S
from klinekit.operators import ingest
from klinekit.operators.dedupe import first_arrival
from klinekit.plans import jobs
from klinekit.sources.feed import decode_feed_pages
from klinekit.sources.tables import read_feed_pages, table_path
from tests.golden import T0, feed_row, pages_df, stored_df, symbols_df

MIN = 60_000


def minute_rows(sym, minutes):
    return [(sym, m, "1", "1", "1", "1", "1", "1", 1, "1", "1", "0") for m in minutes]


def test_resume_points(spark):
    sy = symbols_df(spark, ["AAA", "BBB", "CCC"], earliest={"BBB": T0, "AAA": 5})
    st = stored_df(spark, minute_rows("AAA", range(10)))
    got = {r.symbol: r.resume_time for r in ingest.resume_points(sy, st).collect()}
    assert got == {"AAA": T0 + 10 * MIN, "BBB": T0, "CCC": S.DEFAULT_HISTORY_START_MS}


def test_paging(spark):
    sy = symbols_df(spark, ["AAA", "BBB"], earliest={"AAA": T0, "BBB": T0 + 5000 * MIN})
    st = stored_df(spark, minute_rows("ZZZ", [0]))
    plan = ingest.backfill_pages(sy, st, T0 + 2500 * MIN).orderBy("start_time").collect()
    assert [(p.symbol, (p.start_time - T0) // MIN, p.request_limit) for p in plan] == [
        ("AAA", 0, 1000), ("AAA", 1000, 1000), ("AAA", 2000, 501)]
    lag = {r.symbol: r for r in ingest.ingest_lag(sy, st, T0 + 2500 * MIN).collect()}
    assert lag["AAA"].pages_needed == 3 and lag["BBB"].pages_needed == 0 and lag["BBB"].behind_ms == 0


def test_first_arrival_wins_and_unfinished_is_skipped(spark):
    pages = pages_df(spark, [
        (1, "AAA", None, 1000, T0 + 2_000, f"[{feed_row(T0, close='9.10')}]"),   # running minute
        (2, "AAA", None, 1000, T0 + 62_000, f"[{feed_row(T0, close='9.25')}]"),
        (3, "AAA", None, 1000, T0 + 90_000, f"[{feed_row(T0, close='9.30')}]"),
    ])
    rows = first_arrival(decode_feed_pages(pages)).collect()
    assert len(rows) == 1 and rows[0].page_id == 2 and str(rows[0].close) == "9.25000000"


def test_repair_lookback(spark):
    feed = ",".join(feed_row(T0 + m * MIN) for m in range(10))
    pages = pages_df(spark, [(1, "AAA", None, 1000, T0 + 10**8, f"[{feed}]")])
    st = stored_df(spark, minute_rows("AAA", [m for m in range(10) if m not in (2, 7)]))
    missing = ingest.missing_candles(pages, st, n=5).collect()
    assert [(r.open_time - T0) // MIN for r in missing] == [7]
    summary = ingest.repair_summary(pages, st, n=5).collect()
    assert [(r.symbol, r.repaired_count, (r.feed_last_open_time - T0) // MIN) for r in summary] == [("AAA", 1, 9)]
    added = ingest.repair_rows(pages, st, n=5).collect()
    assert [(r.open_time - T0) // MIN for r in added] == [7]


def test_failed_page_stops_history(spark):
    now = T0 + 2500 * MIN
    sy = symbols_df(spark, ["AAA", "BBB"], earliest={"AAA": T0, "BBB": T0})
    st = stored_df(spark, minute_rows("ZZZ", [0]))

    def page(pid, sym, start, minutes):
        body = ",".join(feed_row(T0 + m * MIN) for m in minutes)
        return (pid, sym, T0 + start * MIN, 1000, now + 1, f"[{body}]")

    pages = pages_df(spark, [
        page(1, "AAA", 0, range(0, 1000)), (2, "AAA", T0 + 1000 * MIN, 1000, now + 1, "<html>502</html>"),
        page(3, "AAA", 2000, range(2000, 2500)),
        page(4, "BBB", 0, range(0, 1000)), page(5, "BBB", 1000, range(1000, 2000)), page(6, "BBB", 2000, range(2000, 2500)),
    ])
    failed = {r.symbol: r.first_failed_start for r in ingest.failed_pages(sy, st, pages, now).collect()}
    assert failed == {"AAA": T0 + 1000 * MIN}
    rows = ingest.backfill_rows(sy, st, pages, now)
    counts = {r[0]: r[1] for r in rows.groupBy("symbol").count().collect()}
    assert counts == {"AAA": 1000, "BBB": 2500}
    again = ingest.backfill_rows(sy, st.unionByName(rows), pages, now)
    assert again.count() == 0
    report = {r.symbol: r for r in ingest.ingest_cycle_report(sy, st, pages, now).collect()}
    assert report["AAA"].backfilled_rows == 1000 and report["AAA"].repaired_rows == 0
    assert report["BBB"].planned_pages == 3 and report["BBB"].first_failed_start is None


def test_repair_reads_the_feed_once(spark, tmp_path, monkeypatch):
    read, source = [], ingest.latest_source
    monkeypatch.setattr(ingest, "latest_source", lambda *given: read.append(1) or source(*given))
    jobs.write_candles(stored_df(spark), str(tmp_path / "candles"))
    pages = pages_df(spark, [(1, "AAA", None, 1000, T0 + 10**8, f"[{feed_row(T0 + 120_000)}]")])
    found = jobs.repair_recent(spark, str(tmp_path / "candles"), pages).collect()
    assert [tuple(r) for r in found] == [("AAA", 1, T0 + 120_000)] and len(read) == 1


def test_newest_rows_decode_pages_once(spark, sf001):
    """The newest rows are counted, then read: pages must not be decoded for each."""
    latest = ingest.latest_source(read_feed_pages(spark, table_path(sf001, "feed_pages")))
    assert "from_json" not in latest._jdf.queryExecution().optimizedPlan().toString()
