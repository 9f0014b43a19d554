"""Feed decoding. Every payload here is made up for the test, including the
broken ones (error bodies, truncated JSON, malformed elements)."""

from decimal import Decimal

from klinekit.sources.feed import decode_feed_pages, feed_rejects, finished_candles, page_summary, parse_elements
from tests.golden import T0, feed_row, pages_df

GOOD = f"[{feed_row(T0)}]"


def test_valid_and_unfinished(spark):
    pages = pages_df(spark, [
        (1, "AAA", T0, 1000, T0 + 60_000, GOOD),
        (2, "AAA", T0, 1000, T0 + 2_000, GOOD),
        (3, "AAA", T0, 1000, T0 + 60_000, "[]"),
    ])
    rows = decode_feed_pages(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.page_id, r.pos, r.open_time, r.open, r.close) == (1, 0, T0, Decimal("9.0"), Decimal("9.25"))
    assert r.number_of_trades == 4 and r.ignore == "0" and r.close_time == T0 + 59_999
    assert feed_rejects(pages).count() == 0


def test_rejects(spark):
    t1, t2 = T0 + 60_000, T0 + 120_000
    short = f'[{t1},"1","1","1","1","1",{t1 + 59_999},"1",1,"1","1"]'
    long_ = f'[{t1},"1","1","1","1","1",{t1 + 59_999},"1",1,"1","1","0","extra"]'
    pages = pages_df(spark, [
        (10, "AAA", None, 1000, T0 + 10**7, '{"code":-1,"msg":"x"}'),
        (11, "AAA", None, 1000, T0 + 10**7, '[[1704067200000,"9.0"'),
        (12, "AAA", None, 1000, T0 + 10**7, f"[{feed_row(T0)},{short},{feed_row(t2)}]"),
        (13, "AAA", None, 1000, T0 + 10**7, f"[{long_}]"),
        (14, "AAA", None, 1000, T0 + 10**7, f'[{feed_row(T0, close="abc")},{feed_row(t1, close="0.123456789")}]'),
        (15, "AAA", None, 1000, T0 + 10**7, f'[[null,"1","1","1","1","1",1,"1",1,"1","1","0"]]'),
        (15, "AAA", None, 1000, T0 + 10**7, f'[[null,"1","1","1","1","1",1,"1",1,"1","1","0"]]'),
    ])
    got = {(r.page_id, r.pos): r for r in feed_rejects(pages).collect()}
    assert set(got) == {(10, None), (11, None), (12, 1), (13, 0), (14, 0), (14, 1), (15, 0)}
    assert got[(10, None)].raw == '{"code":-1,"msg":"x"}'
    assert "12" in got[(12, 1)].reason and "11" in got[(12, 1)].reason
    decoded = decode_feed_pages(pages).collect()
    assert sorted((r.page_id, r.pos) for r in decoded) == [(12, 0), (12, 2)]


def test_page_summary(spark):
    pages = pages_df(spark, [
        (1, "AAA", T0, 1000, T0 + 10**7, f"[{feed_row(T0)},{feed_row(T0 + 60_000)}]"),
        (1, "AAA", T0, 1000, T0 + 10**7, f"[{feed_row(T0)},{feed_row(T0 + 60_000)}]"),
        (2, "AAA", T0, 1000, T0 + 10**7, "[]"),
        (3, "AAA", T0, 1000, T0 + 10**7, "<html>502</html>"),
        (4, "AAA", T0, 1000, T0 + 10**7, '[["x"],[5]]'),
    ])
    got = {r.page_id: (r.n_rows, r.first_open_time, r.last_open_time) for r in page_summary(pages).collect()}
    assert got == {1: (2, T0, T0 + 60_000), 4: (2, None, 5)}


def test_json_types_are_checked(spark):
    """Made-up replies with an unquoted price and with a quoted time."""
    good = feed_row(T0)
    price = good.replace('"', "", 2)
    time = good.replace(str(T0), f'"{T0}"', 1)
    pages = pages_df(spark, [(1, "AAA", None, 1000, T0 + 10**8, f"[{good},{price},{time}]")])
    assert [r.pos for r in decode_feed_pages(pages).collect()] == [0]
    assert {r.pos: r.reason.split()[0] for r in feed_rejects(pages).collect()} == {1: "open", 2: "open_time"}


def test_elements_are_split_once(spark):
    plan = finished_candles(parse_elements(pages_df(spark, [(1, "AAA", T0, 1000, T0 + 60_000, GOOD)])))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("regexp_extract_all(") <= 1


def test_pages_of_one_file_are_dealt_over_tasks(spark):
    pages = pages_df(spark, [(i, "AAA", T0, 1000, T0 + 60_000, GOOD) for i in range(9)]).coalesce(1)
    assert "RepartitionByExpression" in parse_elements(pages)._jdf.queryExecution().optimizedPlan().toString()


def test_unusual_elements_have_the_same_values(spark):
    """Made-up replies whose numbers and last field are written in rarer ways."""
    good = feed_row(T0)
    rare = [good.replace('"9.0"', '"+9."'), good.replace('"9.0"', '"\\u0039.0"'), good[: good.rindex(",")] + ',["a","b,c"]]', good[: good.rindex(",")] + ",null]"]
    rows = parse_elements(pages_df(spark, [(1, "AAA", None, 1000, T0 + 10**8, f"[{','.join([good, *rare])},null]"), (2, "AAA", None, 1000, T0, None)])).collect()
    found = {(r.page_id, r.pos): r for r in rows}
    assert {str(found[1, pos].open) for pos in range(5)} == {"9.00000000"}
    assert [found[1, pos].reason for pos in range(5)] == [None] * 5
    assert [found[1, pos].ignore for pos in (3, 4)] == ['["a","b,c"]', None]
    assert (found[1, 5].reason, found[2, None].reason) == ("element is not an array", "payload is not a JSON array")
