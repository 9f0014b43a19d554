"""Feed decoding on the given tables agrees with a plain-Python reading of the rules."""

import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from klinekit import schema as S
from klinekit.operators import ingest
from klinekit.operators.dedupe import first_arrival
from klinekit.sources.feed import decode_feed_pages, feed_rejects
from klinekit.sources.tables import read_feed_pages

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})$")


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def decode(pages):
    seen, good, bad = set(), [], set()
    for p in pages:
        if p["page_id"] in seen:
            continue
        seen.add(p["page_id"])
        try:
            elements = json.loads(p["payload"])
        except ValueError:
            elements = None
        if not isinstance(elements, list):
            bad.add((p["page_id"], None))
            continue
        for pos, e in enumerate(elements):
            if not isinstance(e, list) or len(e) != 12:
                bad.add((p["page_id"], pos))
                continue
            vals, ok = {}, True
            for name, v in zip(S.FEED_COLUMNS, e):
                t = text(v)
                if name in S.INTEGER_COLUMNS:
                    ok &= isinstance(v, int) and bool(INT.match(t)) and -2**63 <= int(t) < 2**63
                    vals[name] = int(t) if ok else None
                elif name in S.DECIMAL_COLUMNS:
                    ok &= isinstance(v, str) and bool(DEC.match(t)) and abs(Decimal(t)) < Decimal(10) ** 20
                    vals[name] = Decimal(t) if ok else None
                else:
                    vals[name] = t
            if not ok:
                bad.add((p["page_id"], pos))
            elif vals["close_time"] < p["fetched_at"]:
                good.append(dict(vals, symbol=p["symbol"], page_id=p["page_id"], pos=pos, fetched_at=p["fetched_at"],
                                 start_time=p["start_time"], request_limit=p["request_limit"]))
    return good, bad


def firsts(rows):
    best = {}
    for r in rows:
        k = (r["symbol"], r["open_time"])
        if k not in best or (r["fetched_at"], r["page_id"], r["pos"]) < (best[k]["fetched_at"], best[k]["page_id"], best[k]["pos"]):
            best[k] = r
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_python(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "feed_pages.parquet")
    pages = pq.read_table(path).to_pylist()
    good, bad = decode(pages)
    df = read_feed_pages(spark, path)

    got = {(r.page_id, r.pos): r for r in decode_feed_pages(df).collect()}
    assert set(got) == {(g["page_id"], g["pos"]) for g in good}
    for g in good:
        r = got[(g["page_id"], g["pos"])]
        assert (r.open_time, r.close, r.volume, r.ignore) == (g["open_time"], g["close"], g["volume"], g["ignore"])
    assert {(r.page_id, r.pos) for r in feed_rejects(df).collect()} == bad

    best = firsts(good)
    got_first = {(r.symbol, r.open_time): r.page_id for r in first_arrival(decode_feed_pages(df)).collect()}
    assert got_first == {k: v["page_id"] for k, v in best.items()}

    latest = firsts([g for g in good if g["start_time"] is None])
    expect = set()
    for sym in {k[0] for k in latest}:
        keys = sorted((k for k in latest if k[0] == sym), key=lambda k: -k[1])[:1000]
        expect |= set(keys)
    assert {(r.symbol, r.open_time) for r in ingest.latest_source(df).collect()} == expect

    ranged = firsts([g for g in good if g["start_time"] is not None
                     and g["start_time"] <= g["open_time"] < g["start_time"] + g["request_limit"] * 60_000])
    assert {(r.symbol, r.open_time) for r in ingest.history_source(df).collect()} == set(ranged)
