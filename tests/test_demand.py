"""Demand and latency of logged requests against plain Python over the answers of each request."""

import math
import os
from collections import defaultdict

import pytest

from klinekit.plans import catalog
from klinekit.sources.tables import read_range_requests, read_reply_log, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no tables in {path}")
    return path


def test_latency_profile(spark, folder):
    requests = {r.request_id: r for r in read_range_requests(spark, table_path(folder, "range_requests")).selectExpr(
        "request_id", "endpoint", "username", "to_date(requested_at) AS day").collect()}
    sizes, want = catalog.request_result_sizes(spark, folder).collect(), defaultdict(lambda: ([], []))
    group = lambda request_id: tuple(requests[request_id])[1:]
    for r in sizes:
        want[group(r.request_id)][0].append(r)
    for r in {r.log_id: r for r in read_reply_log(spark, table_path(folder, "reply_log")).collect()}.values():
        if r.request_id in requests:
            took = r.finished_at and (r.finished_at - r.started_at).total_seconds() * 1000
            want[group(r.request_id)][1].append(None if took is None or took < 0 else math.floor(round(took, 3)))
    rows = []
    for key, (asked, took) in want.items():
        done, counts = sorted(ms for ms in took if ms is not None), [r.result_rows or 0 for r in asked]
        at = lambda percent: done[-(-len(done) * percent // 100) - 1] if done else None
        rows.append((*key, len(asked), sum(r.error is not None for r in asked), sum(counts), max(counts), len(took), len(took) - len(done), at(50), at(95)))
    assert sorted(map(tuple, catalog.request_latency_profile(spark, folder).collect()), key=str) == sorted(rows, key=str)
