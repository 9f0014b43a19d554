"""Search with M-trees against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from klinekit.llm import nearest_vectors
from klinekit.llm.nearest_vectors import nearest, quantised


@pytest.mark.parametrize("block_rows", [16_384, 700])
def test_same_as_all_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 30)
    rng = np.random.default_rng(6)
    centers = rng.normal(0, 1, (12, 8))
    floats = np.vstack([centers[k % 12] + rng.normal(0, 0.2, 8) for k in range(2000)]).astype(np.float32)
    floats[100:400] = floats[100]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(floats)]
    rows += [(5000, None), (5050, [None, *[1.0] * 7]), (5100, [float("nan")] * 8), (5150, [float("-inf"), *[9.0] * 7])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(256 * floats.astype(np.float64)).astype(np.int64)
    assert set(found) == set(range(0, 2000, 50))
    for q, answer in found.items():
        scores = whole @ whole[q]
        order = [int(v) for v in np.lexsort((np.arange(2000), -scores)) if v != q][:5]
        assert sorted(answer) == [(k, v, int(scores[v])) for k, v in enumerate(order, 1)]


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "vec_id long, vector array<long>")
    rows = nearest(table, table.where("vec_id = 0"), 5).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1, 3), (2, 2, 0)]
    assert nearest(table.where("false"), table, 5).count() == nearest(table, table.where("false"), 5).count() == 0


def test_repeated_rows(spark):
    """Rows under the query's own id never crowd out other answers, and a repeated query is answered once."""
    rows = [(0, [9, 9])] * 8 + [(0, [9, 8])] + [(k, [k, 1]) for k in range(1, 7)] + [(6, [6, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(nearest(table, table.where("vec_id = 0"), 5).select("rank", "vec_id", "score").collect())
    assert found == [(rank, k, 9 * k + 8) for rank, k in enumerate((6, 6, 5, 4, 3), 1)]
