"""Interleaved sources must never stray a whole block from their weights."""

from itertools import islice

import pytest
from pyspark.errors import PySparkException

from klinekit.llm.mixing import in_mixed_order, mix, schedule, stretches, tempered_weights, whole_weights


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, None: 1, "c": 0.001}, {"large": 9.5} | {f"s{k}": 1 + k / 97 for k in range(19)}])
def test_schedule_stays_within_one_block_of_the_exact_weights(weights):
    whole = list(whole_weights(weights).values())
    total, seen = sum(whole), [0] * len(whole)
    for turn, (source, block, slot) in enumerate(islice(schedule(whole, [10**9] * len(whole)), 100_000)):
        assert block == seen[source] and slot == turn
        seen[source] += 1
        assert all(abs(n * total - (slot + 1) * w) < total for n, w in zip(seen, whole, strict=True))


def test_stretches_resume_the_schedule():
    weights, blocks = [7, 2, 5], [40, 90, 0]
    whole = list(schedule(weights, blocks))
    assert len(whole) == 130
    parts = [list(islice(schedule(weights, blocks, done, slot), 50)) for slot, done in stretches(weights, blocks, 50)]
    assert sum(parts, []) == whole


def test_many_sources(spark):
    documents = spark.range(10_000).selectExpr("id AS doc_id", "concat('s', id % 5000) AS source")
    placed = mix(documents, tempered_weights(documents))
    assert placed.select("doc_id").distinct().count() == placed.select("mix_position").distinct().count() == 10_000


def test_documents_follow_the_weights_and_none_is_lost(spark):
    rows = [(k, "big") for k in range(6000)] + [(10_000 + k, "small") for k in range(2000)] + [(20_000, None), (20_000, None), (None, "small")]
    documents = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, source string, mix_slot int")
    placed = mix(documents, {"big": 3, "small": 1, None: 0.01}, block_rows=4).orderBy("mix_position").collect()
    assert len(placed) == len(rows) == len({r["mix_position"] for r in placed})
    assert sorted(str(r["doc_id"]) for r in placed) == sorted(str(row[0]) for row in rows)
    taken = 0
    for k, r in enumerate(placed[:7000], 1):
        taken += r["source"] == "big"
        assert abs(taken - 0.75 * k) < 20


def test_order_weights_and_odd_tables(spark):
    documents = spark.createDataFrame([(k, "ab"[k % 4 == 0], "t") for k in range(400)], "doc_id long, source string, text string")
    weights = tempered_weights(documents)
    assert weights == {"a": 300**0.5, "b": 10.0}
    ordered = in_mixed_order(documents, weights)
    assert ordered.columns == documents.columns and ordered.count() == 400
    assert mix(documents.where("false"), tempered_weights(documents.where("false"))).count() == 0
    with pytest.raises(PySparkException, match="no weight for source b"):
        mix(documents, {"a": 1.0}).collect()


def test_columns_with_the_names_of_helpers_survive(spark):
    documents = spark.range(100).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "id * 2 AS _mix_source", "id * 3 AS _mix_turn", "id AS mix_slot")
    mixed = mix(documents, tempered_weights(documents))
    assert mixed.columns == ["doc_id", "source", "_mix_source", "_mix_turn", "mix_slot", "mix_position"]
    assert all(r["_mix_source"] == 2 * r["doc_id"] and r["_mix_turn"] == 3 * r["doc_id"] for r in mixed.collect())
    assert in_mixed_order(documents, tempered_weights(documents)).columns == documents.columns
