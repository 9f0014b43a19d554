"""The whole pipeline, stage by stage, on the documents of a data folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_dir, tmp_folder):
    folder = os.path.join(data_dir, "sf0.001")
    docs = documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tmp_folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == documents.columns
            kept.append(docs.count())
        if name == "near copies":
            survivors = {r["doc_id"] for r in docs.collect()}
    assert kept[0] > kept[1] >= kept[2] == kept[3] == kept[4] > 0
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == survivors
    ends = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n != end OR n > 2048").count() == 0


def test_packing_follows_the_written_order(spark, tmp_folder):
    """The later a file, the larger it is, so a plain scan would begin with the last one."""
    path = os.path.join(tmp_folder, "ordered")
    rows = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id, ' '), 1 + int(id / 10))").alias("text"))
    rows.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), tmp_folder).orderBy("sequence_id", "offset")
    found = [r["doc_id"] for r in packed.where("start = 0").select("doc_id").collect()]
    assert found == list(range(1000))
