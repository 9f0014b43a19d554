"""Turns a crawled corpus into packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage
before kept, and the folder with the other tables. All but the last return
documents with the same columns. :func:`run` writes each result as Parquet in
the shared work folder and reads it back, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinekit.checkpoints import new_folder
from klinekit.llm.mixing import in_mixed_order, tempered_weights
from klinekit.llm.near_copies import drop_near_copies
from klinekit.llm.packing import pack
from klinekit.llm.personal_data import fit_spans, redact
from klinekit.llm.quality import fit_quality, quality
from klinekit.llm.queries import GOOD, length_class


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")), metadata=length_class())
    return docs.where(quality("text", model, length_class()) >= GOOD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs, fit_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that sources interleave by the square root of their size."""
    return in_mixed_order(docs, tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences, in the order in which they were written.

    Spark reads large files first, so the rows are sorted by their place in
    the files; ``docs`` must therefore come straight from written files. Part
    numbers may outgrow their leading zeros and are compared as numbers.
    """
    file = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(file, pattern, 1).try_cast("long")
    return pack(docs.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."), file, F.col("_metadata.row_index")))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
