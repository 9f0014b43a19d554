"""The corpus operators applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from klinekit.checkpoints import new_folder
from klinekit.llm.alignment import align_tokens, with_pair_counts
from klinekit.llm.language import fit_languages, language
from klinekit.llm.line_rules import LineRules, fails_base, keeps, line_report
from klinekit.llm.mixing import mix, tempered_weights
from klinekit.llm.near_copies import near_copies
from klinekit.llm.nearest_vectors import nearest, quantised
from klinekit.llm.packing import pack
from klinekit.llm.personal_data import KINDS, find_personal_data, fit_spans, span_list
from klinekit.llm.quality import fit_quality, quality
from klinekit.llm.toxicity import fit_toxicity, toxicity
from klinekit.llm.training import fold
from klinekit.llm.url_rules import ALLOW, BLOCK, SPAM_SITES, UrlRule, judge_urls

#: Site rules that outrank the spam list.
SITE_RULES = (UrlRule("net/", BLOCK, 1), UrlRule("example.net/en/", ALLOW, 1), UrlRule("example.com/de/", BLOCK, 1), UrlRule("org/fr/", ALLOW, 1))
#: A document passes as good from this score on.
GOOD = 0.7


def length_class() -> Column:
    """What the tables tell of a document besides its text: its number of characters, in half powers of two."""
    return F.coalesce(F.concat(F.lit("chars="), F.floor(2 * F.log2(1 + F.col("n_chars"))).cast("string")), F.lit(""))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, with the site rule or spam pattern that decided it."""
    judged = judge_urls(_table(spark, folder, "pages"), [*SITE_RULES, *map(UrlRule, SPAM_SITES)])
    v = F.col("url_verdict")
    return judged.select("page_id", v["host"].alias("host"), v["path"].alias("path"), F.when(v["rank"] == 1, v["rule"]).alias("rule"),
                         v["verdict"].alias("verdict"), F.when(v["rank"] == 0, v["rule"]).alias("pattern"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, all spans, and how many of them are secrets."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_spans(documents), "found").select("doc_id", "found").withColumn("strict", F.filter("found", lambda s: s["strict"]))
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count("strict", kind) for kind in KINDS if kind != "secret"), F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"), count("found", "secret"), F.size("found").cast("long").alias("n_spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    packed = pack(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the line rules for every document, and whether it is kept."""
    rules, report = LineRules(), F.col("report")
    judged = _table(spark, folder, "documents").select("doc_id", line_report("text", rules).alias("report"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")
    return judged.select("doc_id", *(report[c].alias(c) for c in counts), fails_base(report, rules).alias("base_failed"), keeps(report, rules).alias("kept"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that weighs sources by the square root of their size."""
    documents = _table(spark, folder, "documents").select("doc_id", "source")
    return mix(documents, tempered_weights(documents))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those with a known one."""
    documents = _table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    found = documents.select("doc_id", held_out.alias("held_out"), language("text", fit_languages(documents.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document, by shingles of four words."""
    return near_copies(_table(spark, folder, "documents"), words=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents, held_out = _table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored vectors with the greatest inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    documents, held_out = _table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = fit_quality(documents, _table(spark, folder, "labels").where(~held_out), metadata=length_class())
    scored = documents.select("doc_id", held_out.alias("held_out"), quality("text", model, length_class()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common its linked pairs of ids are."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(_table(spark, folder, "documents")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", groups, "pairs", "times")
    path = new_folder(spark, "aligned")
    aligned.write.parquet(path)
    return with_pair_counts(spark.read.parquet(path)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
