"""Turns a raw document table into tokenised training data.

Low-quality documents go first, then all but one document of each group of
near duplicates, then documents that hold benchmark items. Personal data is
replaced in the rest, which is finally encoded to token ids.

Every stage takes ``(spark, docs, data_dir)``. Stages are written as Parquet
and read again, so a lost executor repeats one stage at most. All but the last
return the columns of ``docs``, whatever further columns it has; the last one
replaces any ``token_ids``, ``n_tokens`` and ``round_trip``.

Defined results: texts that are null, empty or without words fail the fixed
limits of quality; rows without an id and repeated rows are treated by their
text; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from linkpulse.llm import bpe, decontamination, jaccard_join, pii, quality_rules
from linkpulse.session import new_run_dir


def packed(docs: DataFrame, *more: str) -> DataFrame:
    """``docs`` as one column ``doc`` beside its text, so that no column can clash with what a stage adds."""
    return docs.select(F.struct("*").alias("doc"), "text", *more)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents within the fixed limits that no learned rule rejects."""
    rules = quality_rules.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    stats = F.col("stats")
    good = ~quality_rules.base_failed(stats) & quality_rules.decision(rules, stats).isNull()
    return quality_rules.with_statistics(packed(docs)).where(good).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(packed(docs, "doc_id")).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; fewer also stand in texts that never saw it.

    Texts are told apart by a hash, so ids may be null or repeat.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hashed = packed(docs).withColumn("hash", F.xxhash64("text"))
    leaks = decontamination.contained_items(hashed, items, doc_id="hash", least_words=5).select(F.col("doc_id").alias("hash"))
    return hashed.join(leaks.distinct(), "hash", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and what gives it away replaced in their texts."""
    clean = pii.with_spans(packed(docs)).select("doc", pii.sanitised(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the same text."""
    encoded = packed(docs).select("doc", bpe.round_trip(spark)("text").alias("trip"))
    new = {"token_ids": F.col("trip.ids"), "n_tokens": bpe.token_count(F.col("trip.ids")), "round_trip": F.col("trip.same")}
    return encoded.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in new], *[v.alias(c) for c, v in new.items()])


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
