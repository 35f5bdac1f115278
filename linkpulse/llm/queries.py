"""Jobs that apply this package's operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame over all rows and
whole texts of its tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import materialize
from . import (bpe, decontamination, jaccard_join, language_id, license_scan, pii, quality_rules, sharding, simhash,
               token_counts, vector_codes, whitening)
from .jaccard_join import BROADCAST_ROWS


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out from training.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.train(docs.where(fold != 1))
    found = docs.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                        language_id.predict(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it they hold."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's token ids and decoded text."""
    docs = _table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encoder(spark)("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decoder(spark)("ids").alias("decoded"))
    return decoded.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixture_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it; each shard has the corpus mixture of sources."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(rows, shards, F.col("source")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def context_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps, over all documents."""
    lengths = _table(spark, data_dir, "documents").select(bpe.counter(spark)("text").alias("n_tokens"))
    # Written down, as its sums read it several times and would encode all texts again.
    histogram = materialize(spark, token_counts.length_histogram(lengths, F.col("n_tokens")), "token-lengths")
    return token_counts.context_limits(histogram)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.train(docs, _table(spark, data_dir, "labels"))
    stats = F.col("stats")
    failed = quality_rules.base_failed(stats)
    rule = quality_rules.decision(rules, stats)
    return quality_rules.with_statistics(docs).select(
        "doc_id", *[stats[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = license_scan.with_licences(docs, *license_scan.document_frequencies(docs))
    phrases, starts = F.col("licences.phrases"), F.col("licences.phrases.start")
    return found.select(
        "doc_id", "licences.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.col("licences.phrases.label"))), ",").alias("base_labels"),
        F.array_join("licences.labels", ",").alias("labels"), "licences.score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    found = jaccard_join.similar_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = pii.with_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(number: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)],
        F.sha2(pii.listed(F.col("spans"), len(pii.KINDS)), 256).alias("base_sha256"),
        pii.listed(F.col("spans")).alias("spans"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's four one-byte codes and what they lose, also summed per label."""
    coded, codebooks = vector_codes.compressed(_table(spark, data_dir, "embeddings"))
    rows = coded.select("row.vec_id", "row.label", F.array_join(F.transform(
        "codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error")
    labels = materialize(spark, rows.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if labels.count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    found = simhash.near_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four strongest components, one row each.

    ``deviation`` is null where it exceeds a long.
    """
    found, model, error = whitening.whitened(_table(spark, data_dir, "embeddings"))
    shares = [] if model is None else (model.eigenvalues / model.trace).tolist()
    rows = found.select("row.vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"), "at").alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))
