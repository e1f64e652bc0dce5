"""The corpus jobs as functions of (spark, folder), each over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolcast.llm import (attribution, bpe, centroids, decontam, langid, neardup, quality, ranked, simhash, surrogates,
                          toxicity)
from poolcast.llm.common import in_fold, read_table

SURROGATE_KEY_CONF = "poolcast.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on: the session setting, else a fixed key for trial runs."""
    return spark.conf.get(SURROGATE_KEY_CONF, None) or "trial"


def rank_file(name: str) -> str:
    """A tokenizer's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    docs = read_table(spark, folder, "documents")
    counts = attribution.section_tokens(spark, rank_file("byte_bpe_50k.tiktoken"), "text")
    return docs.select("doc_id", counts.alias("c")).select("doc_id", "c.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document, and which one of the group to keep."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def _decision(score: Column) -> Column:
    return (score >= 0.3).cast("int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labelled ones.

    `predicted` uses one cut for all; `flagged` uses the threshold calibrated for the document's language.
    """
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"),
                         toxicity.toxicity_score(spark, model, "text").alias("score"))
    return scored.select("doc_id", "held_out", "score", _decision(F.col("score")).alias("predicted"),
                         toxicity.flagged(model, "score", "lang").alias("flagged"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers or names."""
    return decontam.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(spark, model, "text").alias("score"))
    return scored.select("*", _decision(F.col("score")).alias("predicted"))


def token_digests(docs: DataFrame) -> DataFrame:
    """`docs` with its token `ids`, their count, and digests of them and of the text decoded from them."""
    codec = bpe.Codec.from_file(rank_file("byte_bpe_multi_50k.tiktoken"))
    coded = docs.withColumn("_t", bpe.encode_and_decode(docs.sparkSession, codec, "text"))
    return (coded.withColumn("ids", F.col("_t.ids")).withColumn("n_tokens", F.size("_t.ids").cast("long"))
            .withColumn("ids_sha256", F.sha2(F.array_join(F.col("_t.ids").cast("array<string>"), ","), 256))
            .withColumn("decoded_sha256", F.sha2(F.col("_t.decoded"), 256)).drop("_t"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs).drop("text", "ids")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data, and how many there were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds of those with a known one."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = langid.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.identify(spark, model, "text").alias("l"))
    return found.select("doc_id", "held_out", "l.*")


def near_duplicates_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the inertia."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
