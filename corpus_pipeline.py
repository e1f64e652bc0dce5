"""Turn raw documents into deduplicated, decontaminated, anonymous and tokenized training text.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns
of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolcast.llm import decontam, langid, neardup, queries, surrogates
from poolcast.llm.common import materialize, read_table, unused


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous.

    The classifier learns from the documents themselves; if none names a language, only texts without a letter go.
    """
    if docs.where("lang is not null and text rlike '\\\\p{L}'").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused(docs, "_language")
    named = docs.withColumn(found, langid.identify(spark, langid.train(docs), "text"))
    return named.where((F.col(found)["lang_pred"] != langid.UNKNOWN) & ~F.col(found)["ambiguous"]).drop(found)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for every row, and the name of its column: the id, or a high number made from the text."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    key = unused(docs, "_key")
    return docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), made)), key


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of all rows with the same id and text.

    Rows that share an id but not the text stay or go together. A row without an id takes part under a number made
    from its text; those numbers are high, so that of a group rather a row with an id is kept.
    """
    keyed, key = _keyed(docs)
    dropped = neardup.near_duplicates(keyed, key).where("not kept").select(key).distinct()
    left = keyed.join(materialize(dropped, "near-duplicates"), key, "left_anti")
    repeated = materialize(left.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), "repeated-ids")
    if not repeated.isEmpty():
        once = left.join(repeated, key, "left_semi").dropDuplicates([key, "text"])
        left = left.join(repeated, key, "left_anti").unionByName(once)
    return left.select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, with or without an id."""
    keyed, key = _keyed(docs)
    leaks = decontam.find_leaks(keyed, read_table(spark, folder, "benchmark"), key).select(key).distinct()
    return keyed.join(materialize(leaks, "leaks"), key, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by surrogates; `n_chars` follows the new text."""
    replaced = surrogates.replace_personal_data(docs, queries.surrogate_key(spark), count_col="_replaced")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text that is left, with their count and digests."""
    return queries.token_digests(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`, writing each result before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
