"""The corpus operators applied to whole tables.

Every function takes (spark, tables_dir) and returns a DataFrame. Long results such as
spans, token ids and kept texts are given as digests, which two runs can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import bpe, exact_search, jaccard_join, learned_partitions, linear, mixing, near_duplicates, quality, secret_scan, substring_dedup, suffix_dedup, toxicity
from fieldlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind, and where they are."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), output="found")
    base = F.filter("found", lambda s: s["kind"] != "token")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that stays."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a high share of common four-word runs."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words and more that the corpus repeats."""
    found = substring_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes and more that the corpus repeats."""
    found = suffix_dedup.without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic; a fifth of the ids is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = linear.fold(F.col("doc_id"), 5) == 0
    weights = toxicity.fit_toxicity(docs, labels, ~held_out)
    return _predictions(toxicity.score_toxicity(docs.select("doc_id", "text"), weights), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good text; a third of the ids is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = linear.fold(F.col("doc_id"), 3) == 1
    weights = quality.fit_quality(docs, labels, ~held_out)
    return _predictions(quality.score_quality(docs.select("doc_id", "text"), weights), held_out)


def _predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes of each document."""
    docs = read_table(spark, tables_dir, "documents")
    taken, plan = mixing.mix(docs, F.array("source"), mixing.word_count(F.col("text")))
    rows = taken.withColumn("source", F.col("sources")[0])
    return rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each document, decoded again."""
    tokenizer = bpe.Tokenizer(spark, rank_file())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenizer.with_tokens(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10 nearest neighbours of every vector whose id is divisible by 100."""
    rows = read_table(spark, tables_dir, "embeddings")
    return learned_partitions.nearest_neighbours(rows, F.col("vec_id") % 100 == 0)


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10 highest integer inner products of every vector whose id is divisible by 100."""
    rows = read_table(spark, tables_dir, "embeddings")
    return exact_search.top_by_product(rows, F.col("vec_id") % 100 == 0)
