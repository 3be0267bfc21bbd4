"""From raw documents to training tokens, stage by stage.

``run`` applies the stages in order. What a stage returns is written to the shared folder
and read again by the next one, so a lost executor never repeats an earlier stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import bpe, linear, mixing, near_duplicates, secret_scan, toxicity
from fieldlens.llm.queries import rank_file
from fieldlens.llm.repeats import written
from fieldlens.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The texts beside their whole rows, so that new columns cannot clash with any of theirs."""
    return docs.select("text", F.struct(*docs.columns).alias("record"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic.

    It learns from the labelled texts of the whole table, less the held-out fifth.
    """
    usable = linear.fold(F.col("doc_id"), 5) != 0
    weights = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), usable)
    return toxicity.score_toxicity(_packed(docs), weights).where("score < 0.5").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and those without an id."""
    gone = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind."""
    masked = secret_scan.find_secrets(_packed(docs), output="found", masked="masked")
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[new.get(c, F.col("record")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the amounts that bring each source near its target; repeats are rows."""
    taken, _ = mixing.mix(docs, F.array("source"), mixing.word_count(F.col("text")))
    return mixing.mixed(docs, taken)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    tokenizer = bpe.Tokenizer(spark, rank_file())
    return tokenizer.with_tokens(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", "token_ids", F.col("decoded").cast("string").alias("text"), F.size("token_ids").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
