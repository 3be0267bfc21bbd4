"""Restaurant review queries and the whole text-mining job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import text as ops
from fieldlens.operators.relational import materialize
from fieldlens.session import new_run_dir
from fieldlens.sources.tables import read_table


def scored_reviews(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ops.WordLists]:
    """Every review scored, cleaned and aspect-counted, plus the word lists used."""
    reviews = read_table(spark, tables_dir, "restaurant_reviews")
    lists = ops.load_word_lists(read_table(spark, tables_dir, "word_lists"))
    return ops.score_reviews(reviews, lists), lists


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound sentiment score and category per review."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.review_sentiment(scored)


def review_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, lemmatized text per review."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.review_clean_text(scored)


def review_aspect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect keyword mentions per review."""
    scored, lists = scored_reviews(spark, tables_dir)
    return ops.review_aspect_counts(scored, lists)


def restaurant_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean compound score per restaurant, highest first."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.restaurant_mean_sentiment(scored)


def restaurant_sentiment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts per restaurant and sentiment category."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.restaurant_sentiment_crosstab(scored)


def restaurant_aspect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect mentions per restaurant, one column per aspect."""
    scored, lists = scored_reviews(spark, tables_dir)
    return ops.restaurant_aspect_summary(scored, lists)


def restaurant_aspect_mentions_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aspect mentions per restaurant, one row per aspect."""
    scored, lists = scored_reviews(spark, tables_dir)
    return ops.restaurant_aspect_mentions_long(ops.restaurant_aspect_summary(scored, lists), lists)


def restaurant_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, sentiment, category counts and aspect mentions per restaurant."""
    scored, lists = scored_reviews(spark, tables_dir)
    return ops.restaurant_review_profile(scored, lists)


def restaurant_negative_reviews(
    spark: SparkSession, tables_dir: str, restaurant: str = "Aloha Bowl"
) -> DataFrame:
    """Numbered Negative reviews of one restaurant."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.restaurant_negative_reviews(scored, restaurant)


def restaurant_sentiment_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant and aspect: mentioning reviews and their mean score."""
    scored, lists = scored_reviews(spark, tables_dir)
    return ops.sentiment_by_aspect(scored, lists)


def positive_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive reviews' clean tokens, materialised once (checkpoint) because the
    vocabulary, the term counts and the topic model each read them."""
    scored, _ = scored_reviews(spark, tables_dir)
    return materialize(ops.positive_documents(scored))


def positive_review_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of Positive reviews over the document-frequency vocabulary."""
    docs = positive_docs(spark, tables_dir)
    return ops.term_matrix(docs, ops.vocabulary(docs))


def positive_review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three LDA topics of Positive reviews with their eight strongest words."""
    docs = positive_docs(spark, tables_dir)
    return ops.topic_top_words(docs, ops.vocabulary(docs))


def review_text_mining(
    spark: SparkSession, tables_dir: str, restaurant: str = "Aloha Bowl", out_dir: str | None = None
) -> DataFrame:
    """Whole text job.

    Scores every review once and writes that table; every summary is then derived
    from the written table, so the text work is not repeated per output. Outputs
    (Parquet, under ``out_dir``): reviews, mean_sentiment, sentiment_counts,
    negative_reviews, topics (skipped when no review is Positive), aspect_summary,
    aspect_mentions_long and keywords_removed_as_stopwords (aspect keywords that
    cleaning drops, so they can never count). Returns the per-review table.
    """
    out = out_dir or new_run_dir(spark, "review_text_mining")
    scored, lists = scored_reviews(spark, tables_dir)
    scored.write.mode("overwrite").parquet(f"{out}/reviews")
    kept = spark.read.parquet(f"{out}/reviews")

    ops.restaurant_mean_sentiment(kept).write.mode("overwrite").parquet(f"{out}/mean_sentiment")
    ops.restaurant_sentiment_crosstab(kept).write.mode("overwrite").parquet(f"{out}/sentiment_counts")
    ops.restaurant_negative_reviews(kept, restaurant).write.mode("overwrite").parquet(
        f"{out}/negative_reviews"
    )
    docs = ops.positive_documents(kept)
    if docs.limit(1).count() > 0:
        ops.topic_top_words(docs, ops.vocabulary(docs)).write.mode("overwrite").parquet(f"{out}/topics")
    summary = ops.restaurant_aspect_summary(kept, lists)
    summary.write.mode("overwrite").parquet(f"{out}/aspect_summary")
    ops.restaurant_aspect_mentions_long(spark.read.parquet(f"{out}/aspect_summary"), lists).write.mode(
        "overwrite"
    ).parquet(f"{out}/aspect_mentions_long")

    overlap = sorted(lists.stopword_keyword_overlap())
    spark.createDataFrame([(k,) for k in overlap], "keyword STRING").write.mode("overwrite").parquet(
        f"{out}/keywords_removed_as_stopwords"
    )
    aspect_cols = [ops.aspect_column(a) for a in lists.aspect_labels]
    return kept.select(
        "review_id", "restaurant", "compound", "category", "clean_review",
        *[F.col(c) for c in aspect_cols],
    )


def review_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: reviews, distinct normalised texts and reposts."""
    return ops.reposted_reviews(read_table(spark, tables_dir, "restaurant_reviews"))


REVIEW_REPOSTS_SQL = r"""
SELECT restaurant, count(*)::BIGINT AS reviews,
       count(DISTINCT regexp_replace(lower(trim(review)), '\s+', ' ', 'g'))::BIGINT AS distinct_texts,
       (count(*) - count(DISTINCT regexp_replace(lower(trim(review)), '\s+', ' ', 'g')))::BIGINT AS reposts
FROM restaurant_reviews WHERE restaurant IS NOT NULL AND review IS NOT NULL
GROUP BY restaurant
"""


def review_collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Two-word phrases that reviews use more often than chance would explain."""
    scored, _ = scored_reviews(spark, tables_dir)
    return ops.collocations(scored, min_count)
