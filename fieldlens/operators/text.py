"""Review text mining: sentiment, cleaning, aspect counts, summaries, term matrix, topics.

``score_reviews`` computes every per-review column in one projection (no shuffle);
the restaurant summaries are single grouped aggregations on top of it, and the
term matrix and topic model work on the Positive reviews only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlens.functions import text as tx
from fieldlens.operators.relational import crosstab, global_row_number, materialize, melt, spread_over_cores

# The three business aspects, in report order.
ASPECT_LABELS = ("Service / Logistics", "Food Quality / Menu", "Value / Price")
CATEGORIES = ("Negative", "Neutral", "Positive")

# Word lists are a fixed-size dimension table that travels inside the plan as literal
# sets and hash-bucketed maps. Anything larger than this is refused rather than
# shipped to every task.
MAX_WORD_LIST_ROWS = 50_000
# Largest vocabulary broadcast to every task when attaching term indexes.
MAX_BROADCAST_VOCABULARY = 500_000


def aspect_column(label: str) -> str:
    """Column name for an aspect label: 'Food Quality / Menu' -> 'food_quality_menu'."""
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


@dataclass(frozen=True)
class WordLists:
    """Lookup structures built from the word_lists table."""

    valence: dict[str, float] = field(default_factory=dict)
    boosters: dict[str, float] = field(default_factory=dict)
    negators: tuple[str, ...] = ()
    stopwords: tuple[str, ...] = ()
    nouns: tuple[str, ...] = ()
    lemma_exceptions: dict[str, str] = field(default_factory=dict)
    aspects: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def aspect_labels(self) -> list[str]:
        known = [a for a in ASPECT_LABELS if a in self.aspects]
        return known + sorted(a for a in self.aspects if a not in ASPECT_LABELS)

    def stopword_keyword_overlap(self) -> set[str]:
        """Aspect keywords that cleaning removes as stop words (they can never count)."""
        kws = {k for ks in self.aspects.values() for k in ks}
        return kws & set(self.stopwords)


def load_word_lists(word_lists: DataFrame) -> WordLists:
    """Collect the word_lists table (kind, term, weight, label) into lookup structures."""
    n = word_lists.count()
    if n > MAX_WORD_LIST_ROWS:
        raise ValueError(
            f"word_lists has {n} rows; more than {MAX_WORD_LIST_ROWS} would not fit in a task plan"
        )
    rows = word_lists.select("kind", "term", "weight", "label").where(F.col("term").isNotNull()).collect()
    valence, boosters, exceptions = {}, {}, {}
    negators, stops, nouns = set(), set(), set()
    aspects: dict[str, set[str]] = {}
    for kind, term, weight, label in rows:
        if kind == "valence" and weight is not None:
            valence[term] = float(weight)
        elif kind == "booster" and weight is not None:
            boosters[term] = float(weight)
        elif kind == "negator":
            negators.add(term)
        elif kind in ("stopword", "domain_stopword"):
            stops.add(term)
        elif kind == "noun":
            nouns.add(term)
        elif kind == "lemma_exception" and label is not None:
            exceptions[term] = label
        elif kind == "aspect" and label is not None:
            aspects.setdefault(label, set()).add(term)
    return WordLists(
        valence=valence,
        boosters=boosters,
        negators=tuple(sorted(negators)),
        stopwords=tuple(sorted(stops)),
        nouns=tuple(sorted(nouns)),
        lemma_exceptions=exceptions,
        aspects={k: tuple(sorted(v)) for k, v in aspects.items()},
    )


def score_reviews(reviews: DataFrame, lists: WordLists) -> DataFrame:
    """Per review: compound, category, clean tokens, clean_review and aspect counts."""
    base = spread_over_cores(reviews.select("review_id", "restaurant", "review"))
    base = tx.with_compound_score(base, "review", lists.valence, lists.boosters, lists.negators)
    base = tx.with_clean_tokens(base, "review", lists.stopwords, lists.nouns, lists.lemma_exceptions)
    return base.select(
        "review_id",
        "restaurant",
        "review",
        "compound",
        tx.sentiment_category(F.col("compound")).alias("category"),
        "tokens",
        F.array_join("tokens", " ").alias("clean_review"),
        *[
            tx.keyword_count(F.col("tokens"), lists.aspects[a]).alias(aspect_column(a))
            for a in lists.aspect_labels
        ],
    )


def review_sentiment(scored: DataFrame) -> DataFrame:
    """review_id, compound and category."""
    return scored.select("review_id", "compound", "category")


def review_clean_text(scored: DataFrame) -> DataFrame:
    """review_id and the cleaned text."""
    return scored.select("review_id", "clean_review")


def review_aspect_counts(scored: DataFrame, lists: WordLists) -> DataFrame:
    """review_id and one mention count per aspect."""
    return scored.select("review_id", *[aspect_column(a) for a in lists.aspect_labels])


def _named(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("restaurant").isNotNull())


def restaurant_mean_sentiment(scored: DataFrame) -> DataFrame:
    """Mean compound per exact restaurant name, highest first."""
    return (
        _named(scored)
        .groupBy("restaurant")
        .agg(F.avg("compound").alias("mean_compound"))
        .orderBy(F.col("mean_compound").desc(), F.col("restaurant").asc())
    )


def restaurant_sentiment_crosstab(scored: DataFrame) -> DataFrame:
    """Review counts per restaurant and category, all three columns always present."""
    return crosstab(_named(scored), "restaurant", "category", CATEGORIES,
                    [c.lower() for c in CATEGORIES])


def restaurant_aspect_summary(scored: DataFrame, lists: WordLists) -> DataFrame:
    """Aspect mentions summed per restaurant (NULL restaurants left out)."""
    cols = [aspect_column(a) for a in lists.aspect_labels]
    return _named(scored).groupBy("restaurant").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def restaurant_aspect_mentions_long(summary: DataFrame, lists: WordLists) -> DataFrame:
    """The aspect summary unpivoted: one row per restaurant and aspect label."""
    labelled = summary.select(
        "restaurant", *[F.col(aspect_column(a)).alias(a) for a in lists.aspect_labels]
    )
    return melt(labelled, ["restaurant"], lists.aspect_labels, "aspect", "total_mentions").select(
        "restaurant", "aspect", F.col("total_mentions").cast("bigint").alias("total_mentions")
    )


def restaurant_review_profile(scored: DataFrame, lists: WordLists) -> DataFrame:
    """Volume, mean sentiment, category counts and aspect mentions in one aggregation."""
    cols = [aspect_column(a) for a in lists.aspect_labels]
    return _named(scored).groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("compound").alias("mean_compound"),
        *[F.count_if(F.col("category") == c).alias(c.lower()) for c in CATEGORIES],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


def restaurant_negative_reviews(scored: DataFrame, restaurant: str = "Aloha Bowl") -> DataFrame:
    """Numbered raw text of one restaurant's Negative reviews, in review_id order."""
    neg = scored.where(
        (F.col("restaurant") == F.lit(restaurant)) & (F.col("category") == "Negative")
    ).select("review_id", "review")
    neg = materialize(neg)
    numbered = global_row_number(neg, [F.col("review_id")], name="complaint_number")
    return numbered.select(F.col("complaint_number").cast("int").alias("complaint_number"), "review_id", "review")


def positive_documents(scored: DataFrame, min_token_len: int = 2) -> DataFrame:
    """Positive reviews with their clean tokens of at least ``min_token_len`` characters."""
    return scored.where(F.col("category") == "Positive").select(
        "review_id", F.filter("tokens", lambda t: F.length(t) >= min_token_len).alias("tokens")
    )


def vocabulary(docs: DataFrame, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """Terms in at least ``min_df`` documents and at most ``max_df`` of them (both
    inclusive), with their 0-based index in code-point order."""
    n_docs = docs.count()
    doc_terms = docs.select("review_id", F.explode(F.array_distinct("tokens")).alias("term"))
    dfreq = doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = dfreq.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    indexed = global_row_number(kept.select("term"), [F.col("term")], name="_pos")
    return indexed.select("term", (F.col("_pos") - 1).cast("int").alias("term_index"))


def term_matrix(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Long document-term counts (review_id, term, term_index, count) for vocabulary terms."""
    counts = (
        docs.select("review_id", F.explode("tokens").alias("term"))
        .groupBy("review_id", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    size = vocab.count()
    side = F.broadcast(vocab) if size <= MAX_BROADCAST_VOCABULARY else vocab
    return counts.join(side, "term", "inner").select("review_id", "term", "term_index", "count")


def term_vectors(matrix: DataFrame, size: int) -> DataFrame:
    """One sparse vector of ``size`` term counts per document of a term matrix."""
    entries = F.array_sort(F.collect_list(F.struct("term_index", F.col("count").cast("double").alias("count"))))
    rows = matrix.groupBy("review_id").agg(entries.alias("e")).sortWithinPartitions("review_id")
    vector = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), F.col("e.term_index").alias("indices"), F.col("e.count").alias("values"))
    # SQL has no function that makes a sparse vector, but reading JSON can.
    made = F.from_json(F.to_json(F.struct(vector.alias("features"))), StructType().add("features", VectorUDT()))
    return rows.select("review_id", made["features"].alias("features"))


def topic_top_words(
    docs: DataFrame, vocab: DataFrame, k: int = 3, top_n: int = 8, seed: int = 42, max_iter: int = 10
) -> DataFrame:
    """Fit k LDA topics on the documents and list each topic's strongest words.

    Variational updates with a fixed symmetric prior 1/k. Each of the ``max_iter`` passes
    draws as many documents as there are, with replacement: a single pass misses about a
    third of them, ten passes together almost none. Output: topic (1-based), rank
    (1 = strongest), term, weight. Empty when there are no documents or no vocabulary.
    """
    vocab = materialize(vocab)
    size = vocab.count()
    features = term_vectors(term_matrix(docs, vocab), size).select("features").cache()
    if features.isEmpty():
        features.unpersist()
        return docs.sparkSession.createDataFrame([], "topic INT, rank INT, term STRING, weight DOUBLE")
    lda = LDA(
        k=k,
        seed=seed,
        maxIter=max_iter,
        optimizer="online",
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        docConcentration=[1.0 / k],
        topicConcentration=1.0 / k,
    )
    topics = lda.fit(features).describeTopics(top_n)
    features.unpersist()
    strongest = topics.select(
        (F.col("topic") + 1).cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_index"),
        F.col("tw.termWeights").alias("weight"),
    )
    return vocab.join(F.broadcast(strongest), "term_index").select("topic", "rank", "term", "weight")


def sentiment_by_aspect(scored: DataFrame, lists: WordLists) -> DataFrame:
    """Per restaurant and aspect: reviews mentioning the aspect at least once and their
    mean compound sentiment (long form; aspects never mentioned are absent)."""
    cols = [aspect_column(a) for a in lists.aspect_labels]
    long = _named(scored).select(
        "restaurant", "compound",
        F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), F.col(c).alias("mentions"))
                            for a, c in zip(lists.aspect_labels, cols)])).alias("m"),
    ).where(F.col("m.mentions") > 0)
    return long.groupBy("restaurant", F.col("m.aspect").alias("aspect")).agg(
        F.count(F.lit(1)).alias("mentioning_reviews"),
        F.avg("compound").alias("mean_compound"),
    )


def reposted_reviews(reviews: DataFrame) -> DataFrame:
    """Per restaurant: reviews, distinct normalised texts (lower-cased, trimmed, runs of
    white space collapsed) and reposts, the reviews repeating an earlier text."""
    norm = F.regexp_replace(F.lower(F.trim(F.col("review"))), r"\s+", " ")
    named = reviews.where(F.col("restaurant").isNotNull() & F.col("review").isNotNull())
    counts = named.groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct(norm).alias("distinct_texts")
    )
    return counts.select(
        "restaurant", "reviews", "distinct_texts",
        (F.col("reviews") - F.col("distinct_texts")).alias("reposts"),
    )


def collocations(scored: DataFrame, min_count: int = 5) -> DataFrame:
    """Neighbouring words, and how much more often they meet than chance would have it (pmi).

    Each token is counted once with the token after it, or with none at a review's end. All
    other figures are sums of these counts, so reviews are read once.
    """
    following = F.arrays_zip(F.col("tokens").alias("first_word"), F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1))).alias("second_word"))
    pairs = materialize(scored.select(F.inline(following)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))
    words = pairs.groupBy("first_word").agg(F.sum("count").alias("n"))
    total = words.agg(F.sum("n")).first()[0]
    often = pairs.where(F.col("second_word").isNotNull() & (F.col("count") >= min_count))
    found = often.join(words.withColumnRenamed("n", "first_count"), "first_word").join(
        words.select(F.col("first_word").alias("second_word"), F.col("n").alias("second_count")), "second_word"
    )
    # Logarithms are added up, since the products can pass 64 bits.
    pmi = F.log2("count") + F.log2(F.lit(total)) - F.log2("first_count") - F.log2("second_count")
    return found.select("first_word", "second_word", "count", "first_count", "second_count", pmi.alias("pmi"))
