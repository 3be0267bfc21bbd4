"""Review sentiment, cleaning and aspect counts against a row-at-a-time Python oracle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import text as ops
from fieldlens.plans import reviews as plans
from fieldlens.sources.tables import read_table
from tests import text_oracle as ref

# Made-up reviews for the test, covering each scoring and cleaning rule.
EDGE_REVIEWS = [
    (1, "A", None),
    (2, "A", ""),
    (3, "A", "     "),
    (4, "A", "The food was GREAT but the service was slow!!!"),
    (5, "A", "not good"),
    (6, "A", "very good, extremely tasty"),
    (7, "A", "It was not very good at all"),
    (8, "A", "GREAT GREAT"),
    (9, "A", "Good?? Bad???? ok"),
    (10, "A", "café bowls don’t don't fresh rice rice price"),
    (11, "A", "The boxes, knives and leaves; the children and women!"),
    (12, "A", "hardly good"),
    (13, "A", "good but bad but good"),
    (14, "B", "Love it 😍 so much!!!!!!"),
    (15, "B", "a b c d"),
    (16, None, "terrible, awful, worst"),
]


@pytest.fixture(scope="module")
def lists(spark, sf001):
    return ops.load_word_lists(read_table(spark, sf001, "word_lists"))


def _check(scored, lists):
    for r in scored.collect():
        want = round(ref.compound(r["review"], lists.valence, lists.boosters, set(lists.negators)), 4)
        assert abs(r["compound"] - want) < 1e-9, (r["review_id"], r["review"], r["compound"], want)
        assert r["category"] == ref.category(r["compound"])
        toks = ref.clean_tokens(r["review"], set(lists.stopwords), set(lists.nouns), lists.lemma_exceptions)
        assert r["clean_review"] == " ".join(toks), (r["review"], r["clean_review"], toks)
        for label in lists.aspect_labels:
            kws = set(lists.aspects[label])
            assert r[ops.aspect_column(label)] == sum(1 for t in toks if t in kws)


def test_edge_reviews(spark, lists):
    df = spark.createDataFrame(EDGE_REVIEWS, "review_id BIGINT, restaurant STRING, review STRING")
    scored = ops.score_reviews(df, lists)
    _check(scored, lists)
    rows = {r["review_id"]: r for r in scored.collect()}
    assert rows[1]["compound"] == 0.0 and rows[1]["clean_review"] == ""
    assert rows[3]["category"] == "Neutral"
    assert "café" in rows[10]["clean_review"] and "bowl" in rows[10]["clean_review"].split()
    assert "dont" in rows[10]["clean_review"]
    assert rows[10]["food_quality_menu"] == 2  # rice twice; fresh is a stop word


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_tables_match_python_rules(spark, request, which, lists):
    tables_dir = request.getfixturevalue(which)
    scored, used = plans.scored_reviews(spark, tables_dir)
    _check(scored, used)


def test_summaries_agree_with_per_review_rows(spark, sf001):
    scored, lists = plans.scored_reviews(spark, sf001)
    pdf = scored.select("restaurant", "compound", "category", "service_logistics").toPandas()
    pdf = pdf[pdf.restaurant.notna()]
    means = pdf.groupby("restaurant").compound.mean()
    got = {r.restaurant: r.mean_compound for r in plans.restaurant_mean_sentiment(spark, sf001).collect()}
    assert set(got) == set(means.index)
    for k, v in means.items():
        assert abs(got[k] - v) < 1e-9
    ct = {r.restaurant: r for r in plans.restaurant_sentiment_crosstab(spark, sf001).collect()}
    for k, g in pdf.groupby("restaurant"):
        assert ct[k].negative == (g.category == "Negative").sum()
        assert ct[k].positive == (g.category == "Positive").sum()
    long = plans.restaurant_aspect_mentions_long(spark, sf001)
    assert long.count() == 3 * len(means)


def test_negative_reviews_numbered_in_id_order(spark, sf001):
    got = plans.restaurant_negative_reviews(spark, sf001).orderBy("complaint_number").collect()
    ids = [r.review_id for r in got]
    assert ids == sorted(ids) and [r.complaint_number for r in got] == list(range(1, len(ids) + 1))
    scored, _ = plans.scored_reviews(spark, sf001)
    want = scored.where((F.col("restaurant") == "Aloha Bowl") & (F.col("category") == "Negative")).count()
    assert len(ids) == want
    none = plans.restaurant_negative_reviews(spark, sf001, restaurant="No Such Place")
    assert none.count() == 0


def test_term_matrix_document_frequency_bounds(spark, sf001):
    tm = plans.positive_review_term_matrix(spark, sf001).toPandas()
    scored, _ = plans.scored_reviews(spark, sf001)
    docs = scored.where("category = 'Positive'").select("review_id", "tokens").toPandas()
    n = len(docs)
    dfreq = {}
    for toks in docs.tokens:
        for t in set(x for x in toks if len(x) >= 2):
            dfreq[t] = dfreq.get(t, 0) + 1
    vocab = sorted(t for t, c in dfreq.items() if 2 <= c <= 0.95 * n)
    assert sorted(tm.term.unique()) == vocab
    assert all(tm.term_index == tm.term.map({t: i for i, t in enumerate(vocab)}))
    counts = {}
    for rid, toks in zip(docs.review_id, docs.tokens):
        for t in toks:
            if t in set(vocab):
                counts[(rid, t)] = counts.get((rid, t), 0) + 1
    assert {(r, t): c for r, t, c in zip(tm.review_id, tm.term, tm["count"])} == counts


def test_topics_shape(spark, sf001):
    topics = plans.positive_review_topics(spark, sf001).collect()
    assert sorted({r.topic for r in topics}) == [1, 2, 3]
    for t in (1, 2, 3):
        ranks = sorted((r.rank, r.weight) for r in topics if r.topic == t)
        assert [r for r, _ in ranks] == list(range(1, 9))
        weights = [w for _, w in ranks]
        assert weights == sorted(weights, reverse=True)


def test_topics_separate_planted_vocabularies(spark):
    # Made-up documents over three disjoint vocabularies; each topic should be one of them.
    vocab = [["tuna", "rice", "sauce", "poke", "salmon"], ["staff", "line", "wait", "counter", "cashier"],
             ["price", "money", "deal", "cost", "budget"]]
    docs = []
    for i in range(90):
        words = vocab[i % 3]
        docs.append((i, [words[(i + j) % 5] for j in range(12)]))
    df = spark.createDataFrame(docs, "review_id BIGINT, tokens ARRAY<STRING>")
    topics = ops.topic_top_words(df, ops.vocabulary(df, min_df=2, max_df=0.95), top_n=5).collect()
    groups = {}
    for r in topics:
        groups.setdefault(r.topic, set()).add(r.term)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, vocab))


def test_whole_text_job(spark, sf001):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="fieldlens-text-job-")
    rows = plans.review_text_mining(spark, sf001, out_dir=out)
    scored, _ = plans.scored_reviews(spark, sf001)
    assert rows.count() == scored.count()
    for name in ("mean_sentiment", "sentiment_counts", "negative_reviews", "topics", "aspect_summary",
                 "aspect_mentions_long"):
        assert os.path.isdir(os.path.join(out, name)), name
    got = {r.review_id: r for r in rows.collect()}
    for r in scored.limit(50).collect():
        assert got[r.review_id].compound == r.compound and got[r.review_id].clean_review == r.clean_review


def test_bucketed_lookup_matches_plain_map(spark):
    from fieldlens.functions.text import literal_lookup

    big = {f"w{i}": float(i) for i in range(500)}
    look = literal_lookup(big)
    df = spark.createDataFrame([("w0",), ("w499",), ("w250",), ("nope",), (None,)], "k STRING")
    got = {r.k: r.v for r in df.select("k", look(F.col("k")).alias("v")).collect()}
    assert got == {"w0": 0.0, "w499": 499.0, "w250": 250.0, "nope": None, None: None}
    names = literal_lookup({f"x{i}": f"y{i}" for i in range(100)})
    assert spark.createDataFrame([("x7",)], "k STRING").select(names(F.col("k"))).first()[0] == "y7"


def test_random_reviews_match_python_rules(spark, lists):
    import random

    # Made-up reviews stitched from list words, emphasis and junk, for the test.
    rng = random.Random(11)
    words = (list(lists.valence)[:30] + list(lists.boosters) + list(lists.negators)[:10]
             + ["but", "BUT", "the", "bowls", "café", "don't", "x", "!!", "...", "?"])
    pieces = []
    for i in range(300):
        toks = []
        for _ in range(rng.randint(0, 25)):
            w = rng.choice(words)
            r = rng.random()
            w = w.upper() if r < 0.15 else (w + rng.choice(["!", "?", ",", "!!!", "??"]) if r < 0.3 else w)
            toks.append(w)
        sep = rng.choice([" ", "  ", " ", "\t", "\n"])
        pieces.append((i, "R", sep.join(toks)))
    df = spark.createDataFrame(pieces, "review_id BIGINT, restaurant STRING, review STRING")
    _check(ops.score_reviews(df, lists), lists)


def test_no_positive_reviews_gives_no_topics(spark, lists):
    # Made-up reviews that are all negative or neutral.
    df = spark.createDataFrame([(1, "A", "awful awful food"), (2, "A", "terrible"), (3, "A", "")],
                               "review_id BIGINT, restaurant STRING, review STRING")
    docs = ops.positive_documents(ops.score_reviews(df, lists))
    topics = ops.topic_top_words(docs, ops.vocabulary(docs))
    assert topics.count() == 0 and topics.columns == ["topic", "rank", "term", "weight"]
