"""Added domain queries against their SQL oracles, on the regular and odd tables."""

from __future__ import annotations

import pytest

from fieldlens.plans import reviews, taxi


def test_placebo_real_cutoff_equals_fixed_fit(spark, sf001):
    real = [r for r in taxi.tips_rd_placebo_cutoffs(spark, sf001).collect() if r.cutoff == 15.0][0]
    fixed = taxi.tips_rd_estimate_fixed_bandwidth(spark, sf001).collect()[0]
    assert abs(real.estimate - fixed.estimate) < 1e-12 and real.n_left == fixed.n_left


def test_sentiment_by_aspect_matches_pandas(spark, sf001):
    from fieldlens.plans import reviews

    scored, lists = reviews.scored_reviews(spark, sf001)
    pdf = scored.select("restaurant", "compound", "service_logistics", "food_quality_menu", "value_price").toPandas()
    pdf = pdf[pdf.restaurant.notna()]
    got = {(r.restaurant, r.aspect): r for r in reviews.restaurant_sentiment_by_aspect(spark, sf001).collect()}
    want = {}
    for label, col in zip(lists.aspect_labels, ["service_logistics", "food_quality_menu", "value_price"]):
        for rest, g in pdf[pdf[col] > 0].groupby("restaurant"):
            want[(rest, label)] = (len(g), g.compound.mean())
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k].mentioning_reviews == n and abs(got[k].mean_compound - m) < 1e-9


def test_comment_activity_matches_python_json(spark, sf001):
    from fieldlens.plans import warehouse
    from fieldlens.sources.tables import read_table
    from tests.test_warehouse import expected_comments

    rows = expected_comments(read_table(spark, sf001, "forum_comment_batches").toPandas())
    by_year = {}
    for cid, created, post, score, text, user in rows:
        if created is None:
            continue
        by_year.setdefault(created.year, []).append((post, score))
    got = {r.year: r for r in warehouse.forum_comment_activity_by_year(spark, sf001).collect()}
    assert set(got) == set(by_year)
    for y, items in by_year.items():
        assert got[y].comments == len(items)
        assert got[y].commented_posts == len({p for p, _ in items if p is not None})
        scores = [s for _, s in items if s is not None]
        assert abs(got[y].mean_score - sum(scores) / len(scores)) < 1e-9
