"""Plan checks: no Python evaluation in the physical plans, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from fieldlens.plans import forum, reviews, taxi

QUERIES = [
    forum.most_updated_posts, forum.top_commenters, forum.flagged_post_count, forum.yearly_activity,
    forum.tag_usage, reviews.review_sentiment, reviews.restaurant_review_profile,
    reviews.restaurant_sentiment_crosstab,
    taxi.tips_rd_collapse, taxi.tips_fare_density, taxi.tips_rd_estimate_fixed_bandwidth,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = forum.most_updated_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "IsNotNull(title)" in plan
    flagged = forum.flagged_post_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(vote_type_id" in flagged or "vote_type_id IN" in flagged
    assert "creation_date" not in flagged
