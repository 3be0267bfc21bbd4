"""Forum KPIs against their SQL oracles, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from fieldlens.plans import forum
from tests.oracle import assert_same, duck

CASES = [
    (forum.post_date_range, forum.POST_DATE_RANGE_SQL, False),
    (forum.user_count, forum.USER_COUNT_SQL, False),
    (forum.top_reputation, forum.TOP_REPUTATION_SQL, False),
    (forum.users_per_year, forum.USERS_PER_YEAR_SQL, False),
    (forum.recent_access_pct, forum.RECENT_ACCESS_PCT_SQL, False),
    (forum.gold_badge_counts, forum.GOLD_BADGE_COUNTS_SQL, True),
    (forum.top_badge_earners, forum.TOP_BADGE_EARNERS_SQL, False),
    (forum.posts_per_year, forum.POSTS_PER_YEAR_SQL, False),
    (forum.accepted_answer_pct, forum.ACCEPTED_ANSWER_PCT_SQL, False),
    (forum.no_answer_pct, forum.NO_ANSWER_PCT_SQL, False),
    (forum.question_stats_by_year, forum.QUESTION_STATS_BY_YEAR_SQL, False),
    (forum.most_updated_posts, forum.MOST_UPDATED_POSTS_SQL, False),
    (forum.top_commenters, forum.TOP_COMMENTERS_SQL, False),
    (forum.flagged_post_count, forum.FLAGGED_POST_COUNT_SQL, False),
    (forum.yearly_activity, forum.YEARLY_ACTIVITY_SQL, False),
    (forum.table_shapes, forum.TABLE_SHAPES_SQL, False),
    (forum.comment_file_listing, forum.COMMENT_FILE_LISTING_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_oracle(spark, request, which, query, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = forum.flagged_post_count(spark, sf001).collect()[0][0]
    approx = forum.flagged_post_count_approx(spark, sf001).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
    from fieldlens.operators import forum as ops
    from fieldlens.sources.tables import read_table

    votes = read_table(spark, sf001, "forum_votes")
    for parts in (1, 3, 13):
        shuffled = votes.repartition(parts, "vote_id").sortWithinPartitions("creation_date")
        assert ops.flagged_post_count_approx(shuffled).collect()[0][0] == approx
