"""Forum KPI queries over the input tables.

Each query has an SQL oracle text (DuckDB dialect, input tables registered as views
under their own names) stating the same result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import forum as ops
from fieldlens.sources.tables import read_table, table_shapes as _table_shapes


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def post_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest post creation time."""
    return ops.post_date_range(_t(spark, tables_dir, "forum_posts"))


POST_DATE_RANGE_SQL = """
SELECT min(creation_date) AS first_post_date, max(creation_date) AS recent_post_date
FROM forum_posts
"""


def user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of account rows."""
    return ops.user_count(_t(spark, tables_dir, "forum_users"))


USER_COUNT_SQL = "SELECT count(*)::BIGINT AS num_users FROM forum_users"


def top_reputation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k highest-reputation distinct (display name, reputation) pairs, ranked."""
    return ops.top_reputation(_t(spark, tables_dir, "forum_users"), k)


TOP_REPUTATION_SQL = """
SELECT (row_number() OVER (ORDER BY reputation DESC NULLS FIRST, display_name ASC))::INTEGER AS rank,
       display_name, reputation
FROM (SELECT DISTINCT display_name, reputation FROM forum_users)
QUALIFY rank <= 5
"""


def users_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts created per calendar year."""
    return ops.users_per_year(_t(spark, tables_dir, "forum_users"))


USERS_PER_YEAR_SQL = """
SELECT year(creation_date)::BIGINT AS year, count(*)::BIGINT AS user_count
FROM forum_users GROUP BY 1
"""


def recent_access_pct(spark: SparkSession, tables_dir: str, since: str = "2023-01-01") -> DataFrame:
    """Percent of accounts last accessed on or after ``since``."""
    return ops.recent_access_pct(_t(spark, tables_dir, "forum_users"), since)


RECENT_ACCESS_PCT_SQL = """
SELECT (100.0 * count(*) FILTER (WHERE last_access_date >= TIMESTAMP '2023-01-01 00:00:00')
        / NULLIF(count(*), 0))::DOUBLE AS recent_access_percentage
FROM forum_users
"""


def gold_badge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards per Gold badge name, most frequent first."""
    return ops.gold_badge_counts(_t(spark, tables_dir, "forum_badges"))


GOLD_BADGE_COUNTS_SQL = """
SELECT name AS badge_name, count(*)::BIGINT AS badge_count
FROM forum_badges WHERE class = 1 GROUP BY name
ORDER BY badge_count DESC, badge_name ASC
"""


def top_badge_earners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most badges, ranked."""
    return ops.top_badge_earners(_t(spark, tables_dir, "forum_badges"), k)


TOP_BADGE_EARNERS_SQL = """
SELECT (row_number() OVER (ORDER BY badge_count DESC, user_id ASC NULLS LAST))::INTEGER AS rank,
       user_id, badge_count
FROM (SELECT user_id, count(*)::BIGINT AS badge_count FROM forum_badges GROUP BY user_id)
QUALIFY rank <= 10
"""


def posts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of every type per calendar year."""
    return ops.posts_per_year(_t(spark, tables_dir, "forum_posts"))


POSTS_PER_YEAR_SQL = """
SELECT year(creation_date)::BIGINT AS year, count(*)::BIGINT AS post_count
FROM forum_posts GROUP BY 1
"""


def accepted_answer_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of questions with an accepted answer."""
    return ops.accepted_answer_pct(_t(spark, tables_dir, "forum_posts"))


ACCEPTED_ANSWER_PCT_SQL = """
SELECT (100.0 * count(accepted_answer_id) / NULLIF(count(*), 0))::DOUBLE AS accepted_answer_percentage
FROM forum_posts WHERE post_type_id = 1
"""


def no_answer_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of questions with zero answers."""
    return ops.no_answer_pct(_t(spark, tables_dir, "forum_posts"))


NO_ANSWER_PCT_SQL = """
SELECT (100.0 * count(*) FILTER (WHERE answer_count = 0) / NULLIF(count(*), 0))::DOUBLE
       AS no_answer_percentage
FROM forum_posts WHERE post_type_id = 1
"""


def question_stats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: questions, accepted-answer and no-answer percentages."""
    return ops.question_stats_by_year(_t(spark, tables_dir, "forum_posts"))


QUESTION_STATS_BY_YEAR_SQL = """
SELECT year(creation_date)::BIGINT AS year, count(*)::BIGINT AS questions,
       (100.0 * count(accepted_answer_id) / count(*))::DOUBLE AS accepted_answer_percentage,
       (100.0 * count(*) FILTER (WHERE answer_count = 0) / count(*))::DOUBLE AS no_answer_percentage
FROM forum_posts WHERE post_type_id = 1 AND creation_date IS NOT NULL
GROUP BY 1
"""


def most_updated_posts(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k titled posts with the most revision events, ranked."""
    return ops.most_updated_posts(
        _t(spark, tables_dir, "forum_posts"), _t(spark, tables_dir, "forum_post_history"), k
    )


MOST_UPDATED_POSTS_SQL = """
SELECT (row_number() OVER (ORDER BY update_count DESC, post_id ASC))::INTEGER AS rank,
       post_id, title, update_count
FROM (
  SELECT p.post_id, p.title, count(*)::BIGINT AS update_count
  FROM forum_posts p JOIN forum_post_history h ON p.post_id = h.post_id
  WHERE p.title IS NOT NULL
  GROUP BY p.post_id, p.title
)
QUALIFY rank <= 50
"""


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k display names with the most edit comments, ranked."""
    return ops.top_commenters(
        _t(spark, tables_dir, "forum_post_history"), _t(spark, tables_dir, "forum_users"), k
    )


TOP_COMMENTERS_SQL = """
SELECT (row_number() OVER (ORDER BY comment_count DESC, display_name ASC))::INTEGER AS rank,
       display_name, comment_count
FROM (
  SELECT u.display_name, count(*)::BIGINT AS comment_count
  FROM forum_post_history h JOIN forum_users u ON h.user_id = u.user_id
  WHERE h.comment IS NOT NULL
  GROUP BY u.display_name
)
QUALIFY rank <= 10
"""


def flagged_post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts with a spam or offensive vote (exact)."""
    return ops.flagged_post_count(_t(spark, tables_dir, "forum_votes"))


FLAGGED_POST_COUNT_SQL = """
SELECT count(DISTINCT post_id)::BIGINT AS distinct_posts
FROM forum_votes WHERE vote_type_id IN (12, 4)
"""


def flagged_post_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts with a spam or offensive vote (HyperLogLog++ estimate)."""
    return ops.flagged_post_count_approx(_t(spark, tables_dir, "forum_votes"))


def yearly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, questions, new users, votes and badges per calendar year."""
    return ops.yearly_activity(
        _t(spark, tables_dir, "forum_posts"),
        _t(spark, tables_dir, "forum_users"),
        _t(spark, tables_dir, "forum_votes"),
        _t(spark, tables_dir, "forum_badges"),
    )


YEARLY_ACTIVITY_SQL = """
WITH p AS (SELECT year(creation_date) AS year, count(*) AS posts,
                  count(*) FILTER (WHERE post_type_id = 1) AS questions
           FROM forum_posts WHERE creation_date IS NOT NULL GROUP BY 1),
     u AS (SELECT year(creation_date) AS year, count(*) AS new_users
           FROM forum_users WHERE creation_date IS NOT NULL GROUP BY 1),
     v AS (SELECT year(creation_date) AS year, count(*) AS votes
           FROM forum_votes WHERE creation_date IS NOT NULL GROUP BY 1),
     b AS (SELECT year(date) AS year, count(*) AS badges
           FROM forum_badges WHERE date IS NOT NULL GROUP BY 1),
     y AS (SELECT year FROM p UNION SELECT year FROM u UNION SELECT year FROM v UNION SELECT year FROM b)
SELECT y.year::BIGINT AS year, coalesce(posts, 0)::BIGINT AS posts, coalesce(questions, 0)::BIGINT AS questions,
       coalesce(new_users, 0)::BIGINT AS new_users, coalesce(votes, 0)::BIGINT AS votes,
       coalesce(badges, 0)::BIGINT AS badges
FROM y LEFT JOIN p USING (year) LEFT JOIN u USING (year) LEFT JOIN v USING (year) LEFT JOIN b USING (year)
"""


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    return _table_shapes(spark, tables_dir)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{n}')::INTEGER AS column_count"
    for n in (
        "forum_users", "forum_posts", "forum_post_history", "forum_votes", "forum_badges",
        "forum_tags", "forum_comment_batches", "restaurant_reviews", "word_lists",
        "hotel_spend", "taxi_rides", "wine_samples",
    )
)


def comment_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment file deliveries with their size in bytes."""
    from fieldlens.sources.landing import comment_file_listing as listing

    return listing(_t(spark, tables_dir, "forum_comment_batches"))


COMMENT_FILE_LISTING_SQL = """
SELECT batch_id, file_name, arrived_at, octet_length(encode(payload))::BIGINT AS bytes
FROM forum_comment_batches
"""


def tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per tag against each tag's published count."""
    return ops.tag_usage(_t(spark, tables_dir, "forum_posts"), _t(spark, tables_dir, "forum_tags"))


TAG_USAGE_SQL = """
WITH used AS (
  SELECT tag_name, count(*) AS questions FROM (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag_name
    FROM forum_posts WHERE post_type_id = 1)
  GROUP BY tag_name)
SELECT t.tag_name, coalesce(u.questions, 0)::BIGINT AS questions, t.count::BIGINT AS published_count,
       (t.count - coalesce(u.questions, 0))::BIGINT AS difference
FROM forum_tags t LEFT JOIN used u ON t.tag_name = u.tag_name
"""


def answer_latency_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of asking: answered questions and hours until the accepted answer."""
    return ops.answer_latency_by_year(_t(spark, tables_dir, "forum_posts"))


ANSWER_LATENCY_BY_YEAR_SQL = """
SELECT year(q.creation_date)::BIGINT AS year, count(*)::BIGINT AS answered_questions,
       avg(epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3.6e9 AS mean_hours,
       max(epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3.6e9 AS max_hours
FROM forum_posts q JOIN forum_posts a ON q.accepted_answer_id = a.post_id
WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL AND a.creation_date IS NOT NULL
GROUP BY 1
"""


def time_to_first_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year of account creation: Gold holders and days until their first Gold badge."""
    return ops.time_to_first_gold(_t(spark, tables_dir, "forum_users"), _t(spark, tables_dir, "forum_badges"))


TIME_TO_FIRST_GOLD_SQL = """
WITH g AS (SELECT user_id, min(date) AS first_gold FROM forum_badges
           WHERE class = 1 AND user_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id),
d AS (SELECT u.creation_date, date_diff('day', u.creation_date::DATE, g.first_gold::DATE) AS days
      FROM forum_users u JOIN g ON u.user_id = g.user_id WHERE u.creation_date IS NOT NULL)
SELECT year(creation_date)::BIGINT AS year, count(*)::BIGINT AS gold_users, avg(days)::DOUBLE AS mean_days,
       max(days)::BIGINT AS max_days
FROM d GROUP BY 1
"""


def tag_experts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n best answerers of each tag."""
    return ops.tag_experts(_t(spark, tables_dir, "forum_posts"), n)


TAG_EXPERTS_SQL = """
WITH q AS (SELECT post_id, unnest(list_distinct(regexp_extract_all(tags, '<([^>]+)>', 1))) AS tag
           FROM forum_posts WHERE post_type_id = 1),
s AS (SELECT tag, a.owner_user_id AS user_id, count(*) AS answers, coalesce(sum(a.score), 0)::BIGINT AS total_score
      FROM q JOIN forum_posts a ON a.parent_id = q.post_id
      WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL GROUP BY ALL)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC, user_id))::INTEGER AS rank,
       user_id, answers, total_score
FROM s QUALIFY rank <= 5
"""


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by year of creation that still contributed so many years later."""
    return ops.retention_cohorts(*(_t(spark, tables_dir, t) for t in ("forum_users", "forum_posts", "forum_post_history")))


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT owner_user_id AS user_id, year(creation_date) AS y FROM forum_posts
           UNION SELECT user_id, year(creation_date) FROM forum_post_history),
u AS (SELECT user_id, year(creation_date) AS cohort FROM forum_users WHERE creation_date IS NOT NULL),
s AS (SELECT cohort, count(*) AS cohort_size FROM u GROUP BY cohort),
n AS (SELECT cohort, y - cohort AS years_since, count(*) AS active_users FROM u JOIN a USING (user_id) WHERE y >= cohort GROUP BY 1, 2)
SELECT cohort, years_since, cohort_size, active_users, 100.0::DOUBLE * active_users / cohort_size AS retention_pct
FROM n JOIN s USING (cohort)
"""
