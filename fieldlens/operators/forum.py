"""Forum KPIs over users, posts, post history, votes and badges.

Each function takes the tables it reads and returns a DataFrame. Counts are exact;
grouped inputs are pre-aggregated before any join so hot keys (the housekeeping
account, the most popular post) collapse to one row early instead of skewing a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import calendar_year, decode_badge_class, year_boundary_diff
from fieldlens.operators.relational import ranked_top, safe_pct, top_n_per_group

QUESTION, ANSWER = 1, 2
SPAM_OR_OFFENSIVE = (12, 4)
GOLD_CODE = 1


def post_date_range(posts: DataFrame) -> DataFrame:
    """Earliest and latest post creation time, over all post types."""
    return posts.agg(
        F.min("creation_date").alias("first_post_date"),
        F.max("creation_date").alias("recent_post_date"),
    )


def user_count(users: DataFrame) -> DataFrame:
    """Number of account rows, housekeeping account included."""
    return users.agg(F.count(F.lit(1)).alias("num_users"))


def top_reputation(users: DataFrame, k: int = 5) -> DataFrame:
    """Top k distinct (display_name, reputation) pairs; NULL reputation ranks first."""
    pairs = users.select("display_name", "reputation").distinct()
    order = [F.col("reputation").desc_nulls_first(), F.col("display_name").asc_nulls_last()]
    return ranked_top(pairs, order, k).select("rank", "display_name", "reputation")


def users_per_year(users: DataFrame) -> DataFrame:
    """Accounts created per calendar year; NULL creation dates form a NULL year."""
    return users.groupBy(calendar_year(F.col("creation_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("user_count")
    )


def recent_access_pct(users: DataFrame, since: str = "2023-01-01") -> DataFrame:
    """Percent of accounts last accessed at or after midnight starting ``since``."""
    since_ts = F.lit(since).cast("date").cast("timestamp_ntz")
    return users.agg(
        safe_pct(F.count_if(F.col("last_access_date") >= since_ts), F.count(F.lit(1))).alias(
            "recent_access_percentage"
        )
    )


def gold_badge_counts(badges: DataFrame) -> DataFrame:
    """Awards per exact Gold badge name, most frequent first (raw class code 1)."""
    return (
        badges.where(F.col("class") == GOLD_CODE)
        .groupBy(F.col("name").alias("badge_name"))
        .agg(F.count(F.lit(1)).alias("badge_count"))
        .orderBy(F.col("badge_count").desc(), F.col("badge_name").asc())
    )


def top_badge_earners(badges: DataFrame, k: int = 10) -> DataFrame:
    """The k user ids with most badge rows; a NULL user is its own group."""
    per_user = badges.groupBy("user_id").agg(F.count(F.lit(1)).alias("badge_count"))
    order = [F.col("badge_count").desc(), F.col("user_id").asc_nulls_last()]
    return ranked_top(per_user, order, k).select("rank", "user_id", "badge_count")


def posts_per_year(posts: DataFrame) -> DataFrame:
    """Posts of every type per calendar year of creation."""
    return posts.groupBy(calendar_year(F.col("creation_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("post_count")
    )


def _questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type_id") == QUESTION)


def accepted_answer_pct(posts: DataFrame) -> DataFrame:
    """Percent of questions with a non-NULL accepted answer id."""
    return _questions(posts).agg(
        safe_pct(F.count("accepted_answer_id"), F.count(F.lit(1))).alias("accepted_answer_percentage")
    )


def no_answer_pct(posts: DataFrame) -> DataFrame:
    """Percent of questions whose answer_count is 0 (NULL is not zero)."""
    return _questions(posts).agg(
        safe_pct(F.count_if(F.col("answer_count") == 0), F.count(F.lit(1))).alias("no_answer_percentage")
    )


def question_stats_by_year(posts: DataFrame) -> DataFrame:
    """Per year of asking: question count, accepted-answer and no-answer percentages."""
    q = _questions(posts).where(F.col("creation_date").isNotNull())
    return q.groupBy(calendar_year(F.col("creation_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("questions"),
        safe_pct(F.count("accepted_answer_id"), F.count(F.lit(1))).alias("accepted_answer_percentage"),
        safe_pct(F.count_if(F.col("answer_count") == 0), F.count(F.lit(1))).alias("no_answer_percentage"),
    )


def most_updated_posts(posts: DataFrame, history: DataFrame, k: int = 50) -> DataFrame:
    """The k titled posts with the most history rows (every type, repeats counted).

    History is counted per post before the join, so the join sees one row per post.
    """
    updates = history.groupBy("post_id").agg(F.count(F.lit(1)).alias("update_count"))
    titled = posts.where(F.col("title").isNotNull()).select("post_id", "title")
    joined = titled.join(updates, "post_id", "inner")
    order = [F.col("update_count").desc(), F.col("post_id").asc()]
    return ranked_top(joined, order, k).select("rank", "post_id", "title", "update_count")


def top_commenters(history: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k display names with most non-NULL edit comments; namesakes merge.

    Comments are counted per user id first; the join then carries one row per user.
    """
    per_user = (
        history.where(F.col("comment").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_user.join(users.select("user_id", "display_name"), "user_id", "inner")
    per_name = named.groupBy("display_name").agg(F.sum("n").cast("bigint").alias("comment_count"))
    order = [F.col("comment_count").desc(), F.col("display_name").asc()]
    return ranked_top(per_name, order, k).select("rank", "display_name", "comment_count")


def flagged_post_count(votes: DataFrame, types: Sequence[int] = SPAM_OR_OFFENSIVE) -> DataFrame:
    """Exact number of distinct posts with a vote of one of ``types``."""
    return votes.where(F.col("vote_type_id").isin(list(types))).agg(
        F.count_distinct("post_id").alias("distinct_posts")
    )


def flagged_post_count_approx(
    votes: DataFrame, types: Sequence[int] = SPAM_OR_OFFENSIVE, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the same count.

    Sketch registers merge by maximum, so the estimate does not depend on how rows
    are partitioned or ordered. A 1% relative standard deviation keeps the error well
    inside 5% while each task ships a fixed-size sketch instead of its distinct ids.
    """
    return votes.where(F.col("vote_type_id").isin(list(types))).agg(
        F.approx_count_distinct("post_id", rsd=rsd).cast("bigint").alias("approx_distinct_posts")
    )


def yearly_activity(posts: DataFrame, users: DataFrame, votes: DataFrame, badges: DataFrame) -> DataFrame:
    """Posts, questions, new users, votes and badges per calendar year.

    Each source is reduced to one row per year before the union, so the final
    grouping only sees a handful of rows per source.
    """
    def per_year(df: DataFrame, date_col: str, aggs) -> DataFrame:
        return (
            df.where(F.col(date_col).isNotNull())
            .groupBy(calendar_year(F.col(date_col)).alias("year"))
            .agg(*aggs)
        )

    p = per_year(posts, "creation_date", [
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("post_type_id") == QUESTION).alias("questions"),
    ])
    u = per_year(users, "creation_date", [F.count(F.lit(1)).alias("new_users")])
    v = per_year(votes, "creation_date", [F.count(F.lit(1)).alias("votes")])
    b = per_year(badges, "date", [F.count(F.lit(1)).alias("badges")])
    cols = ["posts", "questions", "new_users", "votes", "badges"]
    allyears = (
        p.unionByName(u, allowMissingColumns=True)
        .unionByName(v, allowMissingColumns=True)
        .unionByName(b, allowMissingColumns=True)
    )
    out = allyears.groupBy("year").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    return out.where(" OR ".join(f"{c} > 0" for c in cols))


def decode_badges(badges: DataFrame) -> DataFrame:
    """Badges with the raw class code decoded to Gold, Silver, Bronze or Unknown."""
    return badges.select(
        F.col("badge_id").cast("bigint").alias("badge_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("name").cast("string").alias("name"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        decode_badge_class(F.col("class")).alias("class"),
    )


def gold_badges(decoded_badges: DataFrame) -> DataFrame:
    """Post-load check: every decoded Gold badge row."""
    return decoded_badges.where(F.col("class") == "Gold")


def with_years_of_activity(users: DataFrame) -> DataFrame:
    """Users with ``years_of_activity``: calendar years from creation to last access."""
    return users.withColumn(
        "years_of_activity", year_boundary_diff(F.col("creation_date"), F.col("last_access_date"))
    )


def long_tenure_users(migrated_users: DataFrame, min_years: int = 7) -> DataFrame:
    """Post-migration check: users whose years_of_activity reaches ``min_years``."""
    return migrated_users.where(F.col("years_of_activity") >= min_years)


def tag_usage(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions carrying each tag (parsed from '<a><b>' tag strings) against the
    tag's published count; tags nobody used show 0, unknown tags are left out."""
    used = (
        _questions(posts)
        .select(F.explode(F.array_distinct(F.regexp_extract_all(F.col("tags"), F.lit("<([^>]+)>"), 1))).alias("tag_name"))
        .groupBy("tag_name")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    return tags.select("tag_name", F.col("count").alias("published_count")).join(used, "tag_name", "left").select(
        "tag_name",
        F.coalesce(F.col("questions"), F.lit(0)).cast("bigint").alias("questions"),
        F.col("published_count").cast("bigint").alias("published_count"),
        (F.col("published_count") - F.coalesce(F.col("questions"), F.lit(0))).cast("bigint").alias("difference"),
    )


def answer_latency_by_year(posts: DataFrame) -> DataFrame:
    """Per year of asking: questions whose accepted answer exists, and the mean and
    maximum hours from question to that answer."""
    q = _questions(posts).where(F.col("accepted_answer_id").isNotNull()).select(
        F.col("accepted_answer_id").alias("answer_id"), F.col("creation_date").alias("asked")
    )
    a = posts.select(F.col("post_id").alias("answer_id"), F.col("creation_date").alias("answered"))
    # The times carry no zone, so they are subtracted as they are.
    seconds = F.expr("CAST(CAST(answered - asked AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    hours = seconds.cast("double") / 3600
    joined = q.join(a, "answer_id").where(F.col("asked").isNotNull() & F.col("answered").isNotNull())
    return joined.groupBy(calendar_year(F.col("asked")).alias("year")).agg(
        F.count(F.lit(1)).alias("answered_questions"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def time_to_first_gold(users: DataFrame, badges: DataFrame) -> DataFrame:
    """Per year of account creation: users holding a Gold badge (raw code 1), and the
    mean and maximum days from account creation to their first one."""
    first = (
        badges.where((F.col("class") == GOLD_CODE) & F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("date").alias("first_gold"))
    )
    joined = users.where(F.col("creation_date").isNotNull()).select("user_id", "creation_date").join(first, "user_id")
    days = F.datediff(F.col("first_gold").cast("date"), F.col("creation_date").cast("date"))
    return joined.groupBy(calendar_year(F.col("creation_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("gold_users"),
        F.avg(days).alias("mean_days"),
        F.max(days).cast("bigint").alias("max_days"),
    )


def tag_experts(posts: DataFrame, n: int = 5) -> DataFrame:
    """Per tag, the n users whose answers to its questions earned the highest total score.

    Answers are summed per question and author before they meet the question's tags, so a
    question with very many answers joins as one row per author.
    """
    tags = F.array_distinct(F.regexp_extract_all(F.col("tags"), F.lit("<([^>]+)>"), 1))
    questions = _questions(posts).select(F.col("post_id").alias("parent_id"), tags.alias("tags")).where(F.size("tags") > 0)
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull()).groupBy(
        "parent_id", F.col("owner_user_id").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("answers"), F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"))
    by_tag = answers.join(questions, "parent_id").select(F.explode("tags").alias("tag"), "user_id", "answers", "total_score")
    totals = by_tag.groupBy("tag", "user_id").agg(F.sum("answers").alias("answers"), F.sum("total_score").alias("total_score"))
    order = [F.col("total_score").desc(), F.col("answers").desc(), F.col("user_id")]
    return top_n_per_group(totals, ["tag"], order, n).select("tag", "rank", "user_id", "answers", "total_score")


# Columns that refer to an account or to a post, by table.
REFERENCES = {
    "posts": {"owner_user_id": "user", "last_editor_user_id": "user", "accepted_answer_id": "post", "parent_id": "post"},
    "post_history": {"user_id": "user", "post_id": "post"},
    "votes": {"post_id": "post"},
    "badges": {"user_id": "user"},
    "comments": {"user_id": "user", "post_id": "post"},
    "tags": {"excerpt_post_id": "post", "wiki_post_id": "post"},
}


def reference_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per referring column: rows, NULLs, rows that point to nothing, and distinct missing ids.

    ``tables`` has ``users`` and those of ``REFERENCES``. Each is scanned once for all its columns and
    reduced to counts per value, and all columns share one join with the existing ids.
    """
    def counted(table: str, columns: Mapping[str, str]) -> DataFrame:
        refs = [F.struct(F.lit(c).alias("column_name"), F.lit(to).alias("target"), F.col(c).alias("id")) for c, to in columns.items()]
        return tables[table].select(F.inline(F.array(*refs))).groupBy("column_name", "target", "id").agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("table_name", F.lit(table))

    values = reduce(DataFrame.unionByName, [counted(t, columns) for t, columns in REFERENCES.items()])
    users = tables["users"].select(F.lit("user").alias("target"), F.col("user_id").alias("id"))
    known = users.union(tables["posts"].select(F.lit("post"), "post_id")).distinct().withColumn("known", F.lit(True))
    dangling = F.col("id").isNotNull() & F.col("known").isNull()
    found = values.join(known, ["target", "id"], "left").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(dangling, F.col("n"))).alias("dangling_rows"), F.count_if(dangling).alias("dangling_ids"),
    )
    every = tables["users"].sparkSession.createDataFrame(
        [(t, c) for t, columns in REFERENCES.items() for c in columns], "table_name STRING, column_name STRING"
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "dangling_rows", "dangling_ids")]
    return every.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts)


def retention_cohorts(users: DataFrame, posts: DataFrame, history: DataFrame) -> DataFrame:
    """Of the accounts created in each year, how many wrote or edited so many years later."""
    accounts = users.where(F.col("creation_date").isNotNull()).select("user_id", calendar_year(F.col("creation_date")).alias("cohort"))
    sizes = accounts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))

    def active(df: DataFrame, user: str) -> DataFrame:
        return df.select(F.col(user).alias("user_id"), calendar_year(F.col("creation_date")).alias("year")).distinct()

    years = active(posts, "owner_user_id").union(active(history, "user_id")).distinct()
    kept = accounts.join(years, "user_id").where("year >= cohort").groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_since"))
    return kept.agg(F.count(F.lit(1)).alias("active_users")).join(sizes, "cohort").select(
        "cohort", "years_since", "cohort_size", "active_users", safe_pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct")
    )
