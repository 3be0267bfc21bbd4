"""Forum warehouse: typed tables, decoded badges, comments from landed JSON files,
the users tenure migration and published KPI tables.

Every job builds its own catalog database in a fresh folder under the shared
working folder, so reruns never touch an earlier run's tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from fieldlens.operators import forum as kpi
from fieldlens.operators import warehouse as wh
from fieldlens.session import new_run_dir, unique_name
from fieldlens.sources import comments as cm
from fieldlens.sources.tables import read_table


def _schema(spec: str) -> StructType:
    types = {"bigint": LongType(), "string": StringType(), "timestamp": TimestampNTZType(), "date": DateType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ]))
    return StructType(fields)


# Declared warehouse tables (column order matters: loads are positional).
SCHEMAS = {
    "posts": _schema(
        "post_id bigint, post_type_id bigint, creation_date timestamp, score bigint, view_count bigint,"
        " title string, body string, owner_user_id bigint, last_editor_user_id bigint,"
        " last_edit_date timestamp, last_activity_date timestamp, tags string, answer_count bigint,"
        " comment_count bigint, accepted_answer_id bigint, parent_id bigint, closed_date timestamp"
    ),
    "post_history": _schema(
        "post_history_id bigint, post_history_type_id bigint, post_id bigint, creation_date timestamp,"
        " user_id bigint, text string, comment string"
    ),
    "users": _schema(
        "user_id bigint, display_name string, about_me string, reputation bigint, creation_date timestamp,"
        " last_access_date timestamp, views bigint, up_votes bigint, down_votes bigint, account_id bigint"
    ),
    "votes": _schema("vote_id bigint, post_id bigint, vote_type_id bigint, creation_date date"),
    "badges": _schema("badge_id bigint, user_id bigint, name string, date timestamp, class string"),
    "tags": _schema("tag_id bigint, tag_name string, count bigint, excerpt_post_id bigint, wiki_post_id bigint"),
}
SOURCES = {
    "posts": "forum_posts", "post_history": "forum_post_history", "users": "forum_users",
    "votes": "forum_votes", "badges": "forum_badges", "tags": "forum_tags",
}
# Join and grouping keys of the KPIs: posts and their history meet on post_id, and badges are
# counted per user. Bucketing on these keys co-locates those joins. Votes are only counted;
# in buckets, one would hold all votes of the most popular post.
BUCKET_KEYS = {"posts": "post_id", "post_history": "post_id", "badges": "user_id"}
FILE_FORMATS = {"posts": "comma", "post_history": "comma", "users": "comma", "badges": "comma", "votes": "pipe", "tags": "tab"}
LEDGER_SCHEMA = _schema("file_name string, batch_id bigint, load bigint, status string, rows_loaded bigint")
LOG_ROWS_PER_FILE = 5_000_000
QUARANTINE_SCHEMA = _schema("batch_id bigint, file_name string, arrived_at timestamp, reason string")


def new_database(spark: SparkSession, purpose: str, location: str | None = None) -> str:
    """A fresh catalog database in its own folder under the shared working folder."""
    return wh.create_database(spark, unique_name(purpose), location or new_run_dir(spark, purpose))


def load_forum_table(spark: SparkSession, db: str, name: str, source: DataFrame, table: str | None = None) -> str:
    """Create the typed table and load ``source`` into it by position."""
    table = table or f"{db}.{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh.create_table(spark, table, SCHEMAS[name], BUCKET_KEYS.get(name), buckets)
    if name == "badges":
        source = kpi.decode_badges(source)
    wh.load_table(source, table, SCHEMAS[name], BUCKET_KEYS.get(name), buckets)
    return table


def replace_forum_table(spark: SparkSession, db: str, name: str, source: DataFrame) -> None:
    """Load ``source`` beside an existing table of any layout, then put it in that table's place."""
    table = f"{db}.{name}"
    if spark.catalog.tableExists(table):
        wh.promote(spark, load_forum_table(spark, db, name, source, wh.sibling_name(table, "new")), table)
    else:
        load_forum_table(spark, db, name, source)


def load_forum_files(spark: SparkSession, db: str, folder: str) -> dict[str, int]:
    """Load the files not loaded yet from ``folder``/<table> into typed tables; files per table.

    Badge class codes are decoded on the way.
    """
    loaded = {}
    for name, fmt in FILE_FORMATS.items():
        wh.create_loadable_table(spark, f"{db}.{name}", SCHEMAS[name])
        loaded[name] = wh.copy_into(
            spark, f"{db}.{name}", f"{folder.rstrip('/')}/{name}", SCHEMAS[name].names, fmt,
            transform=kpi.decode_badges if name == "badges" else None, glob="*.csv",
        )
    return loaded


def audit_forum_tables(spark: SparkSession, db: str) -> DataFrame:
    """Rows, NULLs, distinct values and text length of every column of the loaded tables."""
    return reduce(DataFrame.unionByName, [wh.column_audit(spark.table(f"{db}.{name}"), name) for name in FILE_FORMATS])


def load_comments(spark: SparkSession, db: str, batches: DataFrame, load: int = 0) -> str:
    """Load each not-yet-loaded comment file once; returns the typed comments view.

    Tables: ``comment_files_loaded`` (ledger of file names), ``comment_quarantine``
    (unparsable payloads), ``comments_raw`` (one VARIANT per array element) and the
    view ``comments``. The ledger also says what became of each file, in which ``load``, and is
    written last. After a load that stopped before it, the
    next one adds only the files that each table still lacks.
    """
    ledger, quarantine, raw = f"{db}.comment_files_loaded", f"{db}.comment_quarantine", f"{db}.comments_raw"
    wh.create_table(spark, ledger, LEDGER_SCHEMA)
    wh.create_table(spark, quarantine, QUARANTINE_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw} (file_name STRING, batch_id BIGINT, "
              f"element_index INT, v VARIANT) USING parquet")
    fresh = cm.first_delivery_per_file(batches).join(
        spark.table(ledger).select("file_name"), "file_name", "left_anti"
    )
    parsed = cm.parse_payloads(fresh).select("batch_id", "file_name", "arrived_at", "payload", "elements")
    parsed = parsed.persist()

    def missing_from(table: str) -> DataFrame:
        return parsed.join(spark.table(table).select("file_name").distinct(), "file_name", "left_anti")

    status = F.when(F.col("elements").isNull(), "quarantined").otherwise("loaded")
    try:
        cm.raw_comments(missing_from(raw)).select("file_name", "batch_id", "element_index", "v").write.insertInto(raw)
        cm.quarantined(missing_from(quarantine)).write.insertInto(quarantine)
        parsed.select(
            "file_name", "batch_id", F.lit(load).cast("bigint").alias("load"), status.alias("status"),
            F.coalesce(F.size("elements"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        ).write.insertInto(ledger)
    finally:
        parsed.unpersist()
    view = f"{db}.comments"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {cm.typed_view_sql(raw)}")
    return view


def refresh_warehouse(spark: SparkSession, db: str, tables: Mapping[str, DataFrame], batches: DataFrame) -> None:
    """One load into a warehouse, which may exist: replace its tables, and add new comment files.

    ``load_log`` gets a row for each delivery seen: loaded, quarantined, or skipped because its
    name was met before. The log closes a load. One that stopped earlier has no log; run
    again, it takes the same number, keeps what it had added, and adds the rest.
    """
    log = f"{db}.load_log"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (batch_id BIGINT, file_name STRING, status STRING, rows_loaded BIGINT, load INT) "
              "USING parquet PARTITIONED BY (load)")
    load = (spark.table(log).agg(F.max("load")).first()[0] or 0) + 1
    for name, source in tables.items():
        replace_forum_table(spark, db, name, source)
    migrate_users_tenure(spark, db)
    load_comments(spark, db, batches, load)
    met = spark.table(f"{db}.comment_files_loaded").where(F.col("load") == load).drop("load", "file_name")
    seen = batches.select("batch_id", "file_name").join(met, "batch_id", "left").select(
        "batch_id", "file_name", F.coalesce("status", F.lit("skipped")).alias("status"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), F.lit(load).alias("load"),
    )
    seen.coalesce(1 + seen.count() // LOG_ROWS_PER_FILE).write.insertInto(log)


def migrate_users_tenure(spark: SparkSession, db: str, prod: str | None = None, between=None) -> str:
    """Add years_of_activity to a working copy of users, then promote it."""
    prod = prod or f"{db}.users"
    dev = wh.sibling_name(prod, "dev")
    wh.clone_table(spark, prod, dev)
    wh.add_column(spark, dev, "years_of_activity", "BIGINT")
    wh.update_table(spark, dev, {
        "years_of_activity": (F.year("last_access_date") - F.year("creation_date")).cast("bigint"),
    })
    wh.promote(spark, dev, prod, between=between)
    return prod


# ---------------------------------------------------------------- published queries


def forum_badges_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load badges into a typed table with decoded class labels."""
    db = new_database(spark, "forum_badges")
    table = load_forum_table(spark, db, "badges", read_table(spark, tables_dir, "forum_badges"))
    return spark.table(table)


FORUM_BADGES_LOAD_SQL = """
SELECT badge_id, user_id, name, date,
       CASE class WHEN 1 THEN 'Gold' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Bronze' ELSE 'Unknown' END AS class
FROM forum_badges
"""


def forum_gold_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded badges of class Gold."""
    return kpi.gold_badges(forum_badges_load(spark, tables_dir))


FORUM_GOLD_BADGES_SQL = f"SELECT * FROM ({FORUM_BADGES_LOAD_SQL}) WHERE class = 'Gold'"


def forum_comments_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each comment file once and return the typed comments view."""
    db = new_database(spark, "forum_comments")
    return spark.table(load_comments(spark, db, read_table(spark, tables_dir, "forum_comment_batches")))


def forum_warehouse_refresh(spark: SparkSession, tables_dir: str, cut: str = "2023-01-01 00:00:00") -> DataFrame:
    """Two loads into one warehouse, and what became of each comment file in either.

    The first load sees the files that arrived before ``cut``, the second all files.
    """
    db = new_database(spark, "forum_refresh")
    tables = {name: read_table(spark, tables_dir, source) for name, source in SOURCES.items()}
    batches = read_table(spark, tables_dir, "forum_comment_batches")
    for landed in (batches.where(F.col("arrived_at") < F.lit(cut).cast("timestamp_ntz")), batches):
        refresh_warehouse(spark, db, tables, landed)
    return spark.table(f"{db}.load_log").select("load", "batch_id", "file_name", "status", "rows_loaded")


FORUM_WAREHOUSE_REFRESH_SQL = """
WITH seen AS (
  SELECT 1 AS load, * FROM forum_comment_batches WHERE arrived_at < TIMESTAMP '2023-01-01'
  UNION ALL SELECT 2, * FROM forum_comment_batches),
told AS (
  SELECT load, batch_id, file_name,
         CASE WHEN row_number() OVER (PARTITION BY file_name ORDER BY load, batch_id) > 1 THEN 'skipped'
              WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY' THEN 'loaded'
              ELSE 'quarantined' END AS status, payload
  FROM seen)
SELECT load::INTEGER AS load, batch_id, file_name, status,
       CASE WHEN status = 'loaded' THEN json_array_length(payload) ELSE 0 END::BIGINT AS rows_loaded
FROM told
"""


def forum_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose references to accounts and posts are empty or point to nothing."""
    tables = {name: read_table(spark, tables_dir, source) for name, source in SOURCES.items()}
    return kpi.reference_audit(tables | {"comments": forum_comments_load(spark, tables_dir)})


def forum_comment_activity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per calendar year of writing, from the loaded comment files: how many,
    on how many distinct posts, and their mean score."""
    comments = forum_comments_load(spark, tables_dir).where(F.col("creation_date").isNotNull())
    return comments.groupBy(F.year("creation_date").cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_id").alias("commented_posts"),
        F.avg("score").alias("mean_score"),
    )


def forum_comments_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the comment-batch table through the exactly-once ingest and return the
    typed comments it committed."""
    from fieldlens.streaming.comments import ingested_comments, start_comment_ingest

    run = new_run_dir(spark, "forum_comments_stream")
    query = start_comment_ingest(
        spark, f"{tables_dir}/forum_comment_batches[.]parquet", f"{run}/comments", f"{run}/checkpoint"
    )  # a pattern matches the table as one file and as a folder of files; a plain path must be a folder
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingested_comments(spark, f"{run}/comments")


def forum_users_tenure_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate users with years_of_activity through a working copy."""
    db = new_database(spark, "forum_users")
    load_forum_table(spark, db, "users", read_table(spark, tables_dir, "forum_users"))
    return spark.table(migrate_users_tenure(spark, db))


FORUM_USERS_TENURE_MIGRATION_SQL = """
SELECT *, (year(last_access_date) - year(creation_date))::BIGINT AS years_of_activity FROM forum_users
"""


def forum_long_tenure_users(spark: SparkSession, tables_dir: str, min_years: int = 7) -> DataFrame:
    """Migrated users whose years_of_activity reaches ``min_years``."""
    return kpi.long_tenure_users(forum_users_tenure_migration(spark, tables_dir), min_years)


FORUM_LONG_TENURE_USERS_SQL = f"SELECT * FROM ({FORUM_USERS_TENURE_MIGRATION_SQL}) WHERE years_of_activity >= 7"


def forum_warehouse_build(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Whole warehouse job: typed tables, decoded badges, comments, tenure migration
    and one table per KPI. Returns (table_name, row_count) of the seven core tables.

    Each build gets its own database in a new folder (under ``location`` when given),
    so a rebuild over the same inputs yields the same tables and counts without
    touching an earlier build.
    """
    folder = f"{location.rstrip('/')}/{unique_name('build')}" if location else None
    db = new_database(spark, "forum_warehouse", folder)
    for name, source in SOURCES.items():
        load_forum_table(spark, db, name, read_table(spark, tables_dir, source))
    load_comments(spark, db, read_table(spark, tables_dir, "forum_comment_batches"))
    migrate_users_tenure(spark, db)

    posts, users = spark.table(f"{db}.posts"), spark.table(f"{db}.users")
    history, votes, badges = spark.table(f"{db}.post_history"), spark.table(f"{db}.votes"), spark.table(f"{db}.badges")
    gold = (
        badges.where(F.col("class") == "Gold").groupBy(F.col("name").alias("badge_name"))
        .agg(F.count(F.lit(1)).alias("badge_count"))
    )
    results = {
        "kpi_post_date_range": kpi.post_date_range(posts),
        "kpi_user_count": kpi.user_count(users),
        "kpi_top_reputation": kpi.top_reputation(users),
        "kpi_users_per_year": kpi.users_per_year(users),
        "kpi_recent_access_pct": kpi.recent_access_pct(users),
        "kpi_gold_badge_counts": gold,
        "kpi_top_badge_earners": kpi.top_badge_earners(badges),
        "kpi_posts_per_year": kpi.posts_per_year(posts),
        "kpi_accepted_answer_pct": kpi.accepted_answer_pct(posts),
        "kpi_no_answer_pct": kpi.no_answer_pct(posts),
        "kpi_most_updated_posts": kpi.most_updated_posts(posts, history),
        "kpi_top_commenters": kpi.top_commenters(history, users),
        "kpi_flagged_post_count": kpi.flagged_post_count(votes),
        "kpi_long_tenure_users": kpi.long_tenure_users(users),
    }
    for name, df in results.items():
        df.write.format("parquet").saveAsTable(f"{db}.{name}")

    core = ["posts", "post_history", "users", "votes", "badges", "tags", "comments"]
    parts = [
        spark.table(f"{db}.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for t in core
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
