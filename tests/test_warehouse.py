"""Warehouse loads, comment files, table maintenance and the users migration."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from fieldlens.operators import warehouse as wh
from fieldlens.operators.forum import decode_badges
from fieldlens.plans import warehouse
from fieldlens.sources.delimited import read_delimited
from fieldlens.sources.tables import read_table
from tests.oracle import assert_same, duck

SQL_CASES = [
    (warehouse.forum_badges_load, warehouse.FORUM_BADGES_LOAD_SQL),
    (warehouse.forum_gold_badges, warehouse.FORUM_GOLD_BADGES_SQL),
    (warehouse.forum_users_tenure_migration, warehouse.FORUM_USERS_TENURE_MIGRATION_SQL),
    (warehouse.forum_long_tenure_users, warehouse.FORUM_LONG_TENURE_USERS_SQL),
    (warehouse.forum_warehouse_refresh, warehouse.FORUM_WAREHOUSE_REFRESH_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_oracle(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


def _as_int(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _as_ts(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def expected_comments(batches_pdf):
    rows = []
    first = batches_pdf.sort_values("batch_id").drop_duplicates("file_name")
    for payload in first.payload:
        try:
            arr = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for e in arr:
            e = e if isinstance(e, dict) else {}
            rows.append((
                _as_int(e.get("comment_id")), _as_ts(e.get("creation_date")), _as_int(e.get("post_id")),
                _as_int(e.get("score")), e.get("text") if isinstance(e.get("text"), str) else None,
                _as_int(e.get("user_id")),
            ))
    return rows


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_comments_load_matches_python_json(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    batches = read_table(spark, tables_dir, "forum_comment_batches").toPandas()
    want = sorted(expected_comments(batches), key=_key)
    got = sorted((tuple(r) for r in warehouse.forum_comments_load(spark, tables_dir).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want


def test_comment_edge_payloads(spark):
    # Made-up landed files for the test: redelivery, empty array, truncated payload,
    # non-array JSON, wrong-case key, text numbers, fractions, escapes, space in time.
    payloads = [
        (1, "a.json", dt.datetime(2020, 1, 1), json.dumps([{"comment_id": 1, "score": 1.5, "Score": 9,
                                                            "creation_date": "2020-01-02 03:04:05",
                                                            "text": "café \"q\"\n", "post_id": "7",
                                                            "extra": {"x": 1}}])),
        (2, "b.json", dt.datetime(2020, 1, 2), "[]"),
        (3, "c.json", dt.datetime(2020, 1, 3), '[{"comment_id": 3'),
        (4, "d.json", dt.datetime(2020, 1, 4), '{"comment_id": 4}'),
        (5, "a.json", dt.datetime(2020, 1, 9), json.dumps([{"comment_id": 99}])),
        (6, "e.json", dt.datetime(2020, 1, 5), json.dumps([{"comment_id": -2.5, "user_id": None,
                                                            "creation_date": "2020-01-02T03:04:05.5"}, {}])),
    ]
    df = spark.createDataFrame(payloads, "batch_id BIGINT, file_name STRING, arrived_at TIMESTAMP_NTZ, payload STRING")
    db = warehouse.new_database(spark, "comments_test")
    rows = spark.table(warehouse.load_comments(spark, db, df)).collect()
    assert len(rows) == 3
    first = [r for r in rows if r.comment_id == 1][0]
    assert first.score == 2 and first.post_id == 7 and first.text == 'café "q"\n'
    assert first.creation_date == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert {r.comment_id for r in rows} == {1, -3, None}
    q = {r.file_name: r.reason for r in spark.table(f"{db}.comment_quarantine").collect()}
    assert set(q) == {"c.json", "d.json"}
    # Loading the same files again adds nothing.
    warehouse.load_comments(spark, db, df)
    assert spark.table(f"{db}.comments").count() == 3
    assert spark.table(f"{db}.comment_files_loaded").count() == 5


def test_delimited_landing_round_trip(spark):
    # Made-up extract with doubled quotes, embedded delimiter and newline, a padded
    # field, an empty field and a trailing backslash.
    folder = tempfile.mkdtemp(prefix="fieldlens-landing-")
    path = os.path.join(folder, "posts.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,title,body\n1,"Say ""hi""","a,b\nc"\n2, padded ,\n3,back\\,"x"\n')
    schema = warehouse._schema("id bigint, title string, body string")
    rows = {r.id: r for r in read_delimited(spark, path, schema).collect()}
    assert rows[1].title == 'Say "hi"' and rows[1].body == "a,b\nc"
    assert rows[2].title == " padded " and rows[2].body is None
    assert rows[3].title == "back\\" and rows[3].body == "x"
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,title,body\nnot-a-number,x,y\n")
    with pytest.raises(Exception):
        read_delimited(spark, bad, schema).collect()


def test_promotion_failure_restores_production(spark, sf001):
    db = warehouse.new_database(spark, "promote_test")
    warehouse.load_forum_table(spark, db, "users", read_table(spark, sf001, "forum_users"))
    before = spark.table(f"{db}.users").columns

    def boom():
        raise RuntimeError("simulated failure between renames")

    with pytest.raises(RuntimeError):
        warehouse.migrate_users_tenure(spark, db, between=boom)
    assert spark.table(f"{db}.users").columns == before
    assert spark.table(f"{db}.users").count() == 575
    warehouse.migrate_users_tenure(spark, db)
    assert "years_of_activity" in spark.table(f"{db}.users").columns
    names = {t.name for t in spark.catalog.listTables(db)}
    assert not [n for n in names if "backup" in n]


def test_year_boundaries(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2016, 12, 31, 23), dt.datetime(2017, 1, 1, 1)),
         (2, dt.datetime(2020, 5, 1), None), (3, dt.datetime(2020, 5, 1), dt.datetime(2019, 5, 1))],
        "user_id BIGINT, creation_date TIMESTAMP_NTZ, last_access_date TIMESTAMP_NTZ",
    )
    db = warehouse.new_database(spark, "tenure_test")
    df.write.saveAsTable(f"{db}.users")
    got = {r.user_id: r.years_of_activity for r in spark.table(warehouse.migrate_users_tenure(spark, db)).collect()}
    assert got == {1: 1, 2: None, 3: -1}


def test_warehouse_build_counts(spark, sf001):
    got = {r.table_name: r.row_count for r in warehouse.forum_warehouse_build(spark, sf001).collect()}
    for name, src in warehouse.SOURCES.items():
        assert got[name] == read_table(spark, sf001, src).count()
    again = {r.table_name: r.row_count for r in warehouse.forum_warehouse_build(spark, sf001).collect()}
    assert got == again
    assert got["comments"] == warehouse.forum_comments_load(spark, sf001).count()


def test_copy_into_loads_each_file_once(spark):
    # Made-up landed extracts: two vote files (pipe-delimited) and one badge file.
    folder = tempfile.mkdtemp(prefix="fieldlens-copy-")
    with open(os.path.join(folder, "votes_1.csv"), "w", encoding="utf-8") as f:
        f.write("Id|PostId|VoteTypeId|CreationDate\n1|10|2|2020-01-01\n2|10|12|2020-01-02\n")
    db = warehouse.new_database(spark, "copy_test")
    table = f"{db}.votes"
    wh.create_loadable_table(spark, table, warehouse.SCHEMAS["votes"])
    assert wh.copy_into(spark, table, folder, warehouse.SCHEMAS["votes"].names, fmt="pipe") == 1
    assert wh.copy_into(spark, table, folder, warehouse.SCHEMAS["votes"].names, fmt="pipe") == 0
    with open(os.path.join(folder, "votes_2.csv"), "w", encoding="utf-8") as f:
        f.write("Id|PostId|VoteTypeId|CreationDate\n3|11|4|2020-02-01\n")
    assert wh.copy_into(spark, table, folder, warehouse.SCHEMAS["votes"].names, fmt="pipe") == 1
    assert spark.table(table).count() == 3
    assert spark.table(table).where("vote_type_id = 12").count() == 1

    bfolder = tempfile.mkdtemp(prefix="fieldlens-badges-")
    with open(os.path.join(bfolder, "badges.csv"), "w", encoding="utf-8") as f:
        f.write("Id,UserId,Name,Date,Class\n1,5,Teacher,2020-01-01 10:00:00,1\n2,,Student,2020-01-02 00:00:00,4\n"
                "3,6,Critic,2020-01-03 00:00:00,\n")
    btable = f"{db}.badges"
    wh.create_loadable_table(spark, btable, warehouse.SCHEMAS["badges"])
    wh.copy_into(spark, btable, bfolder, warehouse.SCHEMAS["badges"].names, transform=decode_badges)
    got = {r.badge_id: r["class"] for r in spark.table(btable).collect()}
    assert got == {1: "Gold", 2: "Unknown", 3: "Unknown"}


def test_rebuild_into_same_location(spark, sf0001):
    where = tempfile.mkdtemp(prefix="fieldlens-wh-")
    first = {r.table_name: r.row_count for r in warehouse.forum_warehouse_build(spark, sf0001, where).collect()}
    second = {r.table_name: r.row_count for r in warehouse.forum_warehouse_build(spark, sf0001, where).collect()}
    assert first == second and len(os.listdir(where)) == 2


def test_bucketed_tables_join_without_shuffle(spark, sf0001):
    from fieldlens.operators import forum as kpi

    db = warehouse.new_database(spark, "bucket_test")
    for name in ("posts", "post_history"):
        warehouse.load_forum_table(spark, db, name, read_table(spark, sf0001, warehouse.SOURCES[name]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = kpi.most_updated_posts(spark.table(f"{db}.posts"), spark.table(f"{db}.post_history"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
        assert df.count() == kpi.most_updated_posts(
            read_table(spark, sf0001, "forum_posts"), read_table(spark, sf0001, "forum_post_history")).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
