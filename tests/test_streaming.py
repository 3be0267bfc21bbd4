"""Comment ingest stream: same rows as the batch load, exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from fieldlens.plans import warehouse
from fieldlens.sources.tables import read_table
from fieldlens.streaming.comments import ingest_quarantine, ingested_comments, start_comment_ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_equals_batch_load(spark, sf001):
    got = warehouse.forum_comments_stream_ingest(spark, sf001)
    want = warehouse.forum_comments_load(spark, sf001)
    assert _rows(got) == _rows(want)


def test_restarts_neither_lose_nor_repeat(spark, sf001):
    batches = read_table(spark, sf001, "forum_comment_batches")
    ids = [r.batch_id for r in batches.select("batch_id").orderBy("batch_id").collect()]
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    root = tempfile.mkdtemp(prefix="fieldlens-stream-")
    landing, out, cp = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    parts = [
        batches.where(f"batch_id < {cut1}"),
        batches.where(f"batch_id >= {cut1} AND batch_id < {cut2}"),
        batches.where(f"batch_id >= {cut2}"),
    ]
    for i, part in enumerate(parts):
        # A new file lands, then the ingest runs (a fresh query each time: a restart).
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        q = _start(spark, landing, out, cp)
        q.awaitTermination()
        assert q.exception() is None
    # Redeliver every file once more: nothing is added.
    batches.coalesce(1).write.parquet(os.path.join(landing, "redelivered"))
    q = _start(spark, landing, out, cp)
    q.awaitTermination()
    want = warehouse.forum_comments_load(spark, sf001)
    assert _rows(ingested_comments(spark, out)) == _rows(want)
    assert ingest_quarantine(spark, out).count() >= 1


def _start(spark, landing, out, cp):
    return start_comment_ingest(spark, landing + "/*", out, cp, max_files_per_trigger=1)


def test_stream_reads_a_folder_of_part_files(spark, sf001):
    tables = tempfile.mkdtemp(prefix="fieldlens-stream-")
    batches = read_table(spark, sf001, "forum_comment_batches")
    batches.repartition(3).write.parquet(os.path.join(tables, "forum_comment_batches.parquet"))
    got = warehouse.forum_comments_stream_ingest(spark, tables)
    assert got.count() == warehouse.forum_comments_load(spark, sf001).count()


def test_the_lowest_batch_id_counts_among_files_of_one_name(spark, tmp_path):
    # Made-up deliveries: one name with different contents, the later delivery stored first.
    rows = [(9, "a.json", '[{"comment_id": 99}]'), (2, "a.json", '[{"comment_id": 1}]'), (5, "a.json", '[{"comment_id": 50}]')]
    made = spark.createDataFrame(rows, "batch_id long, file_name string, payload string")
    made = made.selectExpr("batch_id", "file_name", "timestamp_ntz'2024-01-01' AS arrived_at", "payload")
    made.coalesce(1).write.parquet(str(tmp_path / "forum_comment_batches.parquet"))
    assert [r.comment_id for r in warehouse.forum_comments_stream_ingest(spark, str(tmp_path)).collect()] == [1]
