"""Comment files that a single VARIANT cannot hold, and loads that stop half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fieldlens.plans import warehouse
from fieldlens.sources import comments as cm

# Payloads made up for these tests.
PAYLOADS = {
    "plain.json": '[{"comment_id": 1, "text": "a"}]',
    "repeated-key.json": '[{"comment_id": 2, "text": "b"}, {"comment_id": 3, "score": 1, "score": 2}, null, "x"]',
    "empty.json": "[]",
    "cut.json": '[{"comment_id": 4}, {"comment',
    "object.json": '{"comment_id": 6}',
    "nothing.json": None,
}


@pytest.fixture
def deliveries(spark):
    rows = [(i, name, payload) for i, (name, payload) in enumerate(PAYLOADS.items())]
    frame = spark.createDataFrame(rows, "batch_id long, file_name string, payload string")
    return frame.withColumn("arrived_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_one_bad_element_does_not_lose_its_file(deliveries):
    parsed = cm.parse_payloads(deliveries)
    found = cm.typed_comments(cm.raw_comments(parsed)).select("comment_id", "score").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, None), (2, None), (3, 2), (None, None), (None, None)], key=str)
    assert {r.file_name for r in cm.quarantined(parsed).collect()} == {"cut.json", "object.json", "nothing.json"}


def test_only_a_single_json_array_is_loaded(spark):
    # Made up: text, keys and arrays beside the array, and looser notations than JSON.
    refused = [
        '[{"comment_id": 1}] trailing', '[{"comment_id": 1}], "x": 2', '[1]],"f":[2', '[1]],"file":[[2]', "[1],[2]", "[1] [2]", "",
        " ", "null", '"[]"', "5", "[1,]", "[{'comment_id': 1}]", '[{"comment_id": NaN}]', '[{"a": 1, "a": 2}] x', '[{"a": 1, "a": 2}], []',
    ]
    loaded = [" [ ] ", '\n[{"comment_id": 1}]\n']
    rows = [(i, text) for i, text in enumerate(refused + loaded)]
    parsed = cm.parse_payloads(spark.createDataFrame(rows, "batch_id long, payload string")).where("elements IS NOT NULL")
    assert {r.payload for r in parsed.select("payload").collect()} == set(loaded)


def test_a_string_that_looks_like_a_comment_has_no_fields(spark):
    # Made up; the repeated key makes the file take the second way of parsing.
    strings = r'"{\"comment_id\": 5}", "\u007b\"comment_id\": 6}", " {\"comment_id\": 7}"'
    files = [(1, "plain", f"[{strings}]"), (2, "split", f'[{strings}, {{"comment_id": 8, "text": "\\"{{", "text": "\\"{{b"}}]')]
    parsed = cm.parse_payloads(spark.createDataFrame(files, "batch_id long, file_name string, payload string"))
    found = cm.typed_comments(cm.raw_comments(parsed)).select("comment_id", "text").collect()
    assert len(found) == 7 and [tuple(r) for r in found if r.comment_id or r.text] == [(8, '"{b')]


def test_an_array_above_the_variant_limit_loads(spark, tmp_path):
    element = F.concat(F.lit('{"comment_id": 7, "text": "'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}'))
    payload = F.concat(F.lit("["), F.array_join(F.array_repeat(element, 140), ","), F.lit("]"))
    made = spark.range(1).select(F.lit("large.json").alias("file_name"), F.col("id").alias("batch_id"), payload.alias("payload"))
    made.write.parquet(str(tmp_path / "files"))  # read back, or the optimizer would parse the constant itself
    files = spark.read.parquet(str(tmp_path / "files"))
    found = cm.typed_comments(cm.raw_comments(cm.parse_payloads(files)))
    assert found.agg(F.count("comment_id"), F.sum(F.length("text"))).first()[:] == (140, 140_000_000)


def test_a_stopped_load_repeats_nothing(spark, deliveries, monkeypatch):
    db = warehouse.new_database(spark, "stopped_load")
    insert = DataFrameWriter.insertInto

    def stop_at_the_ledger(self, table, *args):
        if table.endswith("comment_files_loaded"):
            raise OSError("stopped")
        insert(self, table, *args)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "insertInto", stop_at_the_ledger)
        with pytest.raises(OSError):
            warehouse.load_comments(spark, db, deliveries)
    view = warehouse.load_comments(spark, db, deliveries)
    assert spark.table(view).count() == 5
    assert spark.table(f"{db}.comment_quarantine").count() == 3
