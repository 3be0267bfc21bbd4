"""File sources: inferred-schema CSV, JSON array files and landing listings."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from fieldlens.plans.intake import intake_files
from fieldlens.session import MissingInputError
from fieldlens.sources.comments import read_json_array_files, typed_comments
from fieldlens.sources.delimited import read_csv_inferred, write_delimited
from fieldlens.sources.landing import list_landed_files
from fieldlens.sources.tables import read_table


def test_inferred_csv_and_missing_file(spark):
    # Made-up ride extract for the test.
    folder = tempfile.mkdtemp(prefix="fieldlens-csv-")
    path = os.path.join(folder, "tips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("fare,tip\n14.5,2.0\n15,3.25\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"fare": "double", "tip": "double"}
    assert df.count() == 2
    with pytest.raises(MissingInputError):
        read_csv_inferred(spark, os.path.join(folder, "absent.csv"))
    with pytest.raises(MissingInputError):
        read_table(spark, folder, "absent")


def test_types_come_from_all_values(spark):
    # Made-up rows: codes beyond 64 bits, a number followed by a newline, dates, and no values at all.
    rows = [("1", "12345678901234567890", "1e3", "7\n", "2020-01-01", None, "-4", ' "a", b '),
            (None, "2", "-.5", "7", None, None, "+5", "true")]
    folder = tempfile.mkdtemp(prefix="fieldlens-csv-")
    names = ["whole", "long", "number", "line", "date", "none", "signed", "a.b c"]
    write_delimited(spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)), f"{folder}/t")
    df = read_csv_inferred(spark, f"{folder}/t")
    assert [t for _, t in df.dtypes] == ["bigint", "decimal(38,0)", "double", "string", "string", "string", "bigint", "string"]
    got = {tuple(r) for r in df.collect()}
    assert got == {(1, 12345678901234567890, 1000.0, "7\n", "2020-01-01", None, -4, ' "a", b '), (None, 2, -0.5, "7", None, None, 5, "true")}
    with pytest.raises(MissingInputError, match="absent"):
        intake_files(spark, folder, ["t", "absent"], f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")


def test_json_array_files_and_listing(spark):
    # Made-up landed comment files: one with two comments, one empty array.
    folder = tempfile.mkdtemp(prefix="fieldlens-json-")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        json.dump([{"comment_id": 1, "score": "2", "text": "ok"}, {"comment_id": 2, "score": 2.5}], f)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as f:
        f.write("[]")
    rows = typed_comments(read_json_array_files(spark, folder)).collect()
    assert sorted((r.comment_id, r.score) for r in rows) == [(1, 2), (2, 3)]
    listed = {os.path.basename(r.path): r.bytes for r in list_landed_files(spark, folder).collect()}
    assert listed["b.json"] == 2 and set(listed) == {"a.json", "b.json"}
