"""Manifests against trees built in one piece. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture
def rows(spark):
    data = [(i, ["en", "de", None, "é", "", "en", "en"][i % 7], f"text {i % 50}", "clash", i) for i in range(83)]
    data += [(5, "en", None, "clash", 1), (5, "en", None, "clash", 1), (None, "en", "no id", None, None), (900, "alone", "x", None, None)]
    schema = "doc_id long, lang string, text string, tree string, place long"
    return spark.createDataFrame(data, schema).withColumn("leaf", merkle.record_digest([F.col("doc_id"), F.col("text")]))


@pytest.mark.parametrize("height", [1, 2, 10])
def test_roots_and_proofs(rows, height):
    got = merkle.manifest(rows, "lang", "doc_id", "leaf", height).withColumn("again", merkle.root_from(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == rows.count()
    parts = {}
    for r in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.leaf)):
        parts.setdefault(r.lang, []).append(r.leaf)
    subroots = {lang: tree(leaves) for lang, leaves in parts.items()}
    order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = tree([subroots[lang] for lang in order])
    assert all((r.subroot, r.root, r.again, r.tree) == (subroots[r.lang], root, root, r.tree) for r in got)


def test_a_changed_row_leads_elsewhere(rows):
    changed = merkle.record_digest([F.col("doc_id"), F.concat("text", F.lit("."))])
    proven = merkle.manifest(rows.withColumn("now", changed), "lang", "doc_id", "leaf")
    same = proven.select("text", (merkle.root_from(F.col("now"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert all(r.same == (r.text is None) for r in same)


def test_records_are_told_apart(spark):
    made = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), ("", "ab"), ("-", None), (None, "-"), ("1:a", None)], "x string, y string")
    assert made.select(merkle.record_digest([F.col("x"), F.col("y")])).distinct().count() == 7
    one = spark.createDataFrame([(7, "é")], "x long, y string").select(merkle.record_digest([F.col("x"), F.col("y")])).first()[0]
    assert one == digest("1:7", "2:é")


def test_no_rows(rows):
    assert merkle.manifest(rows.where("doc_id < 0"), "lang", "doc_id", "leaf").count() == 0


def test_one_row_is_its_own_root(rows):
    got = merkle.manifest(rows.where("doc_id = 900"), "lang", "doc_id", "leaf").first()
    assert got.leaf == got.subroot == got.root and got.proof == []
