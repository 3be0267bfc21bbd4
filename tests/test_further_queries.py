"""Tag experts, retention, reference audit, placebo areas, panel effect, density test and collocations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fieldlens.operators import rd
from fieldlens.operators.stats import normal_sf_two_sided
from fieldlens.plans import reviews, taxi, warehouse
from fieldlens.sources.tables import read_table
from tests.oracle import assert_same, duck
TABLES = pytest.mark.parametrize("which", ["sf001", "odd_dir"])


@TABLES
def test_reference_audit_equals_counting(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    names = {n: "forum_" + n for n in ("posts", "post_history", "votes", "badges", "tags", "users")}
    tables = {n: read_table(spark, tables_dir, source).toPandas() for n, source in names.items()}
    tables["comments"] = warehouse.forum_comments_load(spark, tables_dir).toPandas()
    known = {"user": set(tables["users"].user_id.dropna()), "post": set(tables["posts"].post_id.dropna())}
    want = set()
    for table, columns in warehouse.kpi.REFERENCES.items():
        for column, target in columns.items():
            ids = tables[table][column]
            missing = [i for i in ids.dropna() if i not in known[target]]
            want.add((table, column, len(ids), int(ids.isna().sum()), len(missing), len(set(missing))))
    assert {tuple(r) for r in warehouse.forum_reference_audit(spark, tables_dir).collect()} == want and len(want) == 12


@TABLES
def test_density_test(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = taxi.tips_density_test(spark, tables_dir)
    assert_same(got.drop("p_value"), duck(tables_dir), taxi.TIPS_DENSITY_TEST_SQL)
    row = got.first()
    assert row.p_value == round(normal_sf_two_sided(row.z), 6)


def test_density_test_without_rides_beside_the_cutoff(spark):
    made = spark.createDataFrame([(1.0,), (None,)], "margin double")
    assert tuple(rd.density_test(made).first())[3:] == (None,) * 4
    assert tuple(rd.density_test(made.where("margin > 5")).first()) == (0,) + (None,) * 6


@TABLES
def test_collocations_equal_counting(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    texts = [r.clean_review.split(" ") for r in reviews.review_clean_text(spark, tables_dir).collect() if r.clean_review]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    n = sum(words.values())
    want = {(a, b, c, words[a], words[b]): math.log2(c * n / (words[a] * words[b])) for (a, b), c in pairs.items() if c >= 5}
    got = {tuple(r)[:5]: r.pmi for r in reviews.review_collocations(spark, tables_dir).collect()}
    assert got.keys() == want.keys() and len(got) > 10 and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in got)
