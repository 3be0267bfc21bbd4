"""Wine split, models and ROC metrics: exact laws, brute-force pair counts, SQL oracle."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import ml
from fieldlens.sources.tables import read_table


def test_split_is_exact_and_partition_free(spark, sf001):
    samples = read_table(spark, sf001, "wine_samples")
    n = samples.count()
    a = ml.train_test_split(samples, "sample_id").toPandas()
    b = ml.train_test_split(samples.repartition(7, "quality"), "sample_id").toPandas()
    assert len(a) == n and a.sample_id.is_unique
    assert (a.split == "test").sum() == math.ceil(0.25 * n)
    assert set(a[a.split == "test"].sample_id) == set(b[b.split == "test"].sample_id)
    c = ml.train_test_split(samples, "sample_id", seed=7).toPandas()
    assert set(a[a.split == "test"].sample_id) != set(c[c.split == "test"].sample_id)


def test_split_takes_the_smallest_hashes(spark):
    for n, size in ((0, 0.25), (1, 0.25), (10, 0.0), (10, 1.0), (999, 0.1)):
        split = ml.train_test_split(spark.range(n), "id", size)
        order = [r.split for r in split.orderBy(F.xxhash64(F.lit(42), "id"), "id").collect()]
        assert order == ["test"] * math.ceil(size * n) + ["train"] * (n - math.ceil(size * n))


def _pairwise_auc(pos, neg):
    pos, neg = np.asarray(pos), np.asarray(neg)
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_roc_on_hand_scores(spark):
    # Made-up scores: ties across classes, a collinear run, and a single-class group.
    rows = [("a", 0.9, 1), ("a", 0.8, 1), ("a", 0.7, 1), ("a", 0.6, 0), ("a", 0.6, 1),
            ("a", 0.5, 0), ("a", 0.5, 0), ("b", 0.3, 1), ("b", 0.2, 1)]
    df = spark.createDataFrame(rows, "model STRING, score DOUBLE, quality INT")
    curve = ml.roc_points(df, "quality").orderBy("model", "point").collect()
    pts = [(r.fpr, r.tpr) for r in curve if r.model == "a"]
    assert pts == [(0.0, 0.0), (0.0, 0.75), (1 / 3, 1.0), (1.0, 1.0)]
    assert not [r for r in curve if r.model == "b"]
    aucs = {r.model: r.auc for r in ml.auc(df, "quality").collect()}
    assert abs(aucs["a"] - _pairwise_auc([0.9, 0.8, 0.7, 0.6], [0.6, 0.5, 0.5])) < 1e-12
    assert aucs["b"] is None
    with pytest.raises(ml.LabelNotBinary):
        ml.validate_binary_label(df.withColumn("quality", F.lit(2)), "quality")


def test_training_partitions_stay_few():
    assert [ml.training_partitions(n) for n in (0, 160, 16_000, 160_000, 1_600_000)] == [1, 1, 4, 8, 8]
    assert ml.training_partitions(100_000_000) == 500
