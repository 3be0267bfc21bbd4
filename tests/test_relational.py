"""Distributed running sums, row numbers, histogram and crosstab against pandas/numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldlens.operators.relational import crosstab, global_row_number, histogram, ranked_top, running_totals


def _frame(spark, n=2000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c", None], n),
        "k": rng.permutation(n).astype("int64"),
        "v": rng.integers(-5, 50, n).astype("int64"),
    })
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g STRING, k BIGINT, v BIGINT")


def test_running_totals_match_pandas(spark):
    pdf, df = _frame(spark)
    got = running_totals(df.repartition(5), ["g"], [F.col("k")], ["v"], slices=7).toPandas()
    pdf = pdf.copy()
    pdf["g2"] = pdf.g.fillna("<null>")
    pdf = pdf.sort_values(["g2", "k"])
    pdf["want"] = pdf.groupby("g2").v.cumsum()
    merged = got.assign(g2=got.g.fillna("<null>")).merge(pdf, on=["g2", "k"])
    assert len(merged) == len(pdf)
    assert (merged.cum_v == merged.want).all()


def test_descending_row_numbers(spark):
    pdf, df = _frame(spark)
    got = global_row_number(df, [F.col("k").desc()], name="rn").toPandas()
    assert sorted(got.rn) == list(range(1, len(pdf) + 1))
    assert (got.sort_values("k", ascending=False).rn.values == np.arange(1, len(pdf) + 1)).all()


def test_histogram_edges_and_empty_bins(spark):
    vals = [-15.0, -15.0 + 45 / 61, 0.0, 29.999, 30.0, 30.5, None, -20.0]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    h = {r["bin"]: r["count"] for r in histogram(df, "x", -15.0, 30.0, 61).collect()}
    want, _ = np.histogram([v for v in vals if v is not None], bins=61, range=(-15, 30))
    assert [h[i] for i in range(61)] == list(want)


def test_crosstab_and_top(spark):
    df = spark.createDataFrame([("r1", "x"), ("r1", "y"), ("r2", "x"), ("r2", "x")], "row STRING, col STRING")
    got = {r.row: (r.x, r.y, r.z) for r in crosstab(df, "row", "col", ["x", "y", "z"]).collect()}
    assert got == {"r1": (1, 1, 0), "r2": (2, 0, 0)}
    top = ranked_top(df.groupBy("row").count(), [F.col("count").desc(), F.col("row")], 1).collect()
    assert top[0]["rank"] == 1 and top[0]["row"] in ("r1", "r2")
