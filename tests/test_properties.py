"""Property tests: distributed ordering helpers agree with pandas on random inputs,
whatever the partitioning and number of slices."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldlens.operators.relational import global_row_number, running_totals

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5), slices=st.integers(1, 6))
def test_running_totals_any_partitioning(spark, data, parts, slices):
    pdf = pd.DataFrame([(g, i, v) for i, (g, v) in enumerate(data)], columns=["g", "k", "v"])
    df = spark.createDataFrame([tuple(r) for r in pdf.itertuples(index=False)], "g STRING, k BIGINT, v BIGINT")
    got = running_totals(df.repartition(parts), ["g"], [F.col("k")], ["v"], slices=slices).toPandas()
    pdf["g2"] = pdf.g.fillna("~")
    pdf = pdf.sort_values(["g2", "k"])
    pdf["want"] = pdf.groupby("g2").v.cumsum()
    merged = got.assign(g2=got.g.fillna("~")).merge(pdf, on=["g2", "k"])
    assert len(merged) == len(pdf) and (merged.cum_v == merged.want).all()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=80, unique=True), parts=st.integers(1, 4))
def test_row_numbers_are_a_permutation_in_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT").repartition(parts)
    got = sorted((r.k, r.row_number) for r in global_row_number(df, [F.col("k")]).collect())
    assert [rn for _, rn in got] == list(range(1, len(keys) + 1))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(
    st.floats(-20, 35, allow_nan=False),
    st.integers(0, 61).map(lambda i: -15.0 + i * (45.0 / 61)),  # values sitting on bin edges
), min_size=1, max_size=200))
def test_histogram_matches_numpy(spark, values):
    import numpy as np

    from fieldlens.operators.relational import histogram

    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    got = {r["bin"]: r["count"] for r in histogram(df, "x", -15.0, 30.0, 61).collect()}
    want, _ = np.histogram(values, bins=61, range=(-15.0, 30.0))
    assert [got[i] for i in range(61)] == list(want)
