"""Scalar column helpers on hand-made edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldlens.functions import columns as c


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [(-0.5, "1", 0.0, 2.0), (-9.0, "4", -1.0, 0.0), (9.99, None, 5.0, None), (10.0, "x", None, 4.0)],
        "x DOUBLE, code STRING, v DOUBLE, d DOUBLE",
    )
    rows = df.select(
        c.floor_bin(F.col("x"), 1.0).alias("bin"),
        c.within_band(c.floor_bin(F.col("x"), 1.0), 10.0).alias("band"),
        c.decode_badge_class(F.col("code")).alias("cls"),
        c.safe_log(F.col("v")).alias("lg"),
        c.safe_ratio(F.col("v"), F.col("d")).alias("ratio"),
        c.indicator(F.col("v") > 0).alias("pos"),
    ).collect()
    assert [r.bin for r in rows] == [-1.0, -9.0, 9.0, 10.0]
    assert [r.band for r in rows] == [True, True, True, False]
    assert [r.cls for r in rows] == ["Gold", "Unknown", "Unknown", "Unknown"]
    assert rows[0].lg is None and rows[1].lg is None and abs(rows[2].lg - 1.6094379124341003) < 1e-12
    assert rows[0].ratio == 0.0 and rows[1].ratio is None and rows[2].ratio is None
    assert [r.pos for r in rows] == [0, 0, 1, 0]


def test_year_boundaries_count_calendar_years(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 12, 31, 23, 59), dt.datetime(2017, 1, 1, 0, 1)),
         (dt.datetime(2016, 1, 1), dt.datetime(2016, 12, 31)), (None, dt.datetime(2020, 1, 1))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    got = [r[0] for r in df.select(c.year_boundary_diff(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 0, None]
