"""Regression-discontinuity queries over taxi rides: does the tip share jump at a fare of 15?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import rd, rd_robust
from fieldlens.session import new_run_dir
from fieldlens.sources.tables import read_table

CUTOFF = 15.0


def _prepared(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    return rd.prepare(read_table(spark, tables_dir, "taxi_rides"), cutoff)


def tips_rd_prepare(spark: SparkSession, tables_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Every ride with tip share and margin from the cutoff."""
    return _prepared(spark, tables_dir, cutoff)


TIPS_RD_PREPARE_SQL = """
SELECT ride_id, fare, tip, CASE WHEN fare <> 0 THEN tip / fare END AS tip_pct, fare - 15 AS margin
FROM taxi_rides
"""


def tips_rd_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip share per distinct margin."""
    return rd.collapse(_prepared(spark, tables_dir))


TIPS_RD_COLLAPSE_SQL = """
SELECT fare - 15 AS margin, avg(CASE WHEN fare <> 0 THEN tip / fare END) AS tip_pct
FROM taxi_rides WHERE fare IS NOT NULL GROUP BY 1
"""


def tips_rd_binned(spark: SparkSession, tables_dir: str, width: float = 1.0, limit: float = 10.0) -> DataFrame:
    """Collapsed points floored to unit bins within the band around the cutoff."""
    return rd.binned(rd.collapse(_prepared(spark, tables_dir)), width, limit)


TIPS_RD_BINNED_SQL = f"""
SELECT margin, floor(margin / 1.0) * 1.0 AS margin_r, tip_pct
FROM ({TIPS_RD_COLLAPSE_SQL})
WHERE abs(floor(margin / 1.0) * 1.0) < 10
"""


def tips_rd_side_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line fits of tip share on binned margin, per side."""
    return rd.side_trends(rd.binned(rd.collapse(_prepared(spark, tables_dir))))


TIPS_RD_SIDE_TRENDS_SQL = f"""
SELECT CASE WHEN margin_r < 0 THEN 'left' ELSE 'right' END AS side, count(*)::BIGINT AS n,
       CASE WHEN count(DISTINCT margin_r) >= 2 THEN regr_slope(tip_pct, margin_r) END AS slope,
       CASE WHEN count(DISTINCT margin_r) >= 2 THEN regr_intercept(tip_pct, margin_r) END AS intercept
FROM ({TIPS_RD_BINNED_SQL}) WHERE tip_pct IS NOT NULL
GROUP BY 1
"""


def tips_fare_density(
    spark: SparkSession, tables_dir: str, lo: float = -15.0, hi: float = 30.0, bins: int = 61
) -> DataFrame:
    """Histogram of ride margins around the cutoff."""
    return rd.density(_prepared(spark, tables_dir), lo, hi, bins)


TIPS_FARE_DENSITY_SQL = """
WITH m AS (SELECT fare - 15 AS x FROM taxi_rides WHERE fare IS NOT NULL AND fare - 15 BETWEEN -15 AND 30),
g AS (SELECT i::INTEGER AS bin, -15 + i * (45.0::DOUBLE / 61) AS lo, -15 + (i + 1) * (45.0::DOUBLE / 61) AS hi
      FROM range(61) t(i)),
a AS (SELECT CASE WHEN x = 30 THEN 60 ELSE (SELECT max(bin) FROM g WHERE g.lo <= m.x) END AS bin FROM m)
SELECT g.bin, g.lo AS bin_low, g.hi AS bin_high, count(a.bin)::BIGINT AS rides
FROM g LEFT JOIN a ON a.bin = g.bin GROUP BY 1, 2, 3
"""


def tips_rd_estimate_fixed_bandwidth(spark: SparkSession, tables_dir: str, h: float = 5.0) -> DataFrame:
    """Local linear jump at the cutoff for a fixed bandwidth."""
    return rd.local_linear_fixed(rd.collapse(_prepared(spark, tables_dir)), h)


TIPS_RD_ESTIMATE_FIXED_BANDWIDTH_SQL = f"""
WITH p AS (SELECT margin AS x, tip_pct AS y, greatest(0, 1 - abs(margin) / 5.0) AS w
           FROM ({TIPS_RD_COLLAPSE_SQL}) WHERE tip_pct IS NOT NULL),
s AS (SELECT x >= 0 AS r, count(*) AS n, sum(w) AS s0, sum(w * x) AS s1, sum(w * x * x) AS s2,
             sum(w * y) AS t0, sum(w * x * y) AS t1 FROM p WHERE w > 0 GROUP BY 1),
i AS (SELECT r, n, (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1) AS a FROM s)
SELECT 5.0::DOUBLE AS h, l.n::BIGINT AS n_left, rr.n::BIGINT AS n_right, l.a AS intercept_left,
       rr.a AS intercept_right, rr.a - l.a AS estimate
FROM i l, i rr WHERE NOT l.r AND rr.r
"""


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd_robust.side_points(rd.collapse(_prepared(spark, tables_dir)))


def tips_rd_bandwidth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pilot, preliminary (d), bias (b) and estimation (h) bandwidths, one row."""
    bws = rd_robust.select_bandwidths(_points(spark, tables_dir))
    return spark.createDataFrame(
        [(bws.h, bws.b, bws.pilot, bws.d, bws.n_left, bws.n_right)],
        "h DOUBLE, b DOUBLE, pilot_bw DOUBLE, d_bw DOUBLE, n_left BIGINT, n_right BIGINT",
    )


def tips_rd_robust_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional, bias-corrected and robust jump estimates at the data-driven h, b."""
    return rd_robust.robust_estimate(spark, _points(spark, tables_dir))


def taxi_tip_rd_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole discontinuity job.

    Writes, under ``out_dir``: collapsed points, binned scatter data, side trends,
    the fare-margin histogram, the fixed-bandwidth fit and the robust table. Returns
    one summary row: bandwidths, conventional and robust estimates with the robust
    standard error, p-value and interval, the fixed-bandwidth estimate, point counts
    and the ride counts of the histogram bins just below and at the cutoff (bunching).
    """
    out = out_dir or new_run_dir(spark, "taxi_tip_rd_study")
    prepared = _prepared(spark, tables_dir)
    rd.collapse(prepared).write.mode("overwrite").parquet(f"{out}/collapsed")
    collapsed = spark.read.parquet(f"{out}/collapsed")
    binned = rd.binned(collapsed)
    binned.write.mode("overwrite").parquet(f"{out}/binned")
    rd.side_trends(binned).write.mode("overwrite").parquet(f"{out}/side_trends")
    density = rd.density(prepared)
    density.write.mode("overwrite").parquet(f"{out}/fare_density")
    fixed = rd.local_linear_fixed(collapsed)
    fixed.write.mode("overwrite").parquet(f"{out}/fixed_bandwidth")
    table = rd_robust.robust_estimate(spark, rd_robust.side_points(collapsed))
    table.write.mode("overwrite").parquet(f"{out}/robust")
    rows = {r.method: r for r in spark.read.parquet(f"{out}/robust").collect()}
    fx = spark.read.parquet(f"{out}/fixed_bandwidth").collect()[0]
    dens = {r.bin: r.rides for r in spark.read.parquet(f"{out}/fare_density").collect()}
    conv, rob = rows["Conventional"], rows["Robust"]
    return spark.createDataFrame(
        [(
            conv.h, conv.b, conv.estimate, conv.std_err, rob.estimate, rob.std_err, rob.p_value,
            rob.ci_low, rob.ci_high, fx.estimate, conv.n_h_left, conv.n_h_right,
            dens.get(19, 0), dens.get(20, 0),
        )],
        "h DOUBLE, b DOUBLE, conventional_estimate DOUBLE, conventional_std_err DOUBLE, "
        "robust_estimate DOUBLE, robust_std_err DOUBLE, robust_p_value DOUBLE, robust_ci_low DOUBLE, "
        "robust_ci_high DOUBLE, fixed_h5_estimate DOUBLE, n_h_left BIGINT, n_h_right BIGINT, "
        "rides_bin_below_cutoff BIGINT, rides_bin_at_cutoff BIGINT",
    )


PLACEBO_OFFSETS = (-5.0, -2.5, 0.0, 2.5, 5.0)


def tips_rd_placebo_cutoffs(spark: SparkSession, tables_dir: str, h: float = 5.0) -> DataFrame:
    """The fixed-bandwidth jump at fares of 10, 12.5, 15 (the real cutoff), 17.5 and 20."""
    out = rd.placebo_cutoffs(rd.collapse(_prepared(spark, tables_dir)), PLACEBO_OFFSETS, h)
    return out.select(
        (F.col("offset") + F.lit(CUTOFF)).alias("cutoff"), "n_left", "n_right",
        "intercept_left", "intercept_right", "estimate",
    )


TIPS_RD_PLACEBO_CUTOFFS_SQL = f"""
WITH p AS (SELECT margin, tip_pct FROM ({TIPS_RD_COLLAPSE_SQL}) WHERE tip_pct IS NOT NULL),
q AS (SELECT o.off, margin - o.off AS x, tip_pct AS y, greatest(0, 1 - abs(margin - o.off) / 5.0) AS w
      FROM p CROSS JOIN (VALUES (-5.0::DOUBLE), (-2.5), (0.0), (2.5), (5.0)) o(off)
      WHERE o.off = 0 OR (o.off < 0 AND margin < 0) OR (o.off > 0 AND margin >= 0)),
s AS (SELECT off, x >= 0 AS r, count(*) AS n, count(DISTINCT x) AS d, sum(w) AS s0, sum(w * x) AS s1,
             sum(w * x * x) AS s2, sum(w * y) AS t0, sum(w * x * y) AS t1 FROM q WHERE w > 0 GROUP BY 1, 2),
i AS (SELECT off, r, n, CASE WHEN d >= 2 THEN (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1) END AS a FROM s)
SELECT l.off + 15 AS cutoff, l.n::BIGINT AS n_left, rr.n::BIGINT AS n_right, l.a AS intercept_left,
       rr.a AS intercept_right, rr.a - l.a AS estimate
FROM i l JOIN i rr ON l.off = rr.off AND NOT l.r AND rr.r
"""


def tips_density_test(spark: SparkSession, tables_dir: str, width: float = 0.25, h: float = 5.0) -> DataFrame:
    """Whether the density of fares jumps at the cutoff, as it does where fares are steered."""
    return rd.density_test(_prepared(spark, tables_dir), width, h)


# All but the p-value, which needs the normal distribution.
_DENSITY_SIDE_SQL = """(sum(w * x * x) * sum(w * y) - sum(w * x) * sum(w * x * y)) / (sum(w) * sum(w * x * x) - sum(w * x) ^ 2)"""
TIPS_DENSITY_TEST_SQL = f"""
WITH m AS (SELECT fare - 15 AS m FROM taxi_rides WHERE fare IS NOT NULL),
t AS (SELECT count(*) AS n FROM m),
b AS (SELECT j, 0.25 * (j + 0.5) AS x, greatest(0, 1 - abs(0.25 * (j + 0.5)) / 5) AS w,
             coalesce(c, 0) / (t.n * 0.25) AS y
      FROM range(-20, 20) r(j) CROSS JOIN t LEFT JOIN (SELECT floor(m / 0.25) AS j, count(*) AS c FROM m GROUP BY 1) USING (j)),
d AS (SELECT (SELECT n FROM t) AS n, (SELECT {_DENSITY_SIDE_SQL} FROM b WHERE j < 0) AS l, (SELECT {_DENSITY_SIDE_SQL} FROM b WHERE j >= 0) AS r),
z AS (SELECT *, ln(r) - ln(l) AS jump, sqrt(4.8 / (n * 5) * (1 / l + 1 / r)) AS se FROM d)
SELECT n, l::DOUBLE AS density_left, r::DOUBLE AS density_right, jump AS log_jump, se AS std_err, jump / se AS z
FROM z
"""
