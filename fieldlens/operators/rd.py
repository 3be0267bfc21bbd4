"""Sharp regression discontinuity of tip share on the fare margin around a cutoff.

The discontinuity is fitted to per-margin means (one point per distinct fare
margin), which ``collapse`` builds with one partially-aggregated shuffle. Local fits
are closed-form weighted least squares from per-side kernel-weighted moments.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import floor_bin, safe_ratio, within_band
from fieldlens.operators.relational import histogram
from fieldlens.operators.stats import normal_sf_two_sided


def prepare(rides: DataFrame, cutoff: float = 15.0) -> DataFrame:
    """Every ride with tip_pct = tip / fare (NULL for a zero or missing fare) and margin."""
    return rides.select(
        "ride_id",
        "fare",
        "tip",
        safe_ratio(F.col("tip"), F.col("fare")).alias("tip_pct"),
        (F.col("fare") - F.lit(cutoff)).alias("margin"),
    )


def collapse(prepared: DataFrame) -> DataFrame:
    """Mean tip_pct per exact margin value (NULL margins left out)."""
    return (
        prepared.where(F.col("margin").isNotNull())
        .groupBy("margin")
        .agg(F.avg("tip_pct").alias("tip_pct"))
    )


def binned(collapsed: DataFrame, width: float = 1.0, limit: float = 10.0) -> DataFrame:
    """Collapsed points with margin floored to ``width`` bins, kept where |margin_r| < limit."""
    with_bin = collapsed.select("margin", floor_bin(F.col("margin"), width).cast("double").alias("margin_r"), "tip_pct")
    return with_bin.where(within_band(F.col("margin_r"), limit))


def side_trends(binned_points: DataFrame) -> DataFrame:
    """Unweighted straight line per side of the cutoff over the binned points."""
    pts = binned_points.where(F.col("tip_pct").isNotNull())
    side = F.when(F.col("margin_r") < 0, F.lit("left")).otherwise(F.lit("right"))
    agg = pts.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("margin_r").alias("_distinct_x"),
        F.regr_slope("tip_pct", "margin_r").alias("slope"),
        F.regr_intercept("tip_pct", "margin_r").alias("intercept"),
    )
    enough = F.col("_distinct_x") >= 2
    return agg.select(
        "side",
        F.col("n").cast("bigint").alias("n"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
    )


def density(prepared: DataFrame, lo: float = -15.0, hi: float = 30.0, bins: int = 61) -> DataFrame:
    """Histogram of raw ride margins (repeats included) to reveal bunching."""
    return histogram(prepared, "margin", lo, hi, bins, count_name="rides")


def triangular_weight(x: Column, h: float) -> Column:
    """Triangular kernel weight max(0, 1 - |x|/h)."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(x) / F.lit(h))


def local_linear_fixed(collapsed: DataFrame, h: float = 5.0) -> DataFrame:
    """Intercepts of triangular-kernel weighted linear fits on each side at bandwidth h.

    Left is x < 0, right x >= 0; only points with positive weight enter. A side with
    fewer than two distinct x values fails when the result is evaluated.
    """
    if h <= 0:
        raise ValueError("bandwidth h must be positive")
    x, y = F.col("margin"), F.col("tip_pct")
    w = triangular_weight(x, h)
    pts = collapsed.where(y.isNotNull()).select(x.alias("x"), y.alias("y"), w.alias("w")).where("w > 0")
    right = F.col("x") >= 0

    def side_sums(cond: Column, tag: str) -> list[Column]:
        def s(expr: Column) -> Column:
            return F.sum(F.when(cond, expr)).alias(f"{tag}_{len(sums)}")

        sums: list[Column] = []
        for expr in (F.col("w"), F.col("w") * F.col("x"), F.col("w") * F.col("x") * F.col("x"),
                     F.col("w") * F.col("y"), F.col("w") * F.col("x") * F.col("y")):
            sums.append(s(expr))
        sums.append(F.count_if(cond).alias(f"{tag}_n"))
        sums.append(F.count_distinct(F.when(cond, F.col("x"))).alias(f"{tag}_d"))
        return sums

    agg = pts.agg(*side_sums(~right, "l"), *side_sums(right, "r"))

    def intercept(tag: str) -> Column:
        s0, s1, s2, t0, t1 = (F.col(f"{tag}_{i}") for i in range(5))
        a = (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1)
        side = "left" if tag == "l" else "right"
        return F.when(F.col(f"{tag}_d") >= 2, a).otherwise(
            F.raise_error(F.lit(f"the {side} side has fewer than 2 distinct margins within the bandwidth"))
        )

    return agg.select(
        F.lit(float(h)).alias("h"),
        F.col("l_n").cast("bigint").alias("n_left"),
        F.col("r_n").cast("bigint").alias("n_right"),
        intercept("l").alias("intercept_left"),
        intercept("r").alias("intercept_right"),
    ).withColumn("estimate", F.col("intercept_right") - F.col("intercept_left"))


def placebo_cutoffs(collapsed: DataFrame, shifts: tuple[float, ...], h: float = 5.0) -> DataFrame:
    """Fixed-bandwidth local linear jump at the true cutoff (shift 0) and at placebo
    cutoffs ``shift`` away from it, in one aggregation over all cutoffs.

    A placebo uses only points on its own side of the true cutoff, so that the true jump
    cannot show up in it.

    A side with fewer than two distinct margins inside the bandwidth gives NULL.
    """
    pts = collapsed.where(F.col("tip_pct").isNotNull()).select(
        F.explode(F.array(*[F.lit(float(s)) for s in shifts])).alias("shift"), "margin", "tip_pct"
    )
    shift, margin = F.col("shift"), F.col("margin")
    pts = pts.where((shift == 0) | ((shift < 0) & (margin < 0)) | ((shift > 0) & (margin >= 0)))
    x = F.col("margin") - F.col("shift")
    w = triangular_weight(x, h)
    pts = pts.select("shift", x.alias("x"), F.col("tip_pct").alias("y"), w.alias("w")).where("w > 0")
    sums = pts.groupBy("shift", (F.col("x") >= 0).alias("right")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("d"),
        F.sum("w").alias("s0"), F.sum(F.col("w") * F.col("x")).alias("s1"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("s2"),
        F.sum(F.col("w") * F.col("y")).alias("t0"), F.sum(F.col("w") * F.col("x") * F.col("y")).alias("t1"),
    )
    a = F.when(F.col("d") >= 2, (F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1"))
               / (F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")))
    per_side = sums.select("shift", "right", "n", a.alias("a"))
    left = per_side.where(~F.col("right")).select("shift", F.col("n").alias("n_left"), F.col("a").alias("intercept_left"))
    right = per_side.where(F.col("right")).select("shift", F.col("n").alias("n_right"), F.col("a").alias("intercept_right"))
    return left.join(right, "shift", "full").select(
        F.col("shift").alias("offset"),
        F.coalesce(F.col("n_left"), F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce(F.col("n_right"), F.lit(0)).cast("bigint").alias("n_right"),
        "intercept_left", "intercept_right",
        (F.col("intercept_right") - F.col("intercept_left")).alias("estimate"),
    )


def density_test(prepared: DataFrame, width: float = 0.25, h: float = 5.0) -> DataFrame:
    """Whether the density of margins jumps at 0: straight lines fitted to bin heights on each side.

    The bins within the bandwidth, at most 2 h / width + 2 of them, are all that leaves the
    executors. Empty ones count as height 0.
    """
    if width <= 0 or h <= 0:
        raise ValueError("bin width and bandwidth must be positive")
    x, guess = F.col("margin"), F.floor(F.col("margin") / width)
    # Division can round across an edge; the product decides.
    at = F.when(x < guess * F.lit(width), guess - 1).when(x >= (guess + 1) * F.lit(width), guess + 1).otherwise(guess)
    reach = math.ceil(h / width)
    near = F.when((x >= -h - width) & (x <= h + width), at)
    counts = {r["bin"]: r["n"] for r in prepared.where(x.isNotNull()).groupBy(near.alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())

    def at_cutoff(bins: range) -> float:
        middle = width * (np.array(bins) + 0.5)
        weight = np.sqrt(np.maximum(0, 1 - np.abs(middle) / h))
        if (weight > 0).sum() < 2:
            raise ValueError("each side needs two bins within the bandwidth")
        heights = np.array([counts.get(b, 0) for b in bins]) / (n * width)
        return float(np.linalg.lstsq(np.column_stack([weight, weight * middle]), weight * heights, rcond=None)[0][0])

    left, right = (at_cutoff(range(-reach, 0)), at_cutoff(range(reach))) if n else (None, None)
    tested = (None,) * 4
    if n and left > 0 and right > 0:
        jump, error = math.log(right) - math.log(left), math.sqrt(4.8 / (n * h) * (1 / left + 1 / right))
        tested = (jump, error, jump / error, round(normal_sf_two_sided(jump / error), 6))
    return prepared.sparkSession.createDataFrame(
        [(n, left, right, *tested)],
        "n BIGINT, density_left DOUBLE, density_right DOUBLE, log_jump DOUBLE, std_err DOUBLE, z DOUBLE, p_value DOUBLE",
    )
