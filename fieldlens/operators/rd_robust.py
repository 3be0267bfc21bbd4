"""Data-driven bandwidths and robust inference for a sharp regression discontinuity.

After Calonico, Cattaneo and Titiunik (2014), with a triangular kernel: a straight line on
each side of the cutoff gives the jump, a quadratic its leading bias, and a point's squared
residual comes from its nearest neighbours.

Every fitted coefficient is a weighted sum of the outcomes. A point's weight is its kernel
weight times a polynomial in x, whose coefficients follow from sums of powers of x. So each
bandwidth takes one aggregation; polynomials, biases and variances are made from its sums on
the driver. The points are written once, with their neighbours, and the source is not
scanned again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import stats
from fieldlens.operators.relational import global_row_number, materialize

NEIGHBOURS = 3
PILOT_CONSTANT = 2.576  # rule of thumb for the triangular kernel
SIDES = ("left", "right")
LINE, QUADRATIC = 1, 2


def side_points(collapsed: DataFrame, x: str = "margin", y: str = "tip_pct", cutoff: float = 0.0) -> DataFrame:
    """(side, x, y) with x centred on the cutoff; left is x < 0."""
    pts = collapsed.where(F.col(y).isNotNull() & F.col(x).isNotNull()).select(
        (F.col(x) - F.lit(cutoff)).alias("x"), F.col(y).cast("double").alias("y")
    )
    return pts.withColumn("side", F.when(F.col("x") < 0, F.lit("left")).otherwise(F.lit("right")))


def with_neighbours(points: DataFrame) -> DataFrame:
    """The points with ``near``: the (x, y) of up to 3 points before and after them on their side.

    Points are ranked within their side, and each is sent to the ranks around its own.
    """
    ranked = global_row_number(points, [F.col("x"), F.col("y")], partition_by=["side"], name="r")
    around = F.array(*[F.col("r") + i for i in range(-NEIGHBOURS, NEIGHBOURS + 1) if i])
    sent = ranked.select("side", F.explode(around).alias("r"), F.struct("x", "y").alias("other"))
    near = sent.groupBy("side", "r").agg(F.collect_list("other").alias("near"))
    return materialize(ranked.join(near, ["side", "r"], "left").select("side", "x", "y", F.coalesce("near", F.array()).alias("near")))


def with_residuals(points: DataFrame, h: float) -> DataFrame:
    """Points within ``h`` of the cutoff, with ``res``: how far y is from that of the nearest neighbours.

    These are all neighbours within ``h`` that are no further away than the third nearest. The
    factor makes the expected square that of a single error.
    """
    def distance(n: Column) -> Column:
        return F.abs(n["x"] - F.col("x"))

    within = points.where(F.abs("x") < h).withColumn("near", F.filter("near", lambda n: F.abs(n["x"]) < h))
    third = F.get(F.array_sort(F.transform("near", distance)), F.least(F.size("near"), F.lit(NEIGHBOURS)) - 1)
    nearest = within.withColumn("third", third).withColumn("near", F.filter("near", lambda n: distance(n) <= F.col("third")))
    n = F.size("near")
    mean = F.aggregate("near", F.lit(0.0), lambda total, other: total + other["y"]) / n
    return nearest.select("side", "x", "y", F.when(n > 0, F.sqrt(n / (n + 1)) * (F.col("y") - mean)).alias("res"))


def _of_side(values: Mapping[str, float]) -> Column:
    return F.when(F.col("side") == "left", F.lit(float(values["left"]))).otherwise(F.lit(float(values["right"])))


class LocalFit:
    """A kernel-weighted polynomial in x on one side, known by its sums of powers of u = x / h."""

    def __init__(self, sums: Mapping[str, float], h: float, degree: int):
        self.h, self.degree, self._powers = h, degree, np.arange(degree + 1)
        self._sums = sums
        self._inverse = np.linalg.pinv(self._matrix("x"))

    def _matrix(self, name: str) -> np.ndarray:
        return np.array([[self._sums[f"{name}{i + j}"] for j in self._powers] for i in self._powers])

    def polynomial(self, k: int) -> np.ndarray:
        """Times the kernel, at u: the weight of a point's outcome in the coefficient of x^k."""
        return self._inverse[k] / self.h**k

    def coefficient(self, k: int) -> float:
        return float(self.polynomial(k) @ [self._sums[f"y{i}"] for i in self._powers])

    def variance(self, k: int) -> float:
        return float(self.polynomial(k) @ self._matrix("res") @ self.polynomial(k))

    def bias(self, k: int) -> float:
        """What a term x^(degree + 1) with coefficient 1, which the polynomial lacks, adds to the coefficient of x^k."""
        return float(self.polynomial(k) @ [self._sums[f"x{i + self.degree + 1}"] for i in self._powers]) * self.h ** (self.degree + 1)


def local_fits(points: DataFrame, windows: list[tuple[Mapping[str, float], int]]) -> list[dict[str, LocalFit]]:
    """Fits on both sides for each (bandwidths by side, degree), from one aggregation."""
    sums = []
    for i, (h, degree) in enumerate(windows):
        u = F.col("x") / _of_side(h)
        weight = F.greatest(F.lit(0.0), 1 - F.abs(u))
        res = F.col("res") if "res" in points.columns else F.lit(0.0)
        for k in range(2 * degree + 2):
            power = F.pow(u, F.lit(k))
            for name, value in (("x", weight), ("y", weight * F.col("y")), ("res", weight * weight * res * res)):
                sums.append(F.coalesce(F.sum(value * power), F.lit(0.0)).alias(f"{i} {name}{k}"))
    found = {r["side"]: r.asDict() for r in points.groupBy("side").agg(*sums).collect()}
    return [
        {s: LocalFit({k.split()[1]: v for k, v in found[s].items() if k.startswith(f"{i} ")}, h[s], degree) for s in SIDES}
        for i, (h, degree) in enumerate(windows)
    ]


def optimal_bandwidth(fits: Mapping[str, LocalFit], k: int, lacking: Mapping[str, LocalFit], regularised: bool = True) -> float:
    """The bandwidth with the least mean squared error for the jump in the coefficient of x^k.

    The squared bias grows as h^(2 * (degree + 1 - k)), the variance falls as h^-(2 * k + 1), and the
    least sum has a closed form. ``lacking`` fits give the next power's coefficient, which makes
    the bias. Three times its variance is added to the squared bias, so that a bias that is near 0
    by chance does not give a huge bandwidth.
    """
    degree = fits["left"].degree
    power = degree + 1 - k
    rate = {s: f.bias(k) / f.h**power for s, f in fits.items()}
    missing = {s: f.coefficient(degree + 1) for s, f in lacking.items()}
    squared = (rate["right"] * missing["right"] - rate["left"] * missing["left"]) ** 2
    if regularised:
        squared += 3 * sum(rate[s] ** 2 * lacking[s].variance(degree + 1) for s in SIDES)
    variance = sum(f.variance(k) * f.h ** (2 * k + 1) for f in fits.values())
    return ((2 * k + 1) * variance / (2 * power * squared)) ** (1 / (2 * degree + 3))


class Bandwidths:
    """Bandwidths of the line (h) and of its bias (b), and what they were found with."""

    def __init__(self, pilot: float, d: float, b: float, h: float, n_left: int, n_right: int):
        self.pilot, self.d, self.b, self.h, self.n_left, self.n_right = pilot, d, b, h, n_left, n_right


def select_bandwidths(points: DataFrame) -> Bandwidths:
    """Bandwidths for both sides, from points or points with neighbours.

    Each needs the coefficient of the next power, whose own bandwidth is found before: first d for
    the cubic term, then b for the quadratic one, then h for the jump.
    """
    near = points if "near" in points.columns else with_neighbours(points)
    g = near.agg(
        F.stddev_samp("x").alias("sd"), F.percentile_approx("x", [0.25, 0.75], 100000).alias("quartiles"), F.count(F.lit(1)).alias("n"),
        (-F.min("x")).alias("left"), F.max("x").alias("right"), F.count_if(F.col("side") == "left").alias("n_left"),
    ).first()
    n_left, n_right = g["n_left"], g["n"] - g["n_left"]
    if min(n_left, n_right) < QUADRATIC + 3:
        raise ValueError(f"too few points per side for bandwidth selection ({n_left} left, {n_right} right)")
    between, most = g["quartiles"][1] - g["quartiles"][0], max(g["left"], g["right"])
    spread = min(g["sd"], between / 1.349) if between > 0 else g["sd"]
    pilot = min(PILOT_CONSTANT * spread * g["n"] ** -0.2, most)

    def both(h: float) -> dict[str, float]:
        return dict.fromkeys(SIDES, h)

    line, quadratic, cubic = local_fits(with_residuals(near, pilot), [(both(pilot), degree) for degree in (LINE, QUADRATIC, 3)])
    (quartic,) = local_fits(near, [({s: g[s] + 1e-8 for s in SIDES}, 4)])
    d = optimal_bandwidth(cubic, 3, quartic, regularised=False)
    b = optimal_bandwidth(quadratic, 2, *local_fits(with_residuals(near, d), [(both(d), 3)]))
    h = optimal_bandwidth(line, 0, *local_fits(with_residuals(near, b), [(both(b), QUADRATIC)]))
    return Bandwidths(pilot=pilot, d=d, b=min(b, most), h=min(h, most), n_left=n_left, n_right=n_right)


def robust_estimate(spark: SparkSession, points: DataFrame, h: float | None = None, b: float | None = None, level: float = 0.95) -> DataFrame:
    """Conventional, bias-corrected and robust estimates of the jump at 0.

    The correction subtracts the line's bias from curvature, which a quadratic within ``b``
    estimates. The robust standard error counts the correction's own error as well. Columns:
    method, estimate, std_err, z, p_value, ci_low, ci_high, h, b, n_h_left, n_h_right, n_b_left, n_b_right.
    """
    near = with_neighbours(points)
    if h is None:
        found = select_bandwidths(near)
        h, b = found.h, found.b if b is None else b
    b = h if b is None else b
    within = with_residuals(near, max(h, b))
    lines, curves = local_fits(within, [(dict.fromkeys(SIDES, h), LINE), (dict.fromkeys(SIDES, b), QUADRATIC)])

    def weight(fits: Mapping[str, LocalFit], k: int, width: float) -> Column:
        """The weight of a point's outcome in the coefficient of x^k."""
        u = F.col("x") / F.lit(width)
        by_side = np.column_stack([fits[s].polynomial(k) for s in SIDES])
        return F.greatest(F.lit(0.0), 1 - F.abs(u)) * sum((_of_side(dict(zip(SIDES, c))) * F.pow(u, F.lit(i)) for i, c in enumerate(by_side)), F.lit(0.0))

    plain = weight(lines, 0, h)
    corrected = plain - _of_side({s: lines[s].bias(0) for s in SIDES}) * weight(curves, 2, b)
    res, left = F.col("res"), F.col("side") == "left"
    counts = {f"n_{name}_{s}": F.count_if((F.abs("x") < width) & (F.col("side") == s)) for name, width in (("h", h), ("b", b)) for s in SIDES}
    signed = F.when(left, -F.col("y")).otherwise(F.col("y"))
    r = within.agg(
        F.sum(plain * signed).alias("plain"), F.sum(corrected * signed).alias("corrected"), F.sqrt(F.sum((plain * res) ** 2)).alias("plain_error"),
        F.sqrt(F.sum((corrected * res) ** 2)).alias("corrected_error"), *[c.cast("bigint").alias(name) for name, c in counts.items()],
    ).first()
    reach, rows = stats.normal_quantile(0.5 + level / 2), []
    for method, jump, error in (
        ("Conventional", r["plain"], r["plain_error"]), ("Bias-corrected", r["corrected"], r["plain_error"]), ("Robust", r["corrected"], r["corrected_error"]),
    ):
        z = jump / error if error > 0 else math.nan
        rows.append((method, jump, error, z, stats.normal_sf_two_sided(z), jump - reach * error, jump + reach * error, float(h), float(b), *(r[n] for n in counts)))
    return spark.createDataFrame(
        rows,
        "method STRING, estimate DOUBLE, std_err DOUBLE, z DOUBLE, p_value DOUBLE, ci_low DOUBLE, "
        "ci_high DOUBLE, h DOUBLE, b DOUBLE, n_h_left BIGINT, n_h_right BIGINT, n_b_left BIGINT, n_b_right BIGINT",
    )
