"""Ordinary least squares from distributed moments.

One aggregation pass computes n, X'X and X'y (k(k+1)/2 + k sums, whatever the row
count); the k x k system is solved on the driver; a second pass over the same rows
computes residual moments for the fit statistics. Rows never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators import stats


class RankDeficientDesign(ValueError):
    """The regressors are linearly dependent or there are too few rows."""


@dataclass
class OlsFit:
    """A least-squares fit: coefficients, X'X and residual moments."""

    terms: list[str]
    coef: np.ndarray
    xtx: np.ndarray
    n: int
    rss: float
    tss: float
    resid_m2: float
    resid_m3: float
    resid_m4: float
    durbin_watson: float | None

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.sigma2 * np.linalg.inv(self.xtx)))


def fit_ols(
    df: DataFrame,
    y: str,
    regressors: Sequence[tuple[str, Column]],
    order_by: Sequence[str] | None = None,
    group_col: str | None = None,
) -> OlsFit:
    """Least squares of ``y`` on an intercept plus ``regressors`` (name, expression).

    Rows with a NULL response or regressor are dropped. ``order_by`` and
    ``group_col`` define the residual sequence for the Durbin-Watson statistic:
    differences are taken within each group (a partitioned window) and the boundary
    pairs between consecutive groups are added from a per-group summary.
    """
    names = ["Intercept"] + [n for n, _ in regressors]
    xs = [F.lit(1.0)] + [c.cast("double") for _, c in regressors]
    data = df.select(
        *([F.col(c) for c in (order_by or [])]),
        F.col(y).cast("double").alias("_y"),
        *[x.alias(f"_x{i}") for i, x in enumerate(xs)],
    ).dropna(subset=["_y"] + [f"_x{i}" for i in range(len(xs))])
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("_y").alias("sy"), F.sum(F.col("_y") * F.col("_y")).alias("syy")]
    for i in range(k):
        aggs.append(F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"xx{i}_{j}"))
    m = data.agg(*aggs).collect()[0]
    n = int(m["n"])
    if n <= k:
        raise RankDeficientDesign(f"{n} usable rows for {k} parameters")
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = m[f"xx{i}_{j}"]
    xty = np.array([m[f"xy{i}"] for i in range(k)], dtype=float)
    if np.linalg.matrix_rank(xtx) < k:
        raise RankDeficientDesign("the design matrix is rank deficient")
    coef = np.linalg.solve(xtx, xty)

    fitted = sum((F.lit(float(coef[i])) * F.col(f"_x{i}") for i in range(k)), F.lit(0.0))
    resid = data.withColumn("_e", F.col("_y") - fitted)
    mean_y = m["sy"] / n
    r = resid.agg(
        F.sum(F.col("_e") * F.col("_e")).alias("rss"),
        F.sum((F.col("_y") - F.lit(mean_y)) * (F.col("_y") - F.lit(mean_y))).alias("tss"),
        F.avg("_e").alias("mean_e"),
    ).collect()[0]
    mean_e = r["mean_e"]
    c = F.col("_e") - F.lit(mean_e)
    mom = resid.agg(
        F.avg(c * c).alias("m2"), F.avg(c * c * c).alias("m3"), F.avg(c * c * c * c).alias("m4")
    ).collect()[0]
    dw = None
    if order_by:
        dw = _durbin_watson(resid, order_by, group_col, float(r["rss"]))
    return OlsFit(
        terms=names, coef=coef, xtx=xtx, n=n, rss=float(r["rss"]), tss=float(r["tss"]),
        resid_m2=float(mom["m2"]), resid_m3=float(mom["m3"]), resid_m4=float(mom["m4"]),
        durbin_watson=dw,
    )


def _durbin_watson(resid: DataFrame, order_by: Sequence[str], group_col: str | None, rss: float) -> float:
    groups = [group_col] if group_col else []
    inner = [c for c in order_by if c != group_col]
    w = Window.partitionBy(*groups).orderBy(*inner)
    within = resid.select(
        F.pow(F.col("_e") - F.lag("_e").over(w), 2).alias("d2")
    ).agg(F.coalesce(F.sum("d2"), F.lit(0.0))).collect()[0][0]
    boundary = 0.0
    if group_col:
        ordering = F.struct(*[F.col(c) for c in inner])
        ends = resid.groupBy(group_col).agg(
            F.min_by("_e", ordering).alias("first_e"), F.max_by("_e", ordering).alias("last_e")
        )
        wg = Window.orderBy(group_col)
        boundary = ends.select(
            F.pow(F.col("first_e") - F.lag("last_e").over(wg), 2).alias("d2")
        ).agg(F.coalesce(F.sum("d2"), F.lit(0.0))).collect()[0][0]
    return float((within + boundary) / rss)


def coefficient_table(spark: SparkSession, fit: OlsFit, level: float = 0.95) -> DataFrame:
    """term, coef, std_err, t, p_value, ci_low, ci_high with Student-t inference."""
    se = fit.std_errors()
    q = stats.t_quantile(0.5 + level / 2.0, fit.df_resid)
    rows = []
    for name, b, s in zip(fit.terms, fit.coef, se):
        t = float(b / s) if s > 0 else float("nan")
        rows.append((
            name, float(b), float(s), t, stats.t_sf_two_sided(t, fit.df_resid),
            float(b - q * s), float(b + q * s),
        ))
    return spark.createDataFrame(
        rows, "term STRING, coef DOUBLE, std_err DOUBLE, t DOUBLE, p_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
    )


def _skewtest_z(skew: float, n: int) -> float:
    """D'Agostino's (1970) normal score of a sample skewness: delta * asinh(Y / alpha).

    Y is the skewness over its standard deviation under normality; delta and alpha fit a
    Johnson S_U curve to the fourth moment of Y.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    fourth = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * fourth - 2) - 1
    return math.asinh(skew / math.sqrt(variance) * math.sqrt((w_squared - 1) / 2)) / math.sqrt(math.log(w_squared) / 2)


def _kurtosistest_z(kurt: float, n: int) -> float:
    """Anscombe and Glynn's (1983) normal score of a sample kurtosis.

    The standardised kurtosis is matched to a chi-squared variable with ``freedom`` degrees
    by its skewness, and the Wilson-Hilferty cube root makes that normal.
    """
    mean, variance = 3 * (n - 1) / (n + 1), 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    ratio = (1 - 2 / freedom) / (1 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4)))
    spread = 2 / (9 * freedom)
    return (1 - spread - math.cbrt(ratio)) / math.sqrt(spread)


def fit_statistics(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """The usual regression summary statistics as (statistic, value) rows."""
    n, k = fit.n, fit.k
    df_model, df_resid = k - 1, n - k
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else float("nan")
    adj = 1.0 - (n - 1) / df_resid * (1 - r2)
    f = ((fit.tss - fit.rss) / df_model) / (fit.rss / df_resid) if df_model > 0 else float("nan")
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1)
    skew = fit.resid_m3 / fit.resid_m2 ** 1.5
    kurt = fit.resid_m4 / fit.resid_m2 ** 2
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    values = {
        "n_obs": float(n),
        "df_model": float(df_model),
        "df_resid": float(df_resid),
        "r_squared": r2,
        "adj_r_squared": adj,
        "f_statistic": f,
        "f_p_value": stats.f_sf(f, df_model, df_resid),
        "log_likelihood": llf,
        "aic": -2 * llf + 2 * k,
        "bic": -2 * llf + k * math.log(n),
        "skew": skew,
        "kurtosis": kurt,
        "jarque_bera": jb,
        "jarque_bera_p": stats.chi2_2df_sf(jb),
    }
    if n >= 8:
        z_s, z_k = _skewtest_z(skew, n), _kurtosistest_z(kurt, n)
        omni = z_s ** 2 + z_k ** 2
        values["omnibus"] = omni
        values["omnibus_p"] = stats.chi2_2df_sf(omni)
    if fit.durbin_watson is not None:
        values["durbin_watson"] = fit.durbin_watson
    eig = np.linalg.eigvalsh(fit.xtx)
    values["condition_number"] = float(math.sqrt(eig[-1] / eig[0]))
    return spark.createDataFrame(
        [(k_, float(v)) for k_, v in values.items()], "statistic STRING, value DOUBLE"
    )
