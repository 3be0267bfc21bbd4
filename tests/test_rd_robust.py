"""Robust discontinuity estimates against a dense numpy calculation on planted data."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fieldlens.operators import rd_robust


def smoother(x, h, degree):
    """Row k: the weight of each outcome in the coefficient of x^k of a kernel-weighted fit."""
    root = np.sqrt(np.clip(1 - np.abs(x) / h, 0, None))
    return np.linalg.pinv(np.vander(x, degree + 1, increasing=True) * root[:, None]) * root


def residuals(x, y, h):
    """Distance of y from the mean of the neighbours within h that are no further than the third nearest."""
    out = np.zeros(len(x))
    for i in np.flatnonzero(np.abs(x) < h):
        others = np.flatnonzero((np.abs(x) < h) & (np.arange(len(x)) != i))
        away = np.abs(x[others] - x[i])
        near = others[away <= np.sort(away)[:3][-1]]
        out[i] = math.sqrt(len(near) / (len(near) + 1)) * (y[i] - y[near].mean())
    return out


def best_bandwidth(sides, window, degree, k, wider, regularised=True):
    """The minimum, on a fine grid, of squared bias plus variance of the jump in the coefficient of x^k."""
    bias = doubt = variance = 0.0
    for (x, y), sign, wide in zip(sides, (-1, 1), wider):
        fit, more = smoother(x, window, degree), smoother(x, wide, degree + 1)
        rate = fit[k] @ x ** (degree + 1) / window ** (degree + 1 - k)
        bias += sign * rate * (more[degree + 1] @ y)
        doubt += 3 * rate**2 * np.sum((more[degree + 1] * residuals(x, y, wide)) ** 2) * regularised
        variance += np.sum((fit[k] * residuals(x, y, window)) ** 2) * window ** (2 * k + 1)
    grid = np.geomspace(0.01, 1000, 2_000_001)
    return grid[np.argmin(grid ** (2 * (degree + 1 - k)) * (bias**2 + doubt) + variance / grid ** (2 * k + 1))]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    x = np.unique(np.round(rng.uniform(-10, 10, 500), 3))
    y = 0.15 + 0.004 * x - 0.0002 * x ** 2 + 0.05 * (x >= 0) + rng.normal(0, 0.01, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "margin DOUBLE, tip_pct DOUBLE")
    return x, y, rd_robust.side_points(df)


def test_bandwidths_match_numpy(planted):
    x, y, pts = planted
    bws = rd_robust.select_bandwidths(pts)
    xl, yl, xr, yr = x[x < 0], y[x < 0], x[x >= 0], y[x >= 0]
    assert abs(bws.pilot - min(2.576 * min(np.std(x, ddof=1), (np.quantile(x, .75) - np.quantile(x, .25)) / 1.349)
                               * len(x) ** (-0.2), max(-x.min(), x.max()))) < 1e-2
    sides = ((xl, yl), (xr, yr))
    d = best_bandwidth(sides, bws.pilot, 3, 3, (-xl.min() + 1e-8, xr.max() + 1e-8), regularised=False)
    b = best_bandwidth(sides, bws.pilot, 2, 2, (bws.d, bws.d))
    h = best_bandwidth(sides, bws.pilot, 1, 0, (b, b))
    assert bws.d == pytest.approx(d, rel=1e-4)
    assert (bws.b, bws.h) == pytest.approx((min(b, 10), min(h, 10)), rel=1e-4)


@pytest.mark.parametrize("h,b", [(3.0, 3.0), (2.5, 4.0)])
def test_estimates_match_numpy(spark, planted, h, b):
    x, y, pts = planted
    got = {r.method: r for r in rd_robust.robust_estimate(spark, pts, h=h, b=b).collect()}
    jump, corrected, error, robust = 0.0, 0.0, 0.0, 0.0
    for side, sign in ((x < 0, -1), (x >= 0, 1)):
        u, v = x[side], y[side]
        plain, res = smoother(u, h, 1)[0], residuals(u, v, max(h, b))
        better = plain - (plain @ u**2) * smoother(u, b, 2)[2]
        jump, corrected = jump + sign * plain @ v, corrected + sign * better @ v
        error, robust = error + np.sum((plain * res) ** 2), robust + np.sum((better * res) ** 2)
    assert (got["Conventional"].estimate, got["Conventional"].std_err) == pytest.approx((jump, math.sqrt(error)), abs=1e-9)
    assert (got["Robust"].estimate, got["Robust"].std_err) == pytest.approx((corrected, math.sqrt(robust)), abs=1e-9)
    assert got["Robust"].n_h_right == np.sum((x >= 0) & (x < h)) and got["Robust"].ci_low < 0.05 < got["Robust"].ci_high


def test_data_driven_run_recovers_jump(spark, planted):
    _, _, pts = planted
    rows = {r.method: r for r in rd_robust.robust_estimate(spark, pts).collect()}
    assert abs(rows["Robust"].estimate - 0.05) < 0.02 and rows["Robust"].p_value < 0.01
    assert rows["Conventional"].h > 0 and rows["Conventional"].n_h_left > 3
