"""Distribution functions for inference on a few fitted numbers (no SciPy needed).

These run on the driver over scalars that Spark aggregates produced (coefficients,
standard errors, test statistics), never over rows.
"""

from __future__ import annotations

import math

import numpy as np


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)
_PANELS = 24


def _arc_integral(cosines: float, sines: float, start: float, scale: float, log_peak: float) -> float:
    """Integral of cos^cosines * sin^sines / exp(log_peak) from ``start`` on, as far as it counts."""
    edges = np.minimum(start + scale * np.arange(_PANELS + 1), math.pi / 2)
    half = np.diff(edges)[:, None] / 2
    squares = np.sin(edges[:-1, None] + half * (1 + _NODES)) ** 2
    with np.errstate(divide="ignore", invalid="ignore"):  # empty panels at the end of the arc
        logs = (cosines * np.log1p(-squares) + sines * np.log(squares)) / 2 - log_peak
    return float(np.sum(np.where(half > 0, half * _WEIGHTS * np.exp(logs), 0)))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with whole numbers (d1, d2) of degrees of freedom.

    With tan^2 = f * d1 / d2, F's density is that of an angle, cos^(d2-1) * sin^(d1-1). It is
    smooth and drops within a few times 1 / sqrt(d1 + d2) of its peak. So a fixed number of
    points suffices, however many rows the degrees of freedom stand for.
    """
    if f <= 0:
        return 1.0
    cosines, sines, scale = d2 - 1, d1 - 1, 1 / math.sqrt(d1 + d2)
    peak = math.atan2(math.sqrt(sines), math.sqrt(cosines)) if sines or cosines else 0.0
    log_peak = sum(n * math.log(v) for n, v in ((cosines, math.cos(peak)), (sines, math.sin(peak))) if n)
    first = max(0.0, peak - _PANELS * scale / 2)
    angle = math.atan(math.sqrt(f * d1 / d2))
    whole = _arc_integral(cosines, sines, first, scale, log_peak)
    return min(1.0, _arc_integral(cosines, sines, max(angle, first), scale, log_peak) / whole)


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return f_sf(t * t, 1, df) if math.isfinite(t) else 0.0


def t_cdf(t: float, df: float) -> float:
    """CDF of Student's t with ``df`` degrees of freedom."""
    tail = 0.5 * t_sf_two_sided(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse CDF of Student's t, by bisection (monotone, so this always converges)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must be in (0, 1)")
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > p:
        lo *= 2.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def normal_cdf(z: float) -> float:
    """Standard normal CDF."""
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_sf_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on erfc."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if normal_cdf(mid) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def chi2_2df_sf(x: float) -> float:
    """Survival function of chi-square with 2 degrees of freedom."""
    return math.exp(-x / 2.0) if x > 0 else 1.0
