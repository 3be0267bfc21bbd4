"""Difference-in-differences and discontinuity queries against SQL and numpy."""

from __future__ import annotations

import time
import math

import numpy as np
import pytest

from fieldlens.operators import rd
from fieldlens.operators import stats
from fieldlens.plans import taxi
from tests.oracle import assert_same, duck

SQL_CASES = [
    (taxi.tips_rd_prepare, taxi.TIPS_RD_PREPARE_SQL),
    (taxi.tips_rd_collapse, taxi.TIPS_RD_COLLAPSE_SQL),
    (taxi.tips_rd_binned, taxi.TIPS_RD_BINNED_SQL),
    (taxi.tips_rd_side_trends, taxi.TIPS_RD_SIDE_TRENDS_SQL),
    (taxi.tips_fare_density, taxi.TIPS_FARE_DENSITY_SQL),
    (taxi.tips_rd_estimate_fixed_bandwidth, taxi.TIPS_RD_ESTIMATE_FIXED_BANDWIDTH_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_oracle(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


def test_student_t_against_known_values():
    assert abs(stats.t_quantile(0.975, 10) - 2.228138851986) < 1e-9
    assert abs(stats.t_sf_two_sided(2.0, 5) - 0.101939) < 1e-6
    assert abs(stats.f_sf(3.0, 3, 20) - 0.0548) < 1e-3


def _panel(spark, rows):
    return spark.createDataFrame(rows, "cbsa_code BIGINT, week_num BIGINT, concert_week_num BIGINT, total_spend DOUBLE")


def test_rd_edge_rows(spark):
    rides = spark.createDataFrame(
        [(1, 0.0, 1.0), (2, 15.0, 3.0), (3, None, 1.0), (4, 5.5, None), (5, -3.0, 0.0), (6, 15.0, 3.0)],
        "ride_id BIGINT, fare DOUBLE, tip DOUBLE",
    )
    prep = {r.ride_id: r for r in rd.prepare(rides).collect()}
    assert prep[1].tip_pct is None and prep[3].margin is None and prep[2].margin == 0.0
    assert prep[5].tip_pct == 0.0
    pts = spark.createDataFrame([(-9.5, 1.0), (-9.0, 1.0), (9.99, 1.0), (10.0, 1.0), (30.0, 1.0)], "margin DOUBLE, tip_pct DOUBLE")
    kept = sorted(r.margin for r in rd.binned(pts).collect())
    assert kept == [-9.0, 9.99]
    one_side = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "margin DOUBLE, tip_pct DOUBLE")
    with pytest.raises(Exception, match="left side"):
        rd.local_linear_fixed(one_side, 5.0).collect()


def test_whole_rd_job(spark, sf001):
    row = taxi.taxi_tip_rd_study(spark, sf001).collect()[0]
    fixed = taxi.tips_rd_estimate_fixed_bandwidth(spark, sf001).collect()[0]
    assert abs(row.fixed_h5_estimate - fixed.estimate) < 1e-12
    assert row.h > 0 and row.b > 0 and row.robust_ci_low < row.robust_estimate < row.robust_ci_high
    bws = taxi.tips_rd_bandwidth(spark, sf001).collect()[0]
    assert abs(bws.h - row.h) < 1e-9


def test_normality_scores_are_odd_and_zero_at_the_normal_value():
    from fieldlens.operators.ols import _skewtest_z

    assert _skewtest_z(0.0, 100) == 0.0
    assert _skewtest_z(0.3, 100) == -_skewtest_z(-0.3, 100) > 0


def test_distribution_functions_at_any_degrees_of_freedom():
    # Closed forms: F with 2 numerator degrees, Student's t with 1 and 2, and the normal limit.
    for f, d in ((0.3, 3), (5.0, 7), (2.0, 10**9)):
        assert stats.f_sf(f, 2, d) == pytest.approx(math.exp(-d / 2 * math.log1p(2 * f / d)), rel=1e-9)
    assert stats.t_sf_two_sided(1, 1) == pytest.approx(0.5)
    assert stats.t_sf_two_sided(2, 2) == pytest.approx(1 - 2 / math.sqrt(6))
    start = time.perf_counter()
    assert stats.t_quantile(0.975, 10**9) == pytest.approx(stats.normal_quantile(0.975), abs=1e-8)
    assert time.perf_counter() - start < 1


def test_placebo_cutoffs_ignore_the_true_jump(spark):
    from fieldlens.operators.rd import placebo_cutoffs

    steps = spark.createDataFrame([(m / 4, float(m >= 0)) for m in range(-40, 41)], "margin double, tip_pct double")
    found = {r.offset: r.estimate for r in placebo_cutoffs(steps, (-2.5, 0.0, 2.5)).collect()}
    assert abs(found[0.0] - 1) < 1e-9 and abs(found[-2.5]) < 1e-9 and abs(found[2.5]) < 1e-9
