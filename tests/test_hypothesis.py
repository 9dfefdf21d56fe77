"""Correlation and independence tests against brute-force versions on small
rows built here (ties, nulls, a constant column). p-values are checked
against numeric integration of the t and chi-square densities."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tidepool.operators import hypothesis

ROWS = [
    (1.0, 2.0, 5.0, "a", 0),
    (2.0, 2.0, 5.0, "a", 1),
    (2.0, 3.5, 5.0, "b", 0),
    (3.0, None, 5.0, "b", 1),
    (None, 1.0, 5.0, "a", 1),
    (4.0, 4.0, 5.0, "c", 0),
    (5.0, 3.5, 5.0, "c", 0),
    (6.0, 7.0, 5.0, "a", 1),
    (6.0, 0.5, 5.0, "b", 1),
    (7.0, 9.0, 5.0, "c", 1),
    (-0.0, 0.0, 5.0, "a", 0),
    (8.0, 8.5, 5.0, None, 1),
]
SCHEMA = "x double, y double, flat double, g string, f int"


def _t_two_sided(r: float, n: int) -> float:
    dof = n - 2
    t = abs(r) * math.sqrt(dof / (1 - r * r))
    grid = np.linspace(t, t + 400, 2_000_001)
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    dens = c * (1 + grid**2 / dof) ** (-(dof + 1) / 2)
    return 2 * float(np.trapezoid(dens, grid))


def _chi2_upper(x: float, dof: int) -> float:
    grid = np.linspace(x, x + 400, 2_000_001)
    dens = grid ** (dof / 2 - 1) * np.exp(-grid / 2) / (2 ** (dof / 2) * math.gamma(dof / 2))
    return float(np.trapezoid(dens, grid))


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_spearman_matches_ranked_pearson(frame):
    pdf = pd.DataFrame(ROWS, columns=["x", "y", "flat", "g", "f"]).dropna(subset=["x", "y"])
    rho = pdf["x"].rank().corr(pdf["y"].rank())
    got = hypothesis.spearman_test(frame, "x", "y").first()
    assert got.n == len(pdf)
    assert got.rho == pytest.approx(rho, rel=1e-12)
    assert got.p == pytest.approx(_t_two_sided(rho, len(pdf)), rel=1e-5)


def test_spearman_many_pairs_at_once(frame):
    got = {(r.x, r.y): r for r in hypothesis.spearman_tests(frame, [("x", "y"), ("y", "x"), ("x", "flat")]).collect()}
    assert got[("x", "y")].rho == pytest.approx(got[("y", "x")].rho, rel=1e-12)
    # A constant column has no rank correlation.
    assert got[("x", "flat")].n == 11 and got[("x", "flat")].rho is None


def test_spearman_without_rows(frame):
    got = hypothesis.spearman_test(frame.where("x > 100"), "x", "y").first()
    assert got.n == 0 and got.rho is None


def test_pearson_matches_numpy(frame):
    pdf = pd.DataFrame(ROWS, columns=["x", "y", "flat", "g", "f"]).dropna(subset=["x", "y"])
    r = float(np.corrcoef(pdf["x"], pdf["y"])[0, 1])
    got = hypothesis.pearson_test(frame, "x", "y").first()
    assert got.n == len(pdf)
    assert got.r == pytest.approx(r, rel=1e-12)
    assert got.p == pytest.approx(_t_two_sided(r, len(pdf)), rel=1e-5)
    assert got.reject == (got.p < 0.05)


def test_chi2_matches_brute_force(frame):
    pdf = pd.DataFrame(ROWS, columns=["x", "y", "flat", "g", "f"]).dropna(subset=["g"])
    obs = pd.crosstab(pdf["g"], pdf["f"]).to_numpy().astype(float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    stat = float(((obs - exp) ** 2 / exp).sum())
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    got, _ = hypothesis.chi2_test(frame, "g", "f")
    row = got.first()
    assert row.dof == dof
    assert row.chi2 == pytest.approx(stat, rel=1e-12)
    assert row.p == pytest.approx(_chi2_upper(stat, dof), rel=1e-5)


def test_mann_whitney_matches_pairwise_count(spark):
    rng = np.random.default_rng(11)
    g0 = [float(v) for v in rng.integers(0, 15, size=23)]
    g1 = [float(v) for v in rng.integers(3, 18, size=17)]
    rows = [(v, 0) for v in g0] + [(v, 1) for v in g1] + [(None, 0), (4.0, None), (5.0, 2)]
    df = spark.createDataFrame(rows, "v double, f int")
    u = sum((a > b) + 0.5 * (a == b) for a in g0 for b in g1)
    n0, n1 = len(g0), len(g1)
    both = pd.Series(g0 + g1)
    ties = float(sum(t**3 - t for t in both.value_counts()))
    n = n0 + n1
    sd = math.sqrt(n0 * n1 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (max(u, n0 * n1 - u) - n0 * n1 / 2 - 0.5) / sd
    p = min(1.0, math.erfc(z / math.sqrt(2)))
    got = hypothesis.mann_whitney_test(df, "v", "f").first()
    assert (got.n0, got.n1) == (n0, n1)
    assert got.u == pytest.approx(u, rel=1e-12)
    assert got.p == pytest.approx(p, rel=1e-6)


def test_points_on_a_straight_line_reject_independence(spark):
    for slope in (0.1, -0.3):
        line = [(x / 7, slope * x / 7 + 0.1) for x in range(50)]
        df = spark.createDataFrame(line, "x double, y double")
        got = hypothesis.pearson_test(df, "x", "y").first()
        assert abs(got.r) == pytest.approx(1) and got.p == pytest.approx(0, abs=1e-12) and got.reject
        assert hypothesis.spearman_test(df, "x", "y").first().p == pytest.approx(0, abs=1e-12)


@pytest.mark.parametrize("cells", [[[7, 1], [2, 9]], [[3, 0], [2, 4]], [[5, 0, 1], [0, 2, 6], [4, 4, 4]], [[3, 4]]])
def test_chi2_with_absent_cells_and_one_degree_of_freedom(spark, cells):
    rows = [(i, j) for i, row in enumerate(cells) for j, n in enumerate(row) for _ in range(n)]
    o = np.array(cells, float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    dof = (o.shape[0] - 1) * (o.shape[1] - 1)
    off = np.abs(o - e)
    wanted = float(((off - (np.minimum(0.5, off) if dof == 1 else 0)) ** 2 / e).sum())
    got, _ = hypothesis.chi2_test(spark.createDataFrame(rows, "a int, b int"), "a", "b")
    row = got.first()
    assert (row.n, row.dof) == (o.sum(), dof)
    assert row.chi2 == pytest.approx(wanted, rel=1e-12, abs=1e-12)


def test_no_rows_give_one_row(spark):
    none = spark.createDataFrame([(None, 1)], "a int, b int")
    got, cells = hypothesis.chi2_test(none, "a", "b")
    assert [(r.n, r.chi2, r.p) for r in got.collect()] == [(0, 0.0, 1.0)] and cells.count() == 0
    assert [tuple(r) for r in hypothesis.crosstab(none, "a", "b").collect()] == [("All", "All", 0)]
