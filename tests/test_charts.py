"""Chart tables and profiles against values worked out from the rows with pandas."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidepool.operators import binning, charts, columns, profile
from tidepool.plans import explore

RNG = np.random.default_rng(8)
FRAME = pd.DataFrame(
    {"x": RNG.normal(50, 20, 400).round(1), "y": RNG.exponential(9, 400).round(2), "g": RNG.choice(["a", "b"], 400), "f": RNG.integers(0, 2, 400)}
)
FRAME.loc[::40, "x"] = None
FRAME.loc[5:7, "g"] = None


@pytest.fixture(scope="module")
def frame(spark):
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in FRAME.astype(object).itertuples(index=False)]
    return spark.createDataFrame([*rows, (1000.0, 1.0, "lone", 1)], "x double, y double, g string, f int")


@pytest.fixture(scope="module")
def full():
    return pd.concat([FRAME, pd.DataFrame({"x": [1000.0], "y": [1.0], "g": ["lone"], "f": [1]})], ignore_index=True)


def test_box_summary(frame, full):
    for r in charts.box_summary(frame, ["x", "y"]).collect():
        own = full[r.column].dropna()
        low, high = own.quantile([0.25, 0.75])
        inside = own[own.between(low - 1.5 * (high - low), high + 1.5 * (high - low))]
        assert (r.whisker_low, r.whisker_high, r.outliers) == (inside.min(), inside.max(), len(own) - len(inside))


def test_letter_values(frame, full):
    rows = charts.letter_values(frame, "x", "g", depth=3).collect()
    assert len(rows) == 3 * 4
    for r in rows:
        own = full[full["g"] == r.g]["x"].dropna()
        tail = 1 / 2 ** (r.level + 1)
        assert r.asDict()["n"] == len(own) and r.mean == pytest.approx(own.mean())
        assert (r.lower, r.upper) == pytest.approx((own.quantile(tail), own.quantile(1 - tail)))


def test_histogram_and_scatter_grid(frame, full):
    own = full["x"].dropna()
    counts, edges = np.histogram(own, bins=7)
    got = binning.histogram(frame, ["x"], bins=7).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()
    assert [r.lower for r in got] == pytest.approx(edges[:-1].tolist())

    both = full.dropna()
    cell = lambda v, bins=5: np.minimum(((v - v.min()) / (v.max() - v.min()) * bins).astype(int), bins - 1)
    wanted = Counter(zip(both["g"], cell(both["x"]), cell(both["y"])))
    assert {(r.g, r.bx, r.by): r["count"] for r in charts.scatter_grid(frame, "x", "y", "g", bins=5).collect()} == wanted


def test_hexbin_puts_every_point_into_the_nearest_cell(frame, full):
    both, size = full.dropna(subset=["x", "y"]), 6
    out = charts.hexbin(frame, "x", "y", gridsize=size, margin_bins=4).collect()
    hexes = [r for r in out if r.section == "hex"]
    assert sum(r["count"] for r in hexes) == len(both)
    x0, y0 = both["x"].min(), both["y"].min()
    sx, sy = (both["x"].max() - x0) / size, (both["y"].max() - y0) / size * math.sqrt(3)
    centres = [(x0 + i * sx / 2, y0 + j * sy / 2) for i in range(-2, 2 * size + 3) for j in range(-2, 2 * size + 3) if (i - j) % 2 == 0]
    nearest = lambda x, y: min(((x - a) / sx) ** 2 + 3 * ((y - b) / sy) ** 2 for a, b in centres)
    found = {(round(r.cx, 6), round(r.cy, 6)) for r in hexes}
    assert found <= {(round(a, 6), round(b, 6)) for a, b in centres}
    for x, y in zip(both["x"], both["y"]):
        assert min(((x - a) / sx) ** 2 + 3 * ((y - b) / sy) ** 2 for a, b in found) == pytest.approx(nearest(x, y), abs=1e-6)
    for axis in "xy":
        counts, _ = np.histogram(both[axis], bins=4)
        margin = {r.i: r["count"] for r in out if r.section == axis}
        assert [margin.get(i, 0) for i in range(4)] == counts.tolist()


def test_group_rate_and_frequencies(frame, full):
    for r in charts.group_rate(frame, "f", "g").collect():
        own = full[full["g"] == r.g]["f"]
        assert (r.n, r.rate) == (len(own), pytest.approx(own.mean()))
        half = None if len(own) < 2 else 1.96 * own.std() / math.sqrt(len(own))
        assert r.ci_high == (None if half is None else pytest.approx(own.mean() + half))
    counts = full["g"].value_counts()
    got = {r.label: (r["count"], r.percent) for r in profile.freq_table(frame, "g").collect()}
    assert got == {g: (n, pytest.approx(100 * n / counts.sum(), abs=0.005)) for g, n in counts.items()}


def test_describe_by_group(frame, full):
    for r in explore.describe_by_group(frame, ["x", "y"], "g").collect():
        own = full[full["g"] == r.g][r.column].dropna()
        wanted = [len(own), own.mean(), own.std() if len(own) > 1 else None, own.min(), *own.quantile([0.25, 0.5, 0.75]), own.max()]
        assert [r[name] for name in ("count", "mean", "std", "min", "q1", "median", "q3", "max")] == [
            w if w is None else pytest.approx(w) for w in wanted
        ]


def test_column_operators(spark):
    df = spark.createDataFrame([(1, -1.9, "a"), (2, float("nan"), None)], "n int, x double, t string")
    cast = columns.cast_columns(df, {"x": "bigint", "n": "string"})
    assert [tuple(r) for r in columns.rename_columns(cast, {"x": "whole"}).collect()] == [("1", -1, "a"), ("2", None, None)]
    assert columns.rename_columns(cast, {"x": "whole"}).columns == ["n", "whole", "t"]
    kept = {kind: columns.select_by_type(df, kind).columns for kind in ("numeric", "text", "other")}
    assert kept == {"numeric": ["n", "x"], "text": ["t"], "other": ["n", "x"]}
