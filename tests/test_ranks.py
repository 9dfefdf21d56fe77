"""Exact ranks and quantiles are the same for any number of buckets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidepool.operators import ranks

RNG = np.random.default_rng(2)
FRAME = pd.DataFrame({"g": RNG.choice(["a", "b", "c"], 900, p=[0.8, 0.19, 0.01]), "x": RNG.normal(size=900).round(2)})
FRAME.loc[::50, "x"] = None


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, g, None if pd.isna(x) else float(x)) for i, (g, x) in enumerate(FRAME.itertuples(index=False))]
    return spark.createDataFrame([*rows, (900, "none", None)], "id long, g string, x double")


@pytest.mark.parametrize("per_bucket", [1, 7, 100, 50_000])
def test_average_ranks(frame, per_bucket):
    for by, wanted in ([], FRAME["x"].rank()), (["g"], FRAME.groupby("g")["x"].rank()):
        got = {r.id: r["rank"] for r in ranks.average_rank(frame, "x", by, per_bucket=per_bucket).collect()}
        assert got.pop(900) is None and len(got) == 900
        assert all(got[i] == (None if pd.isna(w) else w) for i, w in wanted.items())


@pytest.mark.parametrize("per_bucket", [1, 13, 50_000])
def test_quantiles(frame, per_bucket):
    got = ranks.exact_quantiles(frame, "x", [0, 0.3, 0.5, 1], ["g"], per_bucket=per_bucket).collect()
    assert {r.g for r in got} == {"a", "b", "c"}
    for r in got:
        own = FRAME[FRAME["g"] == r.g]["x"].dropna()
        assert r.n == len(own) and list(r[2:]) == pytest.approx(own.quantile([0, 0.3, 0.5, 1]).tolist(), abs=1e-12)
