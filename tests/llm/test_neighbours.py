"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm import neighbours


@pytest.mark.parametrize("cell_rows", [7, 1000])
def test_finds_exactly_the_nearest(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 8)).round(1).astype(np.float32)
    vectors[10:20] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [[0.0] * 8, None, [], [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows += [(100 + i, v, "x", 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string, rank int")
    out = neighbours.nearest(df.where("vec_id % 10 = 0"), df, 5).collect()
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in out)
    wanted = []
    exact = vectors.astype(float)
    for q in range(0, 60, 10):
        d = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        near = sorted((x, i) for i, x in enumerate(d.tolist()) if i != q)[:5]
        wanted += [(q, n, i, x) for n, (x, i) in enumerate(near, 1)]
    assert [g[:3] for g in got] == [w[:3] for w in wanted]
    assert np.allclose([g[3] for g in got], [w[3] for w in wanted], rtol=1e-14)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [3.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    out = neighbours.nearest(df, df, 10).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in out) == [(0, 1, 1.0), (1, 0, 1.0), (1, 0, 1.0)]
    assert neighbours.nearest(df.limit(0), df.limit(0), 10).count() == 0
