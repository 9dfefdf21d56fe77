"""Hard negatives against a search over all scores."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, anchors, positives, negatives, window):
    """``rows`` are ids, vectors and labels; scores as Python integers."""
    scaled = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows]
    out = []
    for i, v, label in scaled:
        if i in anchors:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in scaled if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scores if s[2] == label][:positives]:
                fit = [s for s in scores if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
                out += [(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_search_over_all_scores(spark, monkeypatch, small):
    if small:
        for name, value in [("ANCHOR_ROWS", 5), ("BLOCK_ROWS", 3), ("TILE_SCORES", 30), ("TERMS", 4)]:
            monkeypatch.setattr(hn, name, value)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 12)).round(1)
    vectors[20:50] = vectors[0]  # ties
    rows = [(i, v.tolist(), int(i % 3 > 0)) for i, v in enumerate(vectors)]
    rows += [(200, [1.0, 2.0], 1), (201, [1.0, 1.0], 1), (202, [0.5, 0.5], 0), (203, [0.0] * 12, 0)]
    odd = [(300, None, 1), (301, [float("nan")] * 12, 1), (302, [None] * 12, 1), (303, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    found = hn.hard_negatives(df.where("vec_id % 10 = 0"), df, positives=3, negatives=4, window=(20, 95))
    assert sorted(map(tuple, found.collect())) == expected(rows, range(0, 300, 10), 3, 4, (20, 95))


def test_scores_are_exact_beyond_the_precision_of_floats():
    rng = np.random.default_rng(4)
    for width, most in [(1, 1 << 26), (3000, 1 << 20), (64, 300)]:
        a, b = (rng.integers(-most, most, size=(n, width)) for n in (3, 5))
        wanted = a.astype(object) @ b.T.astype(object)
        assert (hn.exact_scores(a, b) == wanted).all()


def test_empty_table_and_lone_label(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.5], 1, "")], SCHEMA)
    assert hn.hard_negatives(df, df).count() == 0
    assert hn.hard_negatives(df.limit(0), df.limit(0)).count() == 0
