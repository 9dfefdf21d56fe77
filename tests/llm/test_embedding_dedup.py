"""Near-duplicate embeddings against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm import embedding_dedup


@pytest.mark.parametrize("size", [20, 1000])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(embedding_dedup, "LIST_VECTORS", size)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", size)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(12, 10)), 15, axis=0) + rng.normal(size=(180, 10)) * 0.3
    vectors[:30] = vectors[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    first = np.arange(180)
    for _ in first:
        first = np.array([min(first[i], *first[links[i]], 999) for i in range(180)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 10, [float("nan")] * 10, [None] * 10, [float("inf")] * 10]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    got = sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(df, recall=1).collect())
    expected = [(i, int(links[i].sum()), int(f), i == f) for i, f in enumerate(first)]
    assert got == expected + [(200 + i, 0, 200 + i, True) for i in range(len(odd))]


def test_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(2, [1.0]), (2, [2.0]), (1, [3.0, 0.0]), (0, [-1.0])], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(df).collect())
    assert got == [(0, 0, 0, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_recall_of_links_at_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_VECTORS", 40)
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    some = unit(rng.normal(size=(1000, 32)))
    turned = rng.normal(size=some.shape)
    turned = unit(turned - (turned * some).sum(1, keepdims=True) * some)
    vectors = np.concatenate([some, 0.901 * some + np.sqrt(1 - 0.901**2) * turned])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    links = (unit(vectors) @ unit(vectors).T >= 0.9).sum(1) - 1
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.97 * links.sum()
    # Each vector's only neighbour is its turned copy.
    assert all(found[i] == found[i + 1000] for i in range(1000) if links[i] == links[i + 1000] == 1)


def test_recall_with_few_sampled_vectors_per_list():
    rng = np.random.default_rng(6)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    groups = rng.normal(size=(2000, 64))
    vectors = unit(groups[rng.integers(0, 2000, 8000)] + 0.3 * rng.normal(size=(8000, 64)))
    books = embedding_dedup.fit(vectors[:4000], 800, 0.9, 0.99)
    some, away = vectors[4000:], rng.permutation(vectors)[:4000] - rng.permutation(vectors)[:4000]
    away = unit(away - (away * some).sum(1, keepdims=True) * some)
    near = some @ books.centres.T
    theirs = ((0.9 * some + np.sqrt(1 - 0.9**2) * away) @ books.centres.T).argmax(1)
    assert np.mean(near[np.arange(4000), theirs] >= near.max(axis=1) - books.margin) >= 0.98
