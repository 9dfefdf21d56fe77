"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import glob
import random

import pytest

from tidepool.llm import jaccard
from tidepool.llm.components import components
from tidepool.session import job_dir


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (301, 300)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert got == expected


def all_pairs(rows: list[tuple]) -> tuple[list[int], list[int]]:
    """Links per row, and the first row of each row's group."""
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    linked = [[j for j, b in enumerate(sets) if i != j and near(a, b)] for i, a in enumerate(sets)]
    first = list(range(len(rows)))
    for _ in rows:
        first = [min([first[i], *(first[j] for j in own)]) for i, own in enumerate(linked)]
    return [len(own) for own in linked], first


@pytest.mark.parametrize("bucket_sets", [6, 256])
def test_equals_all_pairs(spark, monkeypatch, bucket_sets):
    monkeypatch.setattr(jaccard, "BUCKET_SETS", bucket_sets)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "one two", "one two", "long " * 30_000]
    for size in (1, 2, 5, 40):
        base = rng.choices(vocabulary, k=120)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, node string")
    got = {r.doc_id: r for r in jaccard.near_duplicates(df).collect()}
    links, first = all_pairs(rows)
    assert [got[i].n_links for i in range(len(rows))] == links
    assert [got[i].class_id for i in range(len(rows))] == first
    assert [got[i].kept for i in range(len(rows))] == [i == f for i, f in enumerate(first)]


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "x y z"), (None, None)]
    out = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.kept) for r in out)
    assert got == [(0, 0, 0, True), (0, 1, 2, False), (1, 1, 0, True), (1, 1, 2, False), (1, 1, 2, True)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(empty).count() == 0


def test_signatures_and_token_sets_are_deleted_after_use(spark):
    folders = lambda: set(glob.glob(job_dir(spark, "llm").removeprefix("file:") + "/*"))
    before = folders()
    rows = [(i, f"a b c d e f g h i j k l m n o p q r s t u v w x y z {i % 3}") for i in range(9)]
    out = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    left = folders() - before
    columns = {c for folder in left for c in spark.read.parquet(folder).columns}
    assert "node" in columns and not columns & {"signature", "tokens"}
    assert [r.n_links for r in out.collect()] == [8] * 9
