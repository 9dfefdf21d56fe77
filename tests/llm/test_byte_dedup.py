"""Removal of repeated byte strings against a search of all strings."""

from __future__ import annotations

import random

import numpy as np

from tidepool.llm import byte_dedup
from tidepool.llm.byte_dedup import remove_repeated_strings


def expected(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, bytes]]:
    texts = [(i, (t or "").encode()) for i, t in rows]
    owner: dict[bytes, int] = {}
    for i, data in texts:
        for at in range(len(data) - 49):
            owner[data[at : at + 50]] = min(i, owner.get(data[at : at + 50], i))
    out = []
    for i, data in texts:
        gone = set()
        for at in range(len(data) - 49):
            if owner[data[at : at + 50]] < i:
                gone |= set(range(at, at + 50))
        out.append((i, len(gone), bytes(b for at, b in enumerate(data) if at not in gone)))
    return sorted(out)


def test_equals_a_search_of_all_strings(spark):
    rng = random.Random(4)
    letters = "abcdé \n"
    passages = ["".join(rng.choices(letters, k=rng.randint(30, 200))) for _ in range(12)]
    passages += ["ab" * 60, "x" * 90, "x" * 49, "é" * 25]
    texts = [None, "", "short", *passages]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            low = rng.randrange(len(passage))
            parts.append(passage[low:] if rng.random() < 0.4 else passage)
            parts.append("".join(rng.choices(letters, k=rng.randint(0, 20))))
        texts.append("".join(parts))
    rows = [(rng.randrange(120), t) for t in texts]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, chunk int")
    got = remove_repeated_strings(df).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == expected(rows)
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in got)


def test_missing_ids_long_texts_and_no_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh ", k=300_000))
    rows = [(1, long), (2, long[:1000] + long[999:]), (None, long), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in remove_repeated_strings(df).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (2, 0, 0), (2, 300_001, 1)]
    assert remove_repeated_strings(df.limit(0)).count() == 0


def test_segments_do_not_depend_on_the_parts(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=rng.choice([0, 10, 49, 50, 400]))).encode() for _ in range(40)]
    whole = byte_dedup.segments(texts)
    monkeypatch.setattr(byte_dedup, "PART_BYTES", 300)
    assert all(np.array_equal(a, b) for a, b in zip(whole, byte_dedup.segments(texts), strict=True))


def test_each_chunk_sends_its_anchors_once_to_a_bucket(spark):
    """However the texts were spread before, so that rows don't grow with chunks times partitions."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=300)).encode(), i % 4) for i in range(200)]
    rows += [(i + 200, text, chunk) for i, text, chunk in rows]
    docs = spark.createDataFrame(rows, "id long, text binary, chunk long").repartition(16)
    found = byte_dedup.shared_anchors(docs, 3)
    assert found.count() == 4 * 3


def test_pieces_of_a_bucket_are_compared_like_the_whole(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=5000))
    df = spark.createDataFrame([(1, text), (2, text[100:4000]), (3, "new" + text[2000:])], "doc_id long, text string")
    monkeypatch.setattr(byte_dedup, "PART_BYTES", 300)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated_strings(df).collect()}
    assert got == {1: (0, text.encode()), 2: (3900, b""), 3: (3000, b"new")}
