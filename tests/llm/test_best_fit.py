"""Best-fit packing: every id in one place, capacities kept, few sequences."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import best_fit
from tidepool.llm.best_fit import Capacities, pack_best_fit, place
from tidepool.llm.packing import load_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, capacities):
    """``pieces`` are length, sequence and offset."""
    by_sequence = {}
    for length, sequence, offset in pieces:
        by_sequence.setdefault(sequence, []).append((offset, length))
    for own in by_sequence.values():
        own.sort()
        ends = np.cumsum([length for _, length in own])
        assert [offset for offset, _ in own] == [0, *ends[:-1]]
        assert ends[-1] <= capacities.tokens
        assert len(own) <= (capacities.documents or len(own))
        assert sum(length**2 for _, length in own) <= (capacities.attention or math.inf)
    return len(by_sequence)


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacities", [Capacities(64), Capacities(64, 4), Capacities(64, None, 1500), Capacities(64, 5, 900)])
def test_documents_come_back_whole(spark, monkeypatch, capacities, rule):
    monkeypatch.setattr(best_fit, "PART_ROWS", 7)
    rng = np.random.default_rng(5)
    texts = [" ".join(["word"] * int(n)) for n in rng.exponential(20, 300)] + [None, "", "word " * 1000]
    rows = [(i % 250, text, "x", 1) for i, text in enumerate(texts)]  # some ids repeat
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int").repartition(4)
    out = pack_best_fit(df, TOKENIZER, 0, capacities, rule).collect()
    check([(r.length, r.sequence_id, r.offset) for r in out], capacities)

    encode = lambda text: [*load_tokenizer(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0]
    longest = capacities.longest_piece()
    wanted = Counter()
    for doc_id, text, *_ in rows:
        ids = encode(text)
        for piece, start in enumerate(range(0, len(ids), longest)):
            own = ids[start : start + longest]
            wanted[doc_id, piece, start, len(own), np.array(own, "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in out) == wanted


def test_plan_needs_no_more_sequences_than_tokens_fill():
    rng = np.random.default_rng(6)
    counts = Counter(np.minimum(rng.exponential(400, 20_000).astype(int) + 1, 2048).tolist())
    runs = place(dict(counts), Capacities(2048))
    pieces = []
    for length, own in runs.groupby("length"):
        ends = [*own["at"][1:], counts[length]]
        for run, end in zip(own.itertuples(), ends):
            pieces += [(length, run.sequence + n // run.each, run.offset + n % run.each * length) for n in range(end - run.at)]
    assert Counter(length for length, *_ in pieces) == counts
    assert check(pieces, Capacities(2048)) == math.ceil(sum(n * length for length, n in counts.items()) / 2048)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_best_fit(df, TOKENIZER, 0, Capacities(64)).count() == 0
