"""Packing: every id lies in one piece, nothing is padded, and windows keep the mixture."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tidepool.llm import packing
from tidepool.llm.byte_bpe import tokenizer_file

TEXTS = [None, "", "It's SPLIT, here.", "naïve ÀÉ x", "東京 Σας\x1c a\0b", "<|endoftext|> ½ a1b22"]


def test_text_encoder_equals_the_tokenizer():
    tokenizer = packing.load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    texts = [t or "" for t in TEXTS] + ["word " * 2000, "It's SPLIT, here."]
    texts += ["ende!!. l'été's ... 'tis x_ _y don't' a.b., (368)", "İx ǅ \x85 \xa0y"]
    encoder = packing.TextEncoder(tokenizer)
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_packs_every_id_once_without_padding(spark, copies):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*TEXTS, "many words of one text " * 300][: 7 * copies] * copies
    rows = [(i // 2, t, None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, offset int")
    out = packing.pack(df, path, end_id=2, size=256, quantum=64).collect()

    tokenizer = packing.load_tokenizer(path)
    wanted = sorted((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, t, _, _ in rows)
    assert sum(len(w[1]) for w in wanted) == sum(len(r.ids) // 4 for r in out)
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for r in out:
        ids = tuple(np.frombuffer(r.ids, "<u4").tolist())
        by_doc[r.doc_id].add((r.start, ids))
        by_sequence[r.sequence_id].append((r.offset, len(ids)))
        assert any(w[0] == r.doc_id and w[1][r.start : r.start + len(ids)] == ids for w in wanted)
    lengths = []
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        lengths.append(at)
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths)
    assert sorted(by_sequence) == list(range(len(lengths)))


@pytest.mark.parametrize("targets", [None, {"a": 3.0, "b": 1.0}])
def test_windows_keep_the_target_proportions(spark, targets):
    rows = [(i, "w " * (30 + i % 50), "a" if i % 4 else "b") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = packing.pack(df, tokenizer_file("word_bpe_49k.json"), 2, 1024, 128, targets).collect()
    got = defaultdict(lambda: defaultdict(int))
    for r in out:
        got[r.sequence_id][r.source] += len(r.ids) // 4
    full = [w for n, w in sorted(got.items()) if sum(w.values()) == 1024]
    sent = np.cumsum([w["b"] for w in full])
    due = 1024 * np.arange(1, len(full) + 1) / 4
    assert np.abs(sent - due)[:-3].max() <= 3 * 128


def test_rejects_a_quantum_longer_than_a_sequence(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.range(1), "", 2, size=8, quantum=9)
