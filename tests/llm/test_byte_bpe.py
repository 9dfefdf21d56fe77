"""Byte-level BPE against the tokenizer library on whole texts."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.llm import byte_bpe

RANKS = "byte_bpe_multi_50k.tiktoken"

TEXTS = [
    None,
    "",
    " ",
    "It's  two   spaces\n\n and\tmore 1234 ...!",
    "naïve Ärger 東京 🙂 \u200b end ",
    "x" * 3000,
    "  leading\n",
    "It's  two   spaces\n\n and\tmore 1234 ...!",
]


def test_encodes_as_the_library_and_decodes_to_the_text(spark):
    path = byte_bpe.tokenizer_file(RANKS)
    encoding = byte_bpe.load_encoding(path)
    rows = [(i % 7, text, "ids", 5) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    encoded = byte_bpe.encode(df, path)
    out = encoded.withColumn("bytes", byte_bpe.decoder(path)("ids")).collect()
    assert len(out) == len(TEXTS)
    expected = sorted((i % 7, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS))
    got = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.bytes)) for r in out)
    assert got == expected
    assert all(r.n_tokens == len(r.ids) // 4 for r in out)


@pytest.mark.parametrize("size", [1, 2, 5, 17])
def test_safe_parts_keep_the_ids(size):
    encoding = byte_bpe.load_encoding(byte_bpe.tokenizer_file(RANKS))
    for text in filter(None, TEXTS):
        parts = list(byte_bpe.safe_parts(text, size))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(df, byte_bpe.tokenizer_file(RANKS)).count() == 0
