"""Token alignment against walking along both tokenizers' tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from tidepool.llm import alignment
from tidepool.llm.packing import load_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
A_PATH, B_PATH = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    "It's a naïve test, isn't it? 12,345.67 <|endoftext|> </s> <0x41>",
    "a  b\n\nc \n", "\n\n x", "   ", " a", "\t\tif x:\r\n\t\t\treturn 1\r\n", "a\x1cb \x00 c\u00a0d \u2003e",
    "日本語のテキスト、です。\u3000ok", "e\u0301 \u0301x", "👩‍👩‍👧‍👦👍🏽" * 20, "x" * 3000, "It's a naïve test",
    "It ends with a space ", "\u65e5 ",
]


def tokens(text):
    """Ids and end positions in bytes of both tokenizers, whole text at once."""
    encoder = alignment.load_pair(A_PATH, B_PATH)
    a = load_tokenizer(A_PATH).encode(" " + text, add_special_tokens=False).ids
    b = SentencePieceProcessor(model_file=B_PATH).encode(text)
    return [list(zip(ids, np.cumsum([len(of[i]) for i in ids]))) for ids, of in ((a, encoder.a_bytes), (b, encoder.b_bytes))]


def groups_of(text):
    a, b = tokens(text)
    out, start = [], 0
    for end in sorted({end for _, end in a} & {end for _, end in b}):
        out.append(tuple([i for i, at in side if start < at <= end] for side in (a, b)))
        start = end
    return out


def test_groups_and_counts_equal_a_walk_along_the_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PART_CHARS", 50)
    monkeypatch.setattr(alignment, "BLOCK_ROWS", 3)
    none = [None, "", "a lower block \u2581 is a space to one tokenizer"]
    texts = TEXTS + TEXTS[:3] + none
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_a int, block string").repartition(3)
    out = {r.doc_id: r for r in alignment.score_links(alignment.align(df, A_PATH, B_PATH)).collect()}

    links = [Counter((a, b) for own_a, own_b in groups_of(t) for a in own_a for b in own_b) if t not in none else Counter() for t in texts]
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        groups = [] if text in none else groups_of(text)
        assert out[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (out[i].n_a, out[i].n_b, out[i].n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert out[i].n_links == sum(links[i].values())
        assert out[i].n_best == sum(n for pair, n in links[i].items() if counts[pair] == highest[pair[0]])
        assert out[i].count_sum == sum(n * counts[pair] for pair, n in links[i].items())


def test_products_equal_dense_ones():
    rng = np.random.default_rng(7)
    left, right = (rng.integers(0, 3, size) * rng.integers(0, 2, size) for size in ((9, 6), (6, 11)))
    sparse = lambda m: alignment.compress(*np.nonzero(m), m[np.nonzero(m)], len(m))
    found, dense = alignment.multiply(sparse(left), sparse(right)), np.zeros((9, 11), int)
    dense[found.row_of_each(), found.columns] = found.values
    assert (dense == left @ right).all()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align(df, A_PATH, B_PATH)).count() == 0
