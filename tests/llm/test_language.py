"""Language identification: the forward pass against all segmentations, and held-out accuracy."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import language
from tidepool.llm.byte_bpe import load_ranks, tokenizer_file


def test_forward_sums_all_segmentations():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = load_ranks(path)
    chances = np.random.default_rng(0).random((max(ranks.values()) + 1, 2)) / 50
    scorer = language.WordScorer(language.Model(("x", "y"), chances, path))

    def total(data: bytes) -> np.ndarray:
        if not data:
            return np.ones(2)
        ends = range(1, len(data) + 1)
        return sum(chances[ranks[data[:n]]] * total(data[n:]) for n in ends if data[:n] in ranks)

    words = ["the", "über", "a", "naïvement", "東"]
    expected = [np.log(total(f" {w}".encode())) for w in words]
    assert np.allclose(scorer.score_words(words), expected)
    long = ["donaudampfschifffahrtsgesellschaftskapitän" * 30, "x" * 33, "東京都" * 40]
    for word, score in zip(long, scorer.score_words(long), strict=True):
        data = f" {word}".encode()
        sums = [[Fraction(1)] * 2]
        for end in range(1, len(data) + 1):
            pieces = [(data[start:end], sums[start]) for start in range(max(0, end - 40), end) if data[start:end] in ranks]
            sums.append([sum(Fraction(chances[ranks[p], k]) * before[k] for p, before in pieces) for k in range(2)])
        assert np.allclose(score, [math.log(x.numerator) - math.log(x.denominator) for x in sums[-1]])
    texts = [["the", "the", "a"], [], ["a"]]
    assert np.allclose(scorer.text_scores(texts)[0], 2 * expected[0] + expected[2])


def test_held_out_accuracy(spark, data_root):
    out = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    both = out.join(truth.select("doc_id", "lang"), "doc_id").where("held_out")
    assert both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "en"), (1, "", "en"), (2, "12 ½ _ !", "en"), (3, "the cat and the dog", "en")]
    rows += [(4, "der Hund und die Katze", "de"), (5, "the " * 60_000, None), (5, "the end", None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    got = language.predict(df, language.fit(df, path)).collect()
    wanted = [(1, "und"), (1, "und"), (2, "und"), (3, "en"), (4, "de"), (5, "en"), (5, "en")]
    assert sorted((r.doc_id, r.lang_pred) for r in got) == wanted
    assert all(0 <= r.score <= 1 for r in got)
    none = language.fit(df.limit(0), path)
    assert {r.lang_pred for r in language.predict(df, none).collect()} == {"und"}
