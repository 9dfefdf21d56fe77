"""Language identification by segmentation-marginalised unigrams.

A language is a probability for every piece of a fixed public vocabulary of
byte strings. The probability of a word is the sum over all ways to cut it
into pieces, which a forward pass over its bytes adds up; a text multiplies
its words. Learning counts the pieces of a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import load_encoding, load_ranks, safe_parts, tokenizer_file

UNKNOWN = "und"
#: About so many labelled texts of each language are learned from.
SAMPLE_TEXTS = 3000
#: Added to the count of every piece.
SMOOTHING = 0.05
#: After this many bytes of a word, its probabilities are scaled up, so that they stay above zero.
SCALED_BYTES = 32
#: Texts are scored together up to about this many characters.
SCORED_CHARS = 2_000_000
#: Scores of this many distinct words are remembered by a task.
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@lru_cache(maxsize=2)
def piece_trie(ranks_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary's pieces that words can hold, as a trie in arrays.

    Returns the class of each byte, the next state by state and class (0: no
    such piece), and the piece that ends in each state (-1: none). State 1 is
    the root."""
    ranks = load_ranks(ranks_path)
    usable = [p for p in ranks if not re.search(rb"[\0-\x1f!-`{-\x7f]", p)]
    used = sorted(set(b"".join(usable)))
    classes = np.zeros(256, np.int32)
    classes[used] = np.arange(1, len(used) + 1)
    states: dict[tuple[int, int], int] = {}
    piece_at = {}
    for piece in usable:
        state = 1
        for byte in piece:
            state = states.setdefault((state, byte), len(states) + 2)
        piece_at[state] = ranks[piece]
    step = np.zeros((len(states) + 2, len(used) + 1), np.int32)
    for (state, byte), target in states.items():
        step[state, classes[byte]] = target
    pieces = np.full(len(states) + 2, -1, np.int64)
    pieces[list(piece_at)] = list(piece_at.values())
    return classes, step, pieces


@dataclass(frozen=True)
class Model:
    """Languages and, by piece and language, probabilities of the pieces."""

    languages: tuple[str, ...]
    probabilities: np.ndarray
    ranks_path: str


def fit(
    labelled: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
) -> Model:
    """Learn piece probabilities from about ``sample_texts`` texts per language.

    The sample goes by a hash of the id, so it does not depend on the order or
    the partitions of the rows. Rows without a text, language or id are left
    out. No rows give a model without languages."""
    rows = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("at")
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col(id_col).isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), np.zeros((0, 0)), ranks_path)
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_texts / n)))
    sample = rows.where(F.pmod("at", F.lit(1_000_000)) < F.try_element_at(share, "lang") * 1_000_000)

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for lang, same in batch.groupby("lang"):
                ids = np.concatenate(
                    [
                        np.asarray(encoding.encode_ordinary(part), np.int64)
                        for text in same["text"]
                        for part in safe_parts("".join(f" {w}" for w in words_of(text)))
                    ]
                )
                pieces, n = np.unique(ids, return_counts=True)
                yield pd.DataFrame({"lang": lang, "piece": pieces, "n": n})

    counted = sample.select("lang", "text").mapInPandas(count_pieces, "lang string, piece long, n long")
    # At most one row for each language and piece of the vocabulary.
    found = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((max(load_ranks(ranks_path).values()) + 1, len(languages)), SMOOTHING)
    columns = found["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    counts[found["piece"].to_numpy(np.int64), columns] += found["n"].to_numpy(float)
    return Model(languages, counts / counts.sum(axis=0), ranks_path)


class WordScorer:
    """Log probabilities of words by language; remembers those it has seen."""

    def __init__(self, model: Model):
        self.classes, self.step, pieces = piece_trie(model.ranks_path)
        self.longest = 1 + max(map(len, load_ranks(model.ranks_path)))
        self.chance = np.where(pieces[:, None] < 0, 0.0, model.probabilities[pieces])
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.scores = np.zeros((0, self.chance.shape[1]))

    def text_scores(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, given as words, the sum over its words."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        known = len(self.numbers)
        numbers = [list(map(self.numbers.__getitem__, words)) for words in texts]
        added = self.score_words(list(islice(self.numbers, known, None)))
        self.scores = np.concatenate([self.scores, added])
        return [self.scores[own].sum(axis=0) for own in numbers]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, preceded by a space, in each language."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            data = f" {word}".encode()
            size = len(data) if len(data) <= SCALED_BYTES else 1 << (len(data) - 1).bit_length()
            by_length[size].append((i, data))
        out = np.zeros((len(words), self.chance.shape[1]))
        for size, same in by_length.items():
            # No piece has a null byte, so nothing follows the end of a shorter word.
            data = np.frombuffer(b"".join(word.ljust(size, b"\0") for _, word in same), np.uint8).reshape(-1, size)
            out[[i for i, _ in same]] = self.forward(self.classes[data], np.array([len(word) for _, word in same]))
        return out

    def forward(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probabilities of the first bytes of each row, over all segmentations."""
        n, size = data.shape
        total = np.zeros((size + 1, n, self.chance.shape[1]))
        total[0] = 1
        scaled = np.zeros_like(total[0])
        for start in range(size):
            if start and start % SCALED_BYTES == 0:
                now = np.where(total[start] > 0, total[start], 1)
                total[start : start + self.longest] /= now
                scaled += np.log(now)
            rows = np.flatnonzero(lengths > start)
            state = np.ones(len(rows), np.int32)
            for end in range(start, size):
                state = self.step[state, data[rows, end]]
                alive = state > 0
                rows, state = rows[alive], state[alive]
                if not len(rows):
                    break
                total[end + 1, rows] += total[start, rows] * self.chance[state]
        return np.log(np.maximum(total[lengths, np.arange(n)], np.finfo(float).tiny)) + scaled


def predictor(spark: SparkSession, model: Model):
    """A column function from texts to ``lang_pred`` and ``score``.

    ``score`` is the probability of the language given the whole text, with
    all languages as likely beforehand. A null text, one without letters, or a
    model without languages gives ``und`` and 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        scorer = WordScorer(fitted) if fitted.languages else None
        for batch in batches:
            batch = batch.fillna("").reset_index(drop=True)
            found = [(UNKNOWN, 0.0)] * len(batch)
            for _, part in batch.groupby(batch.str.len().cumsum() // SCORED_CHARS, sort=False):
                texts = [words_of(text) for text in part]
                scores = scorer.text_scores(texts) if scorer else ()
                for at, words, score in zip(part.index, texts, scores, strict=False):
                    if any(map(str.isalpha, chain.from_iterable(words))):
                        best = int(score.argmax())
                        chance = float(1 / np.exp(score - score[best]).sum())
                        found[at] = fitted.languages[best], chance
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return language


def predict(
    df: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every row's text, as :func:`predictor` gives it.

    Returns ``id_col``, ``lang_pred`` and ``score``. Repeated rows stay; other
    columns are left out."""
    language = predictor(df.sparkSession, model)(text_col).alias("language")
    return df.select(id_col, language).select(id_col, "language.lang_pred", "language.score")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of the ids that no model here learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~held_out()), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
