"""Best-fit packing of tokenised documents under several capacities.

A sequence has room for a number of tokens, of documents, and of attention
cost (the sum of squared piece lengths). The longest pieces are placed first.
Each goes to the sequence that fits it best by what is left of all three
capacities, or opens a new one if it fits nowhere.

What a piece needs depends on its length alone, so pieces of one length are
placed together, into groups of sequences that have the same contents. The
work and the size of the plan depend on the number of lengths, not of
documents, and one plan serves the whole corpus.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import pack_ids, tokenizer_file
from tidepool.llm.packing import TextEncoder, load_tokenizer
from tidepool.llm.scratch import save

#: Documents are encoded and handed on in parts of this many.
PART_ROWS = 500


class Capacities(NamedTuple):
    """What one sequence can hold; None is no limit."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        free = self.tokens, self.tokens**2
        return np.array([self.tokens, self.documents or free[0], self.attention or free[1]])

    def longest_piece(self) -> int:
        """Tokens of the longest piece that a sequence can hold."""
        return min(self.tokens, math.isqrt(int(self.limits()[2])))


def needs(length: int) -> np.ndarray:
    """Tokens, documents and attention cost of a piece."""
    return np.array([length, 1, length * length])


class Sequences:
    """Groups of sequences with the same contents: the first one's number, how
    many they are, and what they have left."""

    def __init__(self, limits: np.ndarray):
        self.limits = limits
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.left = np.zeros((0, len(limits)), np.int64)
        self.used = 0

    def add(self, first: int, count: int, left: np.ndarray) -> None:
        if count and left.min() > 0:
            self.first, self.count = np.append(self.first, first), np.append(self.count, count)
            self.left = np.vstack([self.left, left])

    def take(self, need: np.ndarray, weights: np.ndarray, rule: str) -> tuple[int, int | None, np.ndarray]:
        """Remove the group that fits a piece best; a new sequence if none has room.

        Returns its first number, how many there are (None: any number) and what is left."""
        fits = np.flatnonzero((self.left >= need).all(axis=1))
        if not len(fits):
            return self.used, None, self.limits
        left, need = self.left[fits] / self.limits, need / self.limits
        if rule == "norm":
            score = -(weights * (left - need) ** 2).sum(axis=1)
        else:  # of the groups with room, the one whose rest is least like the piece
            score = -(weights * left * need).sum(axis=1)
        best = fits[np.argmax(score)]
        found = int(self.first[best]), int(self.count[best]), self.left[best]
        keep = np.arange(len(self.first)) != best
        self.first, self.count, self.left = self.first[keep], self.count[keep], self.left[keep]
        return found


def place(counts: dict[int, int], capacities: Capacities, rule: Literal["norm", "dot"] = "norm") -> pd.DataFrame:
    """Where the pieces of every length go, given how many there are of each.

    ``norm`` picks the sequence with the smallest weighted norm of what is left
    afterwards, ``dot`` the one with the smallest weighted dot product of the
    piece and what is left before. A capacity weighs as much as all pieces
    together need of it. Returns runs of pieces: those of ``length`` from number
    ``at`` on go to the sequences from ``sequence`` on, ``each`` to a sequence,
    the first at ``offset``."""
    sequences = Sequences(capacities.limits())
    demand = sum((n * needs(length) / sequences.limits for length, n in counts.items()), np.zeros(3))
    weights = demand / max(demand.sum(), 1e-300)
    runs = []
    for length, total in sorted(counts.items(), reverse=True):
        need, at = needs(length), 0
        while at < total:
            first, count, left = sequences.take(need, weights, rule)
            each = int((left // need).min())
            full, rest = divmod(total - at, each)
            if count is None:
                count = full + (rest > 0)
                sequences.used += count
            elif full >= count:
                full, rest = count, 0
            runs.append((length, at, first, each, capacities.tokens - int(left[0])))
            at += full * each + rest
            sequences.add(first, full, left - each * need)
            if rest:
                sequences.add(first + full, 1, left - rest * need)
            sequences.add(first + full + (rest > 0), count - full - (rest > 0), left)
    return pd.DataFrame(runs, columns=["length", "at", "sequence", "each", "offset"]).astype("int64")


def cut_texts(df: DataFrame, tokenizer_path: str, end_id: int, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of all texts with their ids.

    ``number`` counts the pieces of one length within ``part``, a group of
    texts that were cut together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = TextEncoder(load_tokenizer(tokenizer_path)), pack_ids([end_id])
        for batch in batches:
            part, seen = uuid.uuid4().int >> 65, {}
            for low in range(0, len(batch), PART_ROWS):
                rows = []
                for key, text in batch.iloc[low : low + PART_ROWS].itertuples(index=False):
                    ids = encoder.encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * longest)):
                        own = ids[start : start + 4 * longest]
                        length = len(own) // 4
                        number = seen[length] = seen.get(length, -1) + 1
                        rows.append((key, piece, start // 4, length, own, part, number))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "part", "number"])

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids binary, part long, number long")


def place_of(runs: pd.DataFrame):
    """A column function from a piece's length and number to its sequence and offset."""
    most = int(runs["at"].max()) + 1 if len(runs) else 1

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        own = runs.sort_values(["length", "at"])
        # Numbers beyond the last run of a length still belong to it.
        keys = own["length"].to_numpy() * most + own["at"].to_numpy()
        wanted = length.to_numpy() * most + np.minimum(number.to_numpy(), most - 1)
        run = own.iloc[np.searchsorted(keys, wanted, "right") - 1]
        sequence, place = np.divmod(number.to_numpy() - run["at"].to_numpy(), run["each"].to_numpy())
        return pd.DataFrame(
            {
                "sequence_id": run["sequence"].to_numpy() + sequence,
                "offset": run["offset"].to_numpy() + place * length.to_numpy(),
            }
        )

    return find


def pack_best_fit(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacities: Capacities,
    rule: Literal["norm", "dot"] = "norm",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all texts into few sequences that keep every capacity.

    Each text ends with ``end_id``. Texts longer than a sequence are cut into
    pieces that fill one, and a shorter last piece; others stay whole.

    Returns one row per piece: ``id_col``, ``piece`` from 0, ``start`` and
    ``length`` in the text's ids, ``ids`` (packed), ``sequence_id`` from 0 and
    ``offset``, without gaps. Null and empty texts are ``end_id`` alone, and
    repeated rows are packed each. An empty table gives no rows."""
    longest = capacities.longest_piece()
    pieces = save(cut_texts(df, tokenizer_path, end_id, longest, id_col, text_col))
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most one row per length, so the driver gets no more rows than a sequence has tokens.
    counts = dict(per_part.groupBy("length").agg(F.sum("n")).collect())
    earlier = Window.partitionBy("length").orderBy("part")
    before = per_part.select("part", "length", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    found = place_of(place(counts, capacities, rule))("length", F.col("number") + F.col("before"))
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("place", found)
        .select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went when packed into as few sequences
    of 2048 tokens as possible, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_best_fit(documents, tokenizer_file("word_bpe_49k.json"), 0, Capacities(2048))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
