"""Alignment of two tokenizers' tokens, by sparse matrix products.

A matrix of tokens by bytes says which bytes of the texts a token covers. The
product of one tokenizer's matrix with the other's transposed gives all pairs
of tokens that overlap. Where neither token of a pair goes on in the next one,
both tokenizers end a token, which cuts the text into groups. Matrices of
groups by token ids then give, again as a product, how often each pair of ids
shares a group. Matrices are in compressed sparse rows and are multiplied row
by row (Gustavson's algorithm), many texts at a time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidepool.llm.byte_bpe import tokenizer_file
from tidepool.llm.packing import byte_letters, load_tokenizer
from tidepool.llm.scratch import save

#: Texts are aligned in parts of about this many characters, whole texts each.
PART_CHARS = 1 << 18
#: Ids of this many distinct words are remembered by a task.
REMEMBERED_WORDS = 600_000
#: Texts whose links are counted together before they are shuffled.
BLOCK_ROWS = 500

_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")


class Rows(NamedTuple):
    """A sparse matrix: row i has ``columns`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def compress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
    """The matrix with the given entries; entries of one place are added up."""
    if not len(rows):
        return Rows(np.zeros(n_rows + 1, np.int64), columns, values)
    places = rows * (int(columns.max()) + 1) + columns
    if (places[1:] < places[:-1]).any():
        order = np.argsort(places, kind="stable")
        rows, columns, values, places = rows[order], columns[order], values[order], places[order]
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    starts = np.concatenate(([0], np.cumsum(np.bincount(rows[first], minlength=n_rows))))
    return Rows(starts, columns[first], np.add.reduceat(values, first))


def transpose(m: Rows, n_columns: int) -> Rows:
    return compress(m.columns, m.row_of_each(), m.values, n_columns)


def multiply(left: Rows, right: Rows) -> Rows:
    """Row by row: every entry of a left row adds the right row that its column names."""
    widths = np.diff(right.starts)[left.columns]
    before = np.cumsum(widths) - widths
    take = np.arange(widths.sum()) + np.repeat(right.starts[left.columns] - before, widths)
    rows = np.repeat(left.row_of_each(), widths)
    return compress(rows, right.columns[take], np.repeat(left.values, widths) * right.values[take], len(left.starts) - 1)


def token_bytes(lengths: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of the given lengths that follow one another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate(([0], ends)), np.arange(total), np.ones(total, np.int64))


def shared_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, for two ways to cut the same bytes into tokens."""
    a, b = token_bytes(a_lengths), token_bytes(b_lengths)
    overlaps = multiply(a, transpose(b, len(b.columns)))
    a_token, b_token = overlaps.row_of_each(), overlaps.columns
    cut = (a_token[1:] != a_token[:-1]) & (b_token[1:] != b_token[:-1])
    group = np.concatenate(([0], np.cumsum(cut)))[: len(a_token)]
    a_group, b_group = np.empty(len(a_lengths), np.int64), np.empty(len(b_lengths), np.int64)
    a_group[a_token], b_group[b_token] = group, group
    return a_group, b_group


class PairEncoder(dict):
    """Packed ids of both tokenizers for words with the white space before them.

    Neither vocabulary has tokens that go on after a space or line feed that
    follows another character, so words can be encoded one by one. A word's
    value is None if a tokenizer doesn't give its bytes back."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = load_tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
        letters = byte_letters()
        self.a_bytes = [
            bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
            for token in map(self.a.id_to_token, range(self.a.get_vocab_size()))
        ]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        a = self.a.encode(word, add_special_tokens=False).ids
        # A space alone ends a text. Without it nothing is left, and nothing gets no token.
        b = self.b.encode(word.removeprefix(" ")) if word != " " else [self.b.piece_to_id("\u2581")]
        if not word.startswith(" "):
            b = b[1:]  # the space that the tokenizer puts before every text
        wanted = word.encode()
        exact = b"".join(map(self.a_bytes.__getitem__, a)) == wanted == b"".join(map(self.b_bytes.__getitem__, b))
        self[word] = found = (array("I", a).tobytes(), array("I", b).tobytes()) if exact else None
        return found

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of a text after a space; none if its bytes don't come back."""
        if not text:
            return b"", b""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = [self[word] for word in _WORD_START.split(" " + text)]
        if None in words:
            return b"", b""
        a, b = zip(*words, strict=True)
        return b"".join(a), b"".join(b)


@lru_cache(maxsize=2)
def load_pair(a_path: str, b_path: str) -> PairEncoder:
    return PairEncoder(a_path, b_path)


@lru_cache(maxsize=2)
def written_ids(size: int) -> np.ndarray:
    """Ids as text with the sign that follows them: next id, next tokenizer, next group."""
    return np.array([[f"{i}{sign}" for i in range(size)] for sign in ",|;"], object)


def align_texts(encoder: PairEncoder, texts: list[str | None]) -> pd.DataFrame:
    """Groups and links of some texts, worked out in one go."""
    encoded = [encoder.encode(text) for text in texts]
    n_a, n_b = (np.array([len(x[side]) // 4 for x in encoded]) for side in (0, 1))
    a, b = (np.frombuffer(b"".join(x[side] for x in encoded), "<u4").astype(np.int64) for side in (0, 1))
    a_group, b_group = shared_groups(encoder.a_lengths[a], encoder.b_lengths[b])
    n_groups = int(a_group[-1]) + 1 if len(a) else 0
    one_a, one_b = np.ones_like(a), np.ones_like(b)

    # Per text, its ids of one tokenizer by its groups, times the groups by the other's ids.
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    text_ids, own_row = np.unique(text_of_a * len(encoder.a_lengths) + a, return_inverse=True)
    ids_by_group = compress(own_row, a_group, one_a, len(text_ids))
    links = multiply(ids_by_group, compress(b_group, b, one_b, n_groups))
    text_of_link, a_of_link = np.divmod(text_ids[links.row_of_each()], len(encoder.a_lengths))
    link_ends = np.searchsorted(text_of_link, np.arange(len(texts) + 1))
    columns = [x.astype("<u4") for x in (a_of_link, links.columns, links.values)]
    packed = [b"".join(x[low:high].tobytes() for x in columns) for low, high in zip(link_ends, link_ends[1:], strict=False)]

    # Each group's ids of one tokenizer, then of the other, as text.
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)].astype(int) for g in (a_group, b_group))
    size = max(len(encoder.a_lengths), len(encoder.b_lengths))
    words = np.empty(len(a) + len(b), object)
    words[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = written_ids(size)[last_a, a]
    words[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = written_ids(size)[2 * last_b, b]
    ends = np.concatenate(([0], np.cumsum(n_a + n_b)))
    groups = ["".join(words[low:high].tolist())[:-1] for low, high in zip(ends, ends[1:], strict=False)]
    text_of_group = np.zeros(n_groups, np.int64)
    text_of_group[a_group] = text_of_a
    return pd.DataFrame(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(text_of_group, minlength=len(texts)),
            "n_links": np.bincount(text_of_link, links.values, len(texts)).astype(np.int64),
            "groups": groups,
            "links": packed,
        }
    )


def parts(texts: pd.Series, size: int = PART_CHARS) -> Iterator[slice]:
    """Consecutive texts of about ``size`` characters together."""
    part = (texts.str.len().fillna(0).cumsum() // size).to_numpy()
    bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(texts)]
    yield from (slice(low, high) for low, high in zip(bounds, bounds[1:], strict=False) if low < high)


def align(df: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) with those of a piece tokenizer (b).

    Both encode each text after a space. Returns one row per row of ``df``:
    ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and two columns of
    detail. ``groups`` has the ids of both within the smallest spans at whose
    ends both end a token, as ``a1,a2|b1;a3|b2,b3``. ``links`` has each pair of
    ids that shares a group once: all a ids, all b ids, then how often, as
    little-endian unsigned 32-bit integers.

    Texts that are null or empty, or whose bytes a tokenizer doesn't give back,
    have no tokens: counts are 0 and the details empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_pair(a_path, b_path)
        for batch in batches:
            for part in parts(batch["text"]):
                rows = batch.iloc[part]
                found = align_texts(encoder, rows["text"].tolist())
                found.insert(0, "id", rows["id"].to_numpy())
                yield found

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def unpack_links(links: bytes) -> np.ndarray:
    """Three rows: a ids, b ids, and how often a text has each pair linked."""
    return np.frombuffer(links, "<u4").reshape(3, -1).astype(np.int64)


def linked_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block, the pairs of ids that its texts have linked, and in how many texts."""
    for batch in batches:
        for block, rows in batch.groupby("block"):
            a, b, _ = np.concatenate([unpack_links(x) for x in rows["links"]], axis=1)
            pairs, texts = np.unique(a << 32 | b, return_counts=True)
            yield pd.DataFrame({"block": block, "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "texts": texts})


def score_links(aligned: DataFrame) -> DataFrame:
    """Append how common each text's links are among all texts.

    A pair's count is the number of texts that have it linked. ``n_best`` is
    the number of a text's links whose count is the highest of their a id,
    ties included, and ``count_sum`` adds up the counts of all its links.
    Takes rows of :func:`align` and keeps all their columns but ``links``.

    Texts are taken in blocks. A pair that is in nearly every text is shuffled
    once per block, not once per text."""
    number = F.monotonically_increasing_id()
    saved = save(aligned.withColumn("__row", number).withColumn("__block", F.floor(number / BLOCK_ROWS)))
    linked = saved.where(F.length("links") > 0).select(F.col("__row").alias("row"), F.col("__block").alias("block"), "links")
    pairs = save(linked.select("block", "links").mapInPandas(linked_pairs, "block long, a long, b long, texts long"))
    counts = save(pairs.groupBy("a", "b").agg(F.sum("texts").alias("texts")))
    highest = F.max("texts").over(Window.partitionBy("a"))
    counts = counts.withColumn("best", (F.col("texts") == highest).cast("long"))
    own = pairs.select("block", "a", "b").join(counts, ["a", "b"])

    def add_up(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        known = counted["a"].to_numpy() << 32 | counted["b"].to_numpy()
        order = np.argsort(known)
        known, values = known[order], counted[["best", "texts"]].to_numpy()[order]
        out = []
        for row in texts.itertuples(index=False):
            a, b, times = unpack_links(row.links)
            out.append((row.row, *(times @ values[np.searchsorted(known, a << 32 | b)]).tolist()))
        return pd.DataFrame(out, columns=["__row", "n_best", "count_sum"])

    scores = linked.groupBy("block").cogroup(own.groupBy("block")).applyInPandas(add_up, "__row long, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    return (
        saved.drop("links", "__block")
        .join(scores, "__row", "left")
        .withColumns({name: F.coalesce(name, none) for name in ("n_best", "count_sum")})
        .drop("__row")
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document, with
    a digest of the groups."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
