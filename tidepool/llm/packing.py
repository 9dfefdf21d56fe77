"""Mixture-controlled packing of tokenised documents into sequences.

Documents queue by source. Deficit round robin serves the queues: each turn
sends up to a quantum of tokens, and a source that has sent more than its
target waits while the others catch up. The time of a turn is the tokens its
source has sent so far over the source's target, which prefix sums give for
all turns at once. Ordering turns by it equals running the rounds one after
another, so what a source is owed carries over from window to window and from
partition to partition.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.byte_bpe import pack_ids, tokenizer_file
from tidepool.llm.scratch import save

#: Most tokens that a source sends in one turn.
QUANTUM = 1024
#: Prefix sums run inside groups of about this many rows, and over the groups' sums.
GROUP_ROWS = 500
#: Ids of this many distinct words are remembered by a task.
REMEMBERED_WORDS = 300_000

#: Texts with such characters are encoded whole: separators that only Python
#: counts as white space, and letters whose form depends on their neighbours.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_NEEDS_WHOLE = re.compile("[\x1c-\x1fİ]|[^\0-ɏ]")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """Packed ids of lower-case words, worked out when first asked for.

    Signs after a word are one token run of their own, and a word of letters
    only needs no further splitting."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.as_letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            letters = word
            if not word.isascii():
                letters = "".join(map(self.as_letters.__getitem__, word.encode()))
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
            packed = array("I", ids).tobytes()
        elif (stem := word.rstrip(punctuation)) and len(stem) < len(word):
            packed = self[stem] + self[word[len(stem) :]]
        else:
            packed = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = packed
        return packed


class TextEncoder:
    """Encodes texts with a tokenizer that lowers case and never spans white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = WordIds(tokenizer)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        if (_ODD_SPACE if text.isascii() else _NEEDS_WHOLE).search(text):
            return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, text.lower().split()))


def tokenise(df: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each text's ids and ``end_id``, compressed; null texts count as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = TextEncoder(load_tokenizer(tokenizer_path)), pack_ids([end_id])
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [encoder.encode(text) + end for text in part["text"]]
                yield part[["id", "source"]].assign(
                    n_tokens=[len(x) // 4 for x in ids], ids=[zlib.compress(x, 1) for x in ids]
                )

    rows = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    kind = df.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, source string, n_tokens long, ids binary")


def tokens_before(df: DataFrame, value: str, order: list[str], group: str, keys: list[str]) -> DataFrame:
    """Append ``before``: the sum of ``value`` over earlier rows with the same keys.

    Rows go by ``group``, then ``order``. Sums of whole groups are added up
    first, so no task needs all rows of a key."""
    sums = df.groupBy(*keys, group).agg(F.sum(value).alias("sum"))
    earlier = Window.partitionBy(*keys).orderBy(group)
    sums = sums.withColumn("base", F.sum("sum").over(earlier) - F.col("sum")).drop("sum")
    inside = Window.partitionBy(*keys, group).orderBy(*order)
    return (
        df.withColumn("inside", F.sum(value).over(inside) - F.col(value))
        .join(sums, [*keys, group])
        .withColumn("before", F.col("base") + F.col("inside"))
        .drop("base", "inside")
    )


def windows_of(start: Column, end: Column, total: int, size: int) -> Column:
    """The sequences that the tokens from ``start`` to ``end`` of the order fall into.

    All sequences have ``size`` tokens but for the last ones: what is left is
    cut into powers of two, so that nothing has to be padded."""
    full = total // size
    rest, at = [], full * size
    for bit in range(size.bit_length(), -1, -1):
        if (total - full * size) >> bit & 1:
            rest.append((full + len(rest), at, at + (1 << bit)))
            at += 1 << bit
    as_struct = lambda n, low, high: F.struct(
        n.cast("long").alias("sequence_id"), low.cast("long").alias("low"), high.cast("long").alias("high")
    )
    whole = F.transform(
        F.sequence(F.floor(start / size), F.floor((end - 1) / size)),
        lambda n: as_struct(n, n * size, (n + 1) * size),
    )
    whole = F.filter(whole, lambda w: w["sequence_id"] < full)
    if not rest:
        return whole
    last = F.array(*(as_struct(*map(F.lit, window)) for window in rest))
    return F.concat(whole, F.filter(last, lambda w: (w["low"] < end) & (w["high"] > start)))


def plan(lengths: DataFrame, size: int, quantum: int, targets: dict[str, float] | None) -> DataFrame:
    """Place documents, given as ``row``, ``source`` and ``n_tokens``.

    Returns the pieces: ``row``, ``start``, ``length``, ``sequence_id`` and ``offset``."""
    sources = lengths.groupBy("source").agg(F.sum("n_tokens").alias("target"))
    found = lengths.agg(F.count("*").alias("n"), F.sum("n_tokens").alias("total"), F.sum(F.ceil(F.col("n_tokens") / quantum)).alias("turns")).first()
    groups, turn_groups = (1 + (n or 0) // GROUP_ROWS for n in (found["n"], found["turns"]))
    if targets:
        given = F.create_map(*(F.lit(x) for pair in targets.items() for x in pair))
        share = F.col("target") / F.lit(found["total"])
        sources = sources.withColumn("target", F.coalesce(F.try_element_at(given, "source"), share))

    queued = lengths.withColumn("place", F.xxhash64("row")).withColumn("queue", F.pmod("place", F.lit(groups)))
    queued = tokens_before(queued, "n_tokens", ["place", "row"], "queue", ["source"]).join(sources, "source")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(quantum).cast("long")))
    turns = queued.select("row", "source", "target", "before", "n_tokens", starts.alias("start")).withColumn(
        "length", F.least(F.lit(quantum), F.col("n_tokens") - F.col("start"))
    )
    # Where in its turn a source stands differs, or sources with one turn would all end up last.
    phase = F.pmod(F.xxhash64("source"), F.lit(1009)) / 1009
    turns = turns.withColumn("time", (F.col("before") + F.col("start") + phase * F.col("length")) / F.col("target"))
    latest = 1.0 if not targets else turns.agg(F.max("time")).first()[0] or 1.0
    turns = turns.withColumn("round", F.floor(F.col("time") / latest * turn_groups)).withColumn("all", F.lit(0))
    placed = tokens_before(turns, "length", ["time", "source", "row", "start"], "round", ["all"])

    end = F.col("before") + F.col("length")
    window = F.explode(windows_of(F.col("before"), end, found["total"] or 0, size)).alias("w")
    low, high = F.greatest("before", "w.low"), F.least(end, F.col("w.high"))
    return placed.select("*", window).select(
        "row",
        (F.col("start") + low - F.col("before")).alias("start"),
        (high - low).alias("length"),
        "w.sequence_id",
        (low - F.col("w.low")).alias("offset"),
    )


def pack(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 4096,
    quantum: int = QUANTUM,
    targets: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack all texts into sequences of ``size`` tokens, without padding.

    ``targets`` gives the proportions of the sources; without it, or for
    sources that it leaves out, their share of all tokens is the target. When
    a source has nothing left, the others fill its part.

    Returns one row per piece: ``id_col``, source, ``start`` and ``ids``
    (packed) of the piece, ``doc_tokens``, ``sequence_id`` and ``offset``. Each
    text ends with ``end_id`` and each id is in one piece. Null and empty
    texts are ``end_id`` alone, null sources are one source, and repeated rows
    are packed each."""
    if not 0 < quantum <= size:
        raise ValueError("quantum must be from 1 to size")
    tokens = tokenise(df, tokenizer_path, end_id, id_col, text_col, source_col)
    tokens = save(tokens.withColumn("row", F.monotonically_increasing_id()))
    pieces = plan(tokens.select("row", "source", "n_tokens"), size, quantum, targets)
    own = pieces.groupBy("row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", "source", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for row in batch.iloc[at : at + 500].itertuples(index=False):
                    ids = zlib.decompress(row.ids)
                    for p in row.pieces:
                        piece = ids[4 * p["start"] : 4 * (p["start"] + p["length"])]
                        where = p["sequence_id"], p["offset"]
                        out.append((row.id, row.source, p["start"], piece, row.n_tokens, *where))
                yield pd.DataFrame(out, columns=columns)

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, source string, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    joined = tokens.join(own, "row").select("id", "source", "n_tokens", "ids", "pieces")
    return joined.mapInPandas(cut, schema).withColumnsRenamed({"id": id_col, "source": source_col})


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(documents, tokenizer_file("word_bpe_49k.json"), end_id=2).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
