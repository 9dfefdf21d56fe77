"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library encodes each text. Long texts are first cut where the
split pattern always starts a new match, so that memory stays bounded and the
ids do not change. Decoding joins raw bytes, which also restores characters
that were cut across several ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 20

_BOUNDARY = re.compile(r"(?<=\S)(?=\s)")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}
    )


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text before white space that follows another character.

    No match of the split pattern runs across such a place, and none looks
    back, so the parts' ids joined are the ids of the whole text. A stretch
    without white space stays in one part."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    return [i for part in safe_parts(text or "") for i in encoding.encode_ordinary(part)]


def pack_ids(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def encode(
    df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text; returns ``id_col``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts
    have no ids. Every row gives one row, repeated ids included; other columns
    are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            ids = [pack_ids(encode_text(encoding, text)) for text in batch["text"]]
            yield pd.DataFrame(
                {id_col: batch["id"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids}
            )

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"`{id_col}` {kind}, n_tokens long, ids binary")


def decoder(ranks_path: str):
    """A column function from packed ids to the raw bytes they stand for."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoding = load_encoding(ranks_path)
        return ids.map(lambda x: encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()))

    return decode


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the
    bytes that they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoder(path)("ids"), 256).alias("decoded_sha256"),
    )
