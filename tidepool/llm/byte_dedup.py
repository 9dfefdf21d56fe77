"""Removal of byte strings that a document with a smaller id also has.

Every string of the given length has an anchor, the least hash of the short
strings in it, and equal strings have equal anchors. Strings in a row with one
anchor form a segment. First the anchors that several documents have are
found; then only their segments are gathered by anchor and compared. Hashes
and segments travel as packed arrays, once for each chunk of documents, so a
passage that very many documents share stays small.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Length of the strings to remove, and of those that anchors are taken from.
LENGTH, GRAM = 50, 16
SPAN = LENGTH - GRAM + 1
#: Documents of a chunk, and bytes of all texts per bucket of anchors.
CHUNK_ROWS, BUCKET_BYTES = 1024, 4 << 20
#: Texts are hashed together up to this many bytes, which take about 80 times the room.
PART_BYTES = 1 << 19


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of ``GRAM`` and of ``LENGTH`` bytes that start at each byte."""
    now, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        now, size = joined_hash(now[:-size], now[size:]), size * 2
    grams = now
    while size * 2 <= LENGTH:
        now, size = joined_hash(now[:-size], now[size:]), size * 2
    rest = LENGTH - size
    return grams, joined_hash(now[: len(now) - rest], now[rest:])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut texts into segments: up to ``SPAN`` strings in a row with one anchor.

    Returns each one's first byte in the joined texts, number of strings,
    anchor, content hash and text number."""
    size = sum(map(len, texts))
    if size > PART_BYTES and len(texts) > 1:
        middle = len(texts) // 2
        start, *left, text = segments(texts[:middle])
        later, *right, other = segments(texts[middle:])
        start = np.r_[start, later + sum(map(len, texts[:middle]))]
        return start, *map(np.concatenate, zip(left, right, strict=True)), np.r_[text, other + middle]
    data = np.frombuffer(b"".join(texts), np.uint8)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    grams, strings = string_hashes(data)
    least, width = grams, 1
    while width * 2 <= SPAN:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[: len(least) - (SPAN - width)], least[SPAN - width :])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    at = np.flatnonzero(text[: len(strings)] == text[LENGTH - 1 :])
    new = np.ones(len(at), bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (np.diff(at) > 1)
    runs = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(runs, np.diff([*runs, len(at)]))) % SPAN == 0
    first = np.flatnonzero(new)
    count = np.diff([*first, len(at)])
    start = at[first]
    content = joined_hash(joined_hash(strings[start], strings[start + count - 1]), count.astype(np.uint64))
    return start, count, least[start], content, text[start]


def by_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers, and which anchors are in each."""
    bucket = (anchors >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    for number, own in zip(found.tolist(), np.split(order, first[1:]), strict=True) if len(order) else ():
        yield number, own


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Per chunk, the packed anchors that more than one document of all has.

    Only their last 32 bits travel. Two that are equal there are both kept, and
    told apart when their segments are compared."""

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        out, part = [], part[part["id"].notna()]
        if len(part):
            _, _, anchors, _, text = segments(part["text"].tolist())
            order = np.lexsort((text, anchors))
            anchors, text = anchors[order], text[order]
            new = np.r_[True, anchors[1:] != anchors[:-1]][: len(anchors)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(anchors)][: len(first)] - 1
            several = text[first] != text[last]
            short = anchors[first].astype(np.uint32)
            for bucket, own in by_bucket(anchors[first], buckets):
                out.append((bucket, part["chunk"].iloc[0], short[own].tobytes(), np.packbits(several[own]).tobytes()))
        return pd.DataFrame(out, columns=["bucket", "chunk", "anchors", "several"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(rows["anchors"]), np.uint32)
        _, which, times = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = times > 1
        sizes = rows["anchors"].str.len() // 4
        several = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(rows["several"], sizes, strict=True)]
        shared[which[np.concatenate(several) > 0]] = True
        ends = np.cumsum(sizes)
        parts = zip(np.split(anchors, ends[:-1]), np.split(shared[which], ends[:-1]), strict=True)
        out = rows[["chunk"]].assign(anchors=[part[keep].tobytes() for part, keep in parts])
        return out[out["anchors"].str.len() > 0]

    sent = docs.groupBy("chunk").applyInPandas(gather, "bucket long, chunk long, anchors binary, several binary")
    return sent.groupBy("bucket").applyInPandas(meet, "chunk long, anchors binary")


def earliest(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Compare the segments of shared anchors.

    Returns per chunk packed arrays: content hashes of segments, the smallest
    id that has each, and as bits which of its strings smaller ids have."""

    def gather(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out, part = [], part[part["id"].notna()]
        if len(part) and len(known):
            texts = part["text"].tolist()
            data = b"".join(texts)
            start, count, anchors, content, text = segments(texts)
            ids = part["id"].to_numpy(np.int64)[text]
            keep = np.flatnonzero(np.isin(anchors.astype(np.uint32), np.frombuffer(b"".join(known["anchors"]), np.uint32)))
            keep = keep[np.lexsort((ids[keep], content[keep]))]
            keep = keep[np.r_[True, content[keep][1:] != content[keep][:-1]][: len(keep)]]
            for bucket, own in by_bucket(anchors[keep], buckets):
                own = keep[own]
                lengths = count[own] + LENGTH - 1
                joined = b"".join(data[s : s + n] for s, n in zip(start[own].tolist(), lengths.tolist(), strict=True))
                packed = lengths.astype(np.uint8).tobytes(), ids[own].tobytes(), zlib.compress(joined, 1)
                out.append((bucket, part["chunk"].iloc[0], *packed))
        return pd.DataFrame(out, columns=["bucket", "chunk", "lengths", "ids", "joined"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.frombuffer(b"".join(rows["lengths"]), np.uint8).astype(np.int64)
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        data = np.frombuffer(b"".join(map(zlib.decompress, rows["joined"])), np.uint8)
        # Hashed piece by piece, each with the bytes that its last strings reach into.
        pieces = range(0, len(data) - LENGTH + 1, PART_BYTES)
        strings = np.concatenate([string_hashes(data[at : at + PART_BYTES + LENGTH - 1])[1] for at in pieces])
        start, count = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
        content = joined_hash(joined_hash(strings[start], strings[start + count - 1]), count.astype(np.uint64))
        _, one, which = np.unique(content, return_index=True, return_inverse=True)
        first = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(first, which, ids)
        # All strings of the distinct segments, and the smallest id that has each.
        times = count[one]
        segment = np.repeat(np.arange(len(one)), times)
        place = np.arange(len(segment)) - np.repeat(np.cumsum(times) - times, times)
        _, string = np.unique(strings[start[one][segment] + place], return_inverse=True)
        owner = np.full(string.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(owner, string, first[segment])
        bits = np.zeros(len(one), np.uint64)
        early = owner[string] < first[segment]
        np.bitwise_or.at(bits, segment[early], np.uint64(1) << place[early].astype(np.uint64))
        out, at = [], 0
        for chunk, sizes in zip(rows["chunk"], rows["lengths"].str.len(), strict=True):
            own = which[at : at + sizes]
            out.append((chunk, content[at : at + sizes].tobytes(), first[own].tobytes(), bits[own].tobytes()))
            at += sizes
        return pd.DataFrame(out, columns=["chunk", "content", "first", "bits"])

    sent = docs.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(
        gather, "bucket long, chunk long, lengths binary, ids binary, joined binary"
    )
    return sent.groupBy("bucket").applyInPandas(compare, "chunk long, content binary, first binary, bits binary")


def remove_repeated_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that is in a string of 50 bytes which also starts in
    a document with a smaller id.

    Texts are UTF-8 bytes; strings overlap freely, never cross documents, and
    are judged on the input. Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept`` (the bytes left, which can
    hold parts of characters). Null and short texts lose nothing. Rows with
    one id do not affect each other; rows without an id stay whole and remove
    nothing. Other columns are left out.

    ``df`` is read several times. Rows are dealt to chunks by a hash of their
    contents, so it doesn't matter how they are ordered or partitioned each time."""
    kind = df.schema[id_col].dataType.simpleString()
    docs = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"),
    )
    size, rows = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(1 + rows // CHUNK_ROWS)))
    buckets = 1 + math.ceil(size / BUCKET_BYTES)
    # All steps take the texts dealt to chunks alike, so they are shuffled once.
    found = earliest(docs, shared_anchors(docs, buckets), buckets)

    def remove(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        texts = part["text"].tolist()
        gone = np.zeros(sum(map(len, texts)) + 1, np.int64)
        if len(answers) and len(texts):
            start, count, _, content, text = segments(texts)
            keys = np.frombuffer(b"".join(answers["content"]), np.uint64)
            order = np.argsort(keys)
            at = np.minimum(np.searchsorted(keys[order], content), len(keys) - 1)
            hit = np.flatnonzero(keys[order][at] == content)
            own = order[at[hit]]
            ids = part["id"].fillna(np.iinfo(np.int64).min).to_numpy(np.int64)[text[hit]]
            later = ids > np.frombuffer(b"".join(answers["first"]), np.int64)[own]
            np.add.at(gone, start[hit][later], 1)
            np.add.at(gone, (start + count + LENGTH - 1)[hit][later], -1)
            bits = np.frombuffer(b"".join(answers["bits"]), np.uint64)[own]
            single = np.flatnonzero(~later & (bits > 0) & part["id"].notna().to_numpy()[text[hit]])
            for place in range(SPAN):
                set_ = single[(bits[single] >> np.uint64(place) & np.uint64(1)) > 0]
                np.add.at(gone, start[hit][set_] + place, 1)
                np.add.at(gone, start[hit][set_] + place + LENGTH, -1)
        gone, at = np.cumsum(gone) > 0, 0
        for id_, text in zip(part["id"], texts, strict=True):
            own = gone[at : at + len(text)]
            at += len(text)
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~own].tobytes() if spans else text
            out.append((None if pd.isna(id_) else int(id_), len(text), int(own.sum()), spans, kept))
        frame = pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])
        return frame.astype({"id": "Int64"})

    out = docs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return out.select(F.col("id").cast(kind).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes removed as repeats of earlier documents, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
