"""Near-duplicate texts by a chosen-path join on word shingles.

A text is the set of its word shingles. Every run splits the sets on sampled
shared tokens, and splits large buckets again on further ones; tokens are
sampled by minimum hashes, so similar sets often choose the same path. Small
buckets are compared exhaustively, and runs repeat until a pair at the
threshold is found with the target recall. Later runs only look at buckets
that could still join different groups. Links are counted at the end, exactly,
within each group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.scratch import release, save

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Share of the pairs at the threshold that must meet in a bucket.
RECALL = 0.999
#: Buckets up to this many sets are compared without splitting them further.
BUCKET_SETS = 256
#: Times a bucket is split; larger ones are then compared in tiles.
DEPTH = 4


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of words; a shorter text is one run."""
    found = text.split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(found, object), categorize=False)
    n = max(1, len(hashed) - words + 1)
    total = np.zeros(n, np.uint64)
    for at in range(min(words, len(hashed))):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[at : at + n]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)))


def sampling(threshold: float, recall: float) -> list[list[list[int]]]:
    """For each run and level, which minimum hashes may be chosen.

    On average 1/threshold are, so that a similar pair keeps about one common
    path at every level."""
    more = 1 / threshold - 1  # how often a level offers two tokens
    meet = ((1 - more) * threshold + more * (1 - (1 - threshold) ** 2)) ** DEPTH
    runs = math.ceil(math.log(1 - recall) / math.log(1 - meet))
    out, used, owed = [], 0, 0.0
    for _ in range(runs):
        levels = []
        for _ in range(DEPTH):
            owed += more
            n = 1 + int(owed)
            owed -= int(owed)
            levels.append(list(range(used, used + n)))
            used += n
        out.append(levels)
    return out


def minimum_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    numbers = np.random.default_rng(7).integers(1, 2**63, (2, n), dtype=np.uint64)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 4096):
        mixed = (tokens[at : at + 4096, None] ^ numbers[0]) * (numbers[1] | np.uint64(1))
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(31))).min(axis=0))
    return least


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets have at least the threshold's similarity, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    if len(sets) == 2:
        common = np.array([[sizes[0], 0], [0, sizes[1]]])
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        tokens = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), sizes.astype(int))
        order = np.argsort(tokens, kind="stable")
        tokens, rows = tokens[order], rows[order]
        first = np.r_[True, tokens[1:] != tokens[:-1]]
        column = np.cumsum(first) - 1
        shared = np.bincount(column)[column] > 1
        rows, column = rows[shared], np.cumsum(first[shared]) - 1
        common = np.zeros((len(sets), len(sets)), np.float64)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            start, end = np.searchsorted(column, [low, low + 4096])
            part = np.zeros((len(sets), column[end - 1] - low + 1), np.float32)
            part[rows[start:end], column[start:end] - low] = 1
            common += part @ part.T
        np.fill_diagonal(common, sizes)
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def forest(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect all that the links connect: one less than members."""
    left = np.ones(len(links), bool)
    for root in range(len(links)):
        if left[root]:
            left[root], todo = False, [root]
            while todo:
                at = todo.pop()
                new = np.flatnonzero(links[at] & left)
                left[new] = False
                todo.extend(new.tolist())
                yield from ((at, other) for other in new.tolist())


def tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Deal each bucket's members to tiles of at most about two blocks.

    ``members`` holds ``bucket``, ``node`` and ``main``; ``buckets`` the numbers
    ``others`` and ``mains`` of each. Every pair of members shares a tile unless
    both are ``main``. Buckets of one block are one tile."""
    blocks = lambda n: F.ceil(F.col(n) / BUCKET_SETS)
    small = F.col("others") + F.col("mains") <= BUCKET_SETS
    buckets = buckets.select(
        "bucket",
        F.when(small, 1).otherwise(blocks("others")).alias("front"),
        F.when(small, 0).otherwise(blocks("mains")).alias("back"),
    )
    place = F.xxhash64("node", F.lit(1))
    block = F.when(
        F.col("main") & (F.col("back") > 0), F.col("front") + F.pmod(place, F.greatest("back", F.lit(1)))
    ).otherwise(F.pmod(place, "front"))
    meets = F.when(F.col("block") < F.col("front"), F.col("front") + F.col("back")).otherwise(F.col("front"))
    return (
        members.join(buckets, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
        .select(
            "node",
            F.struct("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("tile"),
            "block",
        )
    )


def compare(dealt: DataFrame, sets: DataFrame, threshold: float, count_links: bool) -> DataFrame:
    """Compare all members of every tile.

    Returns edges ``a``, ``b`` that connect what is linked, or with
    ``count_links`` the number ``n`` of documents behind each ``node``'s links."""
    groups = (
        dealt.join(sets, "node")
        .groupBy("tile")
        .agg(F.collect_list(F.struct("node", "block", "tokens", "copies")).alias("members"))
        .where(F.size("members") > 1)
        .select((F.col("tile.i") == F.col("tile.j")).alias("same"), "members")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for same, members in zip(batch["same"], batch["members"], strict=True):
                links = linked([np.frombuffer(m["tokens"], np.uint64) for m in members], threshold)
                nodes = [m["node"] for m in members]
                if not count_links:
                    out += ((nodes[a], nodes[b]) for a, b in forest(links))
                    continue
                np.fill_diagonal(links, False)
                if not same:
                    block = np.array([m["block"] for m in members])
                    links &= block[:, None] != block[None, :]
                out += zip(nodes, (links @ np.array([m["copies"] for m in members])).tolist(), strict=True)
            yield pd.DataFrame(out, columns=["node", "n"] if count_links else ["a", "b"])

    return groups.mapInPandas(run, "node binary, n long" if count_links else "a binary, b binary")


def buckets_of(signatures: DataFrame, runs: list[list[list[int]]]) -> DataFrame:
    """``run``, ``bucket`` and ``node`` of all buckets with company, split while they are large."""

    def choices(depth: int):
        return F.array(
            *(F.struct(F.lit(n).alias("run"), F.lit(c).alias("at")) for n, r in enumerate(runs) for c in r[depth])
        )

    token = F.element_at("signature", F.col("c.at") + 1)
    paths = signatures.select("node", "signature", F.explode(choices(0)).alias("c")).select(
        "node", "c.run", F.xxhash64("c.at", token).alias("bucket")
    )
    done = []
    for depth in range(1, DEPTH + 1):
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        met = save(paths.join(sizes, "bucket"))
        if depth == DEPTH:
            done.append(met)
            break
        done.append(met.where(F.col("n") <= BUCKET_SETS))
        split = met.where(F.col("n") > BUCKET_SETS).join(signatures, "node")
        own = F.filter(choices(depth), lambda c: c["run"] == F.col("run"))
        paths = split.select("node", "signature", "run", "bucket", F.explode(own).alias("c")).select(
            "node", "run", F.xxhash64("bucket", "c.at", token).alias("bucket")
        )
    return reduce(DataFrame.unionByName, done).select("run", "bucket", "node")


def search(met: DataFrame, sets: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Groups of linked nodes, as ``node`` and ``component``.

    Runs are taken in three parts. Only buckets that hold several groups are
    compared, without the pairs inside their largest group."""
    edges, groups = None, None
    for first, last in ((0, 1), (1, 4), (4, runs)):
        own = met.where((F.col("run") >= first) & (F.col("run") < last)).select("bucket", "node")
        if groups is None:
            own = own.withColumn("group", F.col("node"))
        else:
            own = own.join(groups, "node", "left").select(
                "bucket", "node", F.coalesce("component", "node").alias("group")
            )
        sizes = own.groupBy("bucket", "group").agg(F.count("*").alias("n"))
        buckets = sizes.groupBy("bucket").agg(
            F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("top")
        )
        mains = F.when(F.col("top.n") > 1, F.col("top.n")).otherwise(0)
        buckets = buckets.where(F.col("all") > F.col("top.n")).select(
            "bucket", (F.col("all") - mains).alias("others"), mains.alias("mains"), "top.group"
        )
        largest = buckets.select("bucket", F.col("group").alias("largest"), "mains")
        members = own.join(largest, "bucket").select(
            "bucket", "node", ((F.col("group") == F.col("largest")) & (F.col("mains") > 0)).alias("main")
        )
        found = save(compare(tiles(members, buckets), sets, threshold, count_links=False))
        edges = found if edges is None else edges.unionByName(found)
        groups = components(edges)
    return groups


def near_duplicates(
    df: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts whose shingle sets are similar, directly or over others.

    Returns per row ``id_col``, ``class_id`` (the smallest id of the group),
    ``n_links`` (other rows with at least the threshold's Jaccard similarity,
    copies included) and ``kept`` (true for one row of each group). Null, empty
    and blank texts are similar to nothing and always kept. Rows that share an
    id are still rows of their own; other columns are left out.

    Saved signatures and token sets are as large as the texts, so each is
    deleted as soon as nothing needs it."""
    runs = sampling(threshold, recall)
    n_hashes = runs[-1][-1][-1] + 1
    kind = df.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = [shingles(text) for text in part["text"]]
                yield part[["id", "row"]].assign(
                    node=[hashlib.md5(s).digest() if len(s) else None for s in sets],
                    signature=[minimum_hashes(s, n_hashes).view(np.int64) if len(s) else None for s in sets],
                )

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield part[["node", "copies"]].assign(tokens=[shingles(t).tobytes() for t in part["text"]])

    rows = df.select(
        F.col(id_col).alias("id"),
        F.md5(F.concat_ws("/", F.col(id_col).cast("string"), text_col)).alias("row"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    signed = rows.mapInPandas(sign, f"id {kind}, row string, node binary, signature array<long>")
    signed = save(signed.withColumn("place", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "place")).alias("first")
    signatures = save(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.min("signature").alias("signature"), first)
    )

    rows_of = save(signed.drop("row", "signature"))
    release(signed)

    met = save(buckets_of(signatures.select("node", "signature"), runs))
    nodes = save(signatures.drop("signature"))
    release(signatures)
    wanted = nodes.join(met.select("node").distinct(), "node", "left_semi").select("row", "node", "copies")
    # The join deals the texts by row, so with it among the keys they are not shuffled again.
    texts = rows.select("row", "text").join(wanted, "row").dropDuplicates(["row", "node"])
    sets = save(
        texts.select("node", "copies", "text").mapInPandas(tokens, "node binary, copies long, tokens binary")
    )
    groups = save(search(met, sets, threshold, len(runs)))

    members = groups.select(F.col("component").alias("bucket"), "node", F.lit(False).alias("main"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("others"), F.lit(0).cast("long").alias("mains"))
    links = compare(tiles(members, sizes), sets, threshold, count_links=True)
    links = save(links.groupBy("node").agg(F.sum("n").alias("n")))
    release(sets)

    classes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    classes = (
        classes.join(heads, "component")
        .join(links, "node", "left")
        .select("node", "head", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    )
    return rows_of.join(classes, "node", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("place") == F.col("head.place"), F.lit(True)).alias("kept"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many it is linked to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
