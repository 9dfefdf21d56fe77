"""Hard negatives for contrastive training, by exact matrix products in 32-bit floats.

Vectors of whole numbers are taken modulo several small primes. The products
of the remainders are small enough for 32-bit floats to hold them exactly, and
the Chinese remainder theorem gives the true score back from them. Ranks and
score windows then never depend on rounding or on the order of a sum.

Anchors meet the other rows in tiles of scores. A first pass finds each
anchor's best positives, a second one the negatives whose scores lie in a
window below each positive's.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.scratch import save

#: Anchors that one task compares with its share of the other rows.
ANCHOR_ROWS = 8192
#: Shares that the other rows are dealt to; tasks read theirs as a stream.
SHARES = 16
#: Vectors that travel together.
BLOCK_ROWS = 64
#: Most scores that a task holds at a time.
TILE_SCORES = 1 << 22
#: Products added up before the remainder is taken again.
TERMS = 1024
#: Scaled vectors are shorter than this, so that a hundred times a score fits into 64 bits.
LONGEST = 1 << 27

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
BLOCK = "share int, width int, ids binary, labels binary, vectors binary, low binary, high binary"


def primes_for(bound: int, terms: int) -> list[int]:
    """Primes whose remainders tell all numbers from -bound to bound apart.

    They are the largest for which 32-bit floats hold the sum of ``terms``
    products of remainders, taken between plus and minus half the prime."""
    found, product = [], 1
    number = 2 * math.isqrt((1 << 24) // max(1, terms))
    while product <= 2 * bound:
        if number < 3:
            raise ValueError(f"no primes for scores up to {bound} in sums of {terms}")
        if all(number % i for i in range(2, math.isqrt(number) + 1)):
            found.append(number)
            product *= number
        number -= 1
    return found


def remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainder that is closest to 0."""
    rest = x % prime
    return np.where(rest > prime // 2, rest - prime, rest)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, as 64-bit integers."""
    length = lambda x: math.ceil(math.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)) * (1 + 1e-9))
    scores, scale = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes_for(length(a) * length(b), min(a.shape[1], TERMS)):
        left, right = (remainder(x, prime).astype(np.float32) for x in (a, b))
        rest = np.zeros_like(scores)
        for low in range(0, a.shape[1], TERMS):
            rest += (left[:, low : low + TERMS] @ right[:, low : low + TERMS].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes so far.
        scores += remainder((rest - scores) % prime * pow(scale, -1, prime), prime) * scale
        scale *= prime
    return scores


def pack_blocks(df: DataFrame) -> DataFrame:
    """Gather rows of ``id``, ``label``, ``vector``, ``low`` and ``high`` into blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stacked = lambda column: np.stack(column).astype(np.int64).tobytes()
        for batch in batches:
            out = []
            for width, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at : at + BLOCK_ROWS]
                    ids, labels = (part[name].to_numpy(np.int64).tobytes() for name in ("id", "label"))
                    vectors = np.stack(part["vector"]).astype(np.int32).tobytes()
                    share = zlib.crc32(ids) % SHARES
                    out.append((share, width, ids, labels, vectors, stacked(part["low"]), stacked(part["high"])))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in BLOCK.split(", ")])

    return df.select("id", "label", "vector", "low", "high").mapInPandas(run, BLOCK)


class Rows:
    """Blocks of one width put together, in order of ids."""

    def __init__(self, blocks: pd.DataFrame, width: int):
        join = lambda name, kind: np.frombuffer(b"".join(blocks[name]), kind)
        ids = join("ids", np.int64)
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], join("labels", np.int64)[order]
        self.vectors = join("vectors", np.int32).reshape(len(ids), width)[order].astype(np.int64)
        self.low, self.high = (join(name, np.int64).reshape(len(ids), -1)[order] for name in ("low", "high"))


class Best:
    """The ``k`` highest scores of every anchor and window, kept up as tiles come in."""

    def __init__(self, anchors: Rows, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        self.found = np.zeros((4, 0), np.int64)  # window, anchor's place, id, score

    def add(self, others: Rows) -> None:
        anchors, k = self.anchors, self.k
        scores = exact_scores(anchors.vectors, others.vectors)
        allowed = (anchors.labels[:, None] == others.labels) == self.same_label
        allowed &= anchors.ids[:, None] != others.ids
        new = [self.found]
        for window in range(anchors.low.shape[1]):
            inside = allowed & (scores >= anchors.low[:, window, None]) & (scores <= anchors.high[:, window, None])
            if scores.shape[1] > k:
                kth = np.partition(np.where(inside, scores, LOWEST), -k, axis=1)[:, -k]
                inside &= scores >= kth[:, None]
            anchor, other = np.nonzero(inside)
            new.append(np.stack([np.full_like(anchor, window), anchor, others.ids[other], scores[anchor, other]]))
        found = np.concatenate(new, axis=1)
        found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
        changes = np.flatnonzero((np.diff(found[:2], axis=1) != 0).any(axis=0)) + 1
        starts = np.concatenate(([0], changes))
        rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
        self.found = found[:, rank < k]

    def rows(self) -> pd.DataFrame:
        window, anchor, other, score = self.found
        return pd.DataFrame({"anchor": self.anchors.ids[anchor], "window": window, "other": other, "score": score})


def highest(anchors: DataFrame, others: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Each anchor's ``k`` highest scores in each of its windows, as ``anchor``,
    ``window``, ``rank``, ``other`` and ``score``, ties by smaller id.

    ``low`` and ``high`` of an anchor are the bounds of its windows. All tasks
    hold one group of anchors and read a share of the others as a stream."""
    groups = math.ceil(max(1, anchors.count()) / ANCHOR_ROWS)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_group = F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")
    sides = (
        pack_blocks(anchors).withColumns({"group": own_group, "side": F.lit(0)}).withColumn("share", numbers(SHARES)),
        pack_blocks(others.withColumns(dict.fromkeys(("low", "high"), F.array(F.lit(0))))).withColumns({"group": numbers(groups), "side": F.lit(1)}),
    )
    place = ["group", "share", "width"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, waiting, best = None, [], None
        for batch in batches:
            for key, blocks in groupby(batch.itertuples(index=False), lambda row: (row.group, row.share, row.width, row.side)):
                blocks = pd.DataFrame(blocks)
                if key[:3] != now:
                    if best is not None:
                        yield best.rows()
                    now, waiting, best = key[:3], [], None
                if key[3] == 0:
                    waiting.append(blocks)
                elif waiting:
                    if best is None:
                        best = Best(Rows(pd.concat(waiting), key[2]), k, same_label)
                    step = max(1, TILE_SCORES // len(best.anchors.ids) // BLOCK_ROWS)
                    for at in range(0, len(blocks), step):
                        best.add(Rows(blocks.iloc[at : at + step], key[2]))
        if best is not None:
            yield best.rows()

    met = sides[0].unionByName(sides[1]).repartition(groups * SHARES, "group", "share").sortWithinPartitions(*place, "side")
    found = met.mapInPandas(compare, "anchor long, window long, other long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(df: DataFrame, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows that take part, as ``id``, ``label`` and ``vector`` of whole numbers."""
    scaled = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"))
    return rows.where(length < float(LONGEST) ** 2)


def hard_negatives(
    anchors: DataFrame,
    others: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives whose
    score lies within ``window``, in percent of the positive's score.

    A score is the inner product of vectors whose components were multiplied by
    ``scale`` and rounded down. Positives have the anchor's label, negatives
    another one; ids and labels are integers. Higher scores come first, ties by
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without
    such a negative give no rows.

    Rows without an id, label or vector, with a null or non-finite component,
    or with a scaled length of 2**27 or more take no part. Only vectors of one
    length are compared. No row is its own positive. Repeated rows are ranked
    each, but are one anchor, by the smallest label and vector."""
    prepare = lambda df: whole_vectors(df, scale, id_col, vector_col, label_col)
    anchors = prepare(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors, others = save(anchors), save(prepare(others))
    every = {"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))}
    best = save(highest(anchors.withColumns(every), others, positives, same_label=True).drop("window"))

    part = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    low, high = F.ceil(part(window[0])).cast("long"), F.floor(part(window[1])).cast("long")
    in_order = lambda bound, empty: F.transform(
        F.sequence(F.lit(1), F.lit(positives)),
        lambda rank: F.coalesce(F.try_element_at(F.map_from_entries(bound), rank), F.lit(empty)),
    )
    entries = lambda bound: F.collect_list(F.struct("rank", bound))
    windows = best.groupBy(F.col("anchor").alias("id")).agg(
        in_order(entries(low), HIGHEST).alias("low"), in_order(entries(high), LOWEST).alias("high")
    )
    found = highest(anchors.join(windows, "id"), others, negatives, same_label=False)
    found = found.select("anchor", (F.col("window") + 1).alias("positive_rank"), "rank", F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = best.select("anchor", F.col("rank").alias("positive_rank"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "positive_rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
