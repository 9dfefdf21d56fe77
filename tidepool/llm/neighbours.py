"""Nearest neighbours of stated query vectors by a block matrix join.

Vectors are packed into blocks of 8-bit codes. One matrix product of a query
block and a candidate block gives all their distances, each with a bound on
its error. Pairs that the bounds cannot rule out are measured again on the
original numbers, and heaps merge the best per query, so results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most vectors of a block; a tile holds up to this number squared of distances.
BLOCK_ROWS = 1024
#: Vectors that one task compares, on average, per side.
CELL_ROWS = 4096

PACKED = "dim int, ids binary, vectors binary, codes binary, step binary, lost binary"


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each row, and the length of what rounding lost."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    step[step == 0] = np.finfo(float).tiny
    codes = np.clip(np.rint(vectors / step), -127, 127).astype(np.int8)
    return codes, step[:, 0], np.linalg.norm(vectors - codes * step, axis=1)


def pack_blocks(df: DataFrame, cells: int, cell_col: str) -> DataFrame:
    """Deal rows of ``id`` and ``vector`` to cells by id, and gather each
    cell's vectors of one length into blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (cell, dim), same in batch.groupby([cell_col, batch["vector"].map(len)]):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at : at + BLOCK_ROWS]
                    vectors = np.stack(part["vector"]).astype(np.float64)
                    codes, step, lost = quantise(vectors)
                    packed = (part["id"].to_numpy(np.int64), vectors, codes, step, lost)
                    yield pd.DataFrame(
                        [(cell, dim, *(x.tobytes() for x in packed))],
                        columns=[cell_col, "dim", "ids", "vectors", "codes", "step", "lost"],
                    )

    dealt = df.withColumn(cell_col, F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int"))
    return dealt.repartition(cells, cell_col).mapInPandas(run, f"{cell_col} int, {PACKED}")


def unpack(row) -> tuple[np.ndarray, ...]:
    """Ids, vectors, codes, steps and rounding losses of a block."""
    return (
        np.frombuffer(row.ids, np.int64),
        np.frombuffer(row.vectors, np.float64).reshape(-1, row.dim),
        np.frombuffer(row.codes, np.int8).reshape(-1, row.dim),
        np.frombuffer(row.step, np.float64),
        np.frombuffer(row.lost, np.float64),
    )


def tile_bounds(a_codes, a_step, a_lost, b_codes, b_step, b_lost) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two blocks of codes.

    Floats of 64 bits hold the products of 8-bit codes exactly, so only the
    last sums round; ``slack`` covers that."""
    a, b = a_codes.astype(np.float64), b_codes.astype(np.float64)
    norms = (a_step**2 * (a**2).sum(1))[:, None] + (b_step**2 * (b**2).sum(1))[None, :]
    square = norms - 2 * (a @ b.T) * a_step[:, None] * b_step[None, :]
    slack = norms * 1e-12
    error = (a_lost[:, None] + b_lost[None, :]) * (1 + 1e-9)
    low = np.sqrt(np.maximum(square - slack, 0)) - error
    return low, np.sqrt(np.maximum(square, 0) + slack) + error


def best_of_tile(queries, candidates, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Of two unpacked blocks: each query's k nearest candidates, as distance and id."""
    q_ids, q_vectors, *q = queries
    c_ids, c_vectors, *c = candidates
    low, high = tile_bounds(*q, *c)
    own = q_ids[:, None] == c_ids[None, :]
    high[own] = np.inf
    kth = min(k, high.shape[1]) - 1
    limit = np.partition(high, kth, axis=1)[:, kth]
    for i, query in enumerate(q_ids.tolist()):
        left = np.flatnonzero((low[i] <= limit[i]) & ~own[i])
        exact = np.sqrt(((q_vectors[i] - c_vectors[left]) ** 2).sum(axis=1))
        yield query, heapq.nsmallest(k, zip(exact.tolist(), c_ids[left].tolist(), strict=True))


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k nearest candidates of every query by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (the
    distance in double precision); equal distances go by smaller id. A query
    is no candidate of its own id. Vectors that are null, empty or zero, or
    hold a null or non-finite number, and rows without an id take no part;
    only vectors of one length are compared. Repeated rows are candidates of
    their own, but one query, by the smallest vector. Fewer than k candidates
    give fewer rows."""

    def prepared(df: DataFrame) -> DataFrame:
        good = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        return good.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    queries = prepared(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = prepared(candidates)
    q_cells = math.ceil(max(1, queries.count()) / CELL_ROWS)
    c_cells = math.ceil(max(1, candidates.count()) / CELL_ROWS)
    every = lambda cells: F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
    q_blocks = pack_blocks(queries, q_cells, "q_cell").withColumn("c_cell", every(c_cells))
    c_blocks = pack_blocks(candidates, c_cells, "c_cell").withColumn("q_cell", every(q_cells))

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        best: dict[int, list[tuple[float, int]]] = {}
        theirs = [(row.dim, unpack(row)) for row in c.itertuples(index=False)]
        for row in q.itertuples(index=False):
            mine = unpack(row)
            for dim, block in theirs:
                if dim == row.dim:
                    for query, found in best_of_tile(mine, block, k):
                        best[query] = heapq.nsmallest(k, [*best.get(query, ()), *found])
        rows = [(query, vec, score) for query, found in best.items() for score, vec in found]
        return pd.DataFrame(rows, columns=["query_id", "vec", "score"])

    found = (
        q_blocks.groupBy("q_cell", "c_cell")
        .cogroup(c_blocks.groupBy("q_cell", "c_cell"))
        .applyInPandas(compare, "query_id long, vec long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)
