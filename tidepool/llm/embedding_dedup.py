"""Near-duplicate embeddings by product quantisation.

Unit vectors are dealt to inverted lists by their nearest coarse centre, and
what is left of them is coded per subspace. A vector probes all lists whose
centres are nearly as close as its own; how nearly is measured on made pairs
at the threshold, so that the target recall is met. Table lookups give its
distances to a list's coded vectors; each code's known error tells which pairs
cannot be close, and the rest are measured by exact cosine. Within the probed
lists no link is lost, whatever the codebooks are. A link that either vector
finds counts for both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.neighbours import usable
from tidepool.llm.scratch import save

#: Centres, codebooks and margin come from about so many vectors, and from so many
#: for each list if that is more; all are indexed.
SAMPLE_VECTORS, SAMPLE_PER_LIST = 20_000, 16
#: Vectors per inverted list, on average, and the most lists there are.
LIST_VECTORS, MAX_LISTS = 250, 4096
#: Share of the pairs at the threshold that must meet in a probed list.
RECALL = 0.99
#: Numbers of a vector that one code stands for, and the codes of a subspace.
SUBSPACE, CODES = 4, 256
#: Vectors of a block of a list, on average.
BLOCK_VECTORS = 1024
#: Vectors whose table lookups run together, few enough for a processor's cache.
LOOKUP_VECTORS = 128


@dataclass
class Codebooks:
    """Coarse centres of length one, per subspace the values of its codes, and
    by how much a probed centre's cosine may be below that of the nearest one."""

    centres: np.ndarray
    codes: np.ndarray
    margin: float

    @property
    def dim(self) -> int:
        return self.centres.shape[1]


def unit_rows(vectors, dim: int) -> np.ndarray:
    """Vectors of length one, with zeros after shorter ones."""
    out = np.zeros((len(vectors), dim))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * (a @ b.T), 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre nearest to each point, for a bounded number of points at a time."""
    parts = [squares(points[at : at + 2000], centres).argmin(1) for at in range(0, len(points), 2000)]
    return np.concatenate(parts)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        order = np.argsort(own, kind="stable")
        found, first = np.unique(own[order], return_index=True)
        centres[found] = np.add.reduceat(points[order], first) / np.diff([*first, len(points)])[:, None]
    return centres


def probe_margin(sample: np.ndarray, centres: np.ndarray, threshold: float, recall: float) -> float:
    """The margin with which vectors probe the lists of their neighbours.

    Every sampled vector gets a neighbour at exactly the threshold's cosine,
    turned towards the difference of two other vectors, as real ones may be.
    The centres must not be fitted on the sample: they are closer to their own
    vectors than to others."""
    rng = np.random.default_rng(11)
    away = sample[rng.permutation(len(sample))] - sample[rng.permutation(len(sample))]
    away -= (away * sample).sum(1, keepdims=True) * sample
    length = np.linalg.norm(away, axis=1)
    mine, away = sample[length > 1e-6], (away / np.maximum(length, 1e-6)[:, None])[length > 1e-6]
    if recall >= 1 or not len(mine):
        return 2.0  # all lists
    own = nearest(mine, centres)
    theirs = nearest(threshold * mine + math.sqrt(1 - threshold**2) * away, centres)
    return float(np.quantile((mine * (centres[own] - centres[theirs])).sum(1), recall)) + 1e-6


def fit(sample: np.ndarray, lists: int, threshold: float, recall: float) -> Codebooks:
    """Centres and codes from three quarters of the sample, the margin from the rest."""
    mixed = sample[np.random.default_rng(7).permutation(len(sample))]
    held_out, sample = np.split(mixed, [len(mixed) // 4])
    centres = k_means(sample, lists)
    length = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = np.where(length > 1e-6, centres / np.maximum(length, 1e-6), sample[: len(centres)])
    rest = sample - centres[nearest(sample, centres)]
    parts = np.split(rest, sample.shape[1] // SUBSPACE, axis=1)
    books = [k_means(part, CODES) for part in parts]
    return Codebooks(centres, np.stack(books), probe_margin(held_out, centres, threshold, recall))


def encode(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's list, codes, coding error, and the lists it probes, a bit for each list."""
    near = vectors @ books.centres.T
    lists = near.argmax(1)
    probed = np.packbits(near >= near.max(axis=1, keepdims=True) - books.margin, axis=1)
    rest = vectors - books.centres[lists]
    codes = np.stack(
        [squares(part, book).argmin(1) for part, book in zip(np.split(rest, len(books.codes), axis=1), books.codes, strict=True)],
        axis=1,
    ).astype(np.uint8)
    coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(books.codes)], axis=1)
    return lists, codes, np.linalg.norm(rest - coded, axis=1), probed


def probes_of(bits: pd.Series, lists: int) -> np.ndarray:
    """Whether each vector (rows) probes each list."""
    packed = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1)
    return np.unpackbits(packed, axis=1, count=lists).astype(bool)


def looked_up(queries: np.ndarray, codes: np.ndarray, centre: np.ndarray, books: Codebooks) -> np.ndarray:
    """Distances from the coded vectors of one list (rows) to exact queries."""
    total = np.zeros((len(codes), len(queries)), np.float32)
    for i, part in enumerate(np.split(queries - centre, len(books.codes), axis=1)):
        total += squares(books.codes[i], part).astype(np.float32)[codes[:, i]]
    return np.sqrt(total)


def connecting(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row and column of links that connect whatever all links connect."""
    rows, columns = links.any(axis=1), links.any(axis=0)
    while rows.any():
        start = int(rows.argmax())
        rows[start], todo = False, [(start, True)]
        while todo:
            at, is_row = todo.pop()
            left = columns if is_row else rows
            new = np.flatnonzero((links[at] if is_row else links[:, at]) & left)
            left[new] = False
            for other in new.tolist():
                yield (at, other) if is_row else (other, at)
                todo.append((other, not is_row))


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what is linked.

    Returns per row ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    row has that id). Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing. Shorter vectors count as ending in
    zeros; repeated ids are rows of their own; other columns are left out.

    Of the pairs at the threshold, a share of about ``recall`` is found, and
    more of the closer ones; 1 compares with all lists. No pair below the threshold is linked."""
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), usable(F.col(vector_col)).alias("ok"))
    rows = save(rows.withColumn("place", F.monotonically_increasing_id()))
    good = rows.where("ok").select("place", "vector")
    n, longest = good.agg(F.count("*"), F.max(F.size("vector"))).first()
    lone = rows.select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    if n < 2:
        return lone

    dim = -(-longest // SUBSPACE) * SUBSPACE
    hashed = F.pmod(F.xxhash64("place"), F.lit(1_000_000))
    lists = min(MAX_LISTS, 1 + n // LIST_VECTORS)
    wanted = max(SAMPLE_VECTORS, SAMPLE_PER_LIST * lists)
    sample = good.where(hashed <= math.ceil(1_000_000 * wanted / n)).select("vector").toPandas()
    sample = unit_rows(sample["vector"], dim) if len(sample) else np.eye(1, dim)
    books = fit(sample, lists, threshold, recall)
    shared = spark.sparkContext.broadcast(books)
    reach = math.sqrt(2 - 2 * threshold) + 1e-3  # more than single precision loses

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                vectors = unit_rows(part["vector"], dim)
                lists, codes, error, probed = encode(vectors, shared.value)
                yield pd.DataFrame(
                    {
                        "place": part["place"],
                        "list": lists,
                        "error": error,
                        "codes": [c.tobytes() for c in codes],
                        "unit": [v.tobytes() for v in vectors],
                        "probed": [p.tobytes() for p in probed],
                    }
                )

    coded = save(good.mapInPandas(index, "place long, list int, error double, codes binary, unit binary, probed binary"))
    # One row per list, of which there are at most MAX_LISTS.
    sizes = {r["list"]: r["count"] for r in coded.groupBy("list").count().collect()}
    filled = np.array(sorted(sizes))
    blocks = F.array(*(F.lit(-(-sizes.get(i, 0) // BLOCK_VECTORS)) for i in range(len(books.centres))))

    def count_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.centres), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                total += probes_of(batch["probed"].iloc[at : at + 1000], len(total)).sum(axis=0)
        yield pd.DataFrame({"list": np.arange(len(total)), "n": total})

    # A list's members are copied once for each group of vectors that probe it.
    asked = dict(coded.select("probed").mapInPandas(count_probes, "list int, n long").groupBy("list").agg(F.sum("n")).collect())
    groups = F.array(*(F.lit(max(1, -(-asked.get(i, 0) // (4 * BLOCK_VECTORS)))) for i in range(len(books.centres))))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                row, column = np.nonzero(probes_of(part["probed"], len(shared.value.centres))[:, filled])
                yield part[["place", "unit", "home"]].iloc[row].assign(list=filled[column])

    # Tiles are a block of a list's members and a group of the vectors that probe it.
    place = F.xxhash64("place", F.lit(3))
    members = coded.withColumn("block", F.pmod(place, F.get(blocks, F.col("list"))).cast("int")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.get(groups, F.col("list")) - 1))
    )
    probes = (
        coded.select("place", "unit", F.col("list").alias("home"), "probed")
        .mapInPandas(probe, "place long, unit binary, home int, list int")
        .withColumn("group", F.pmod(place, F.get(groups, F.col("list"))).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("list")) - 1)))
    )

    def compare(theirs: pd.DataFrame, mine: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(theirs) and len(mine):
            books = shared.value
            as_units = lambda frame: np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(-1, dim)
            y, codes = as_units(theirs), np.frombuffer(b"".join(theirs["codes"]), np.uint8).reshape(len(theirs), -1)
            y_ids, error = theirs["place"].to_numpy(), theirs["error"].to_numpy()
            probed, y_links = probes_of(theirs["probed"], len(books.centres)).T, np.zeros(len(theirs), np.int64)
            for at in range(0, len(mine), LOOKUP_VECTORS):
                part = mine.iloc[at : at + LOOKUP_VECTORS]
                x, x_ids = as_units(part), part["place"].to_numpy()
                links = (looked_up(x, codes, books.centres[theirs["list"].iloc[0]], books) <= error[:, None] + reach).T
                # A pair that meets twice, as each probes the other's list, counts where x is the smaller.
                links &= (x_ids[:, None] < y_ids[None, :]) | ~probed[part["home"].to_numpy()]
                some, other = links.any(axis=1), links.any(axis=0)
                links = links[some][:, other] & (x[some] @ y[other].T >= threshold)
                x_ids, found = x_ids[some], y_ids[other]
                y_links[other] += links.sum(axis=0)
                out += ((int(i), None, int(c)) for i, c in zip(x_ids, links.sum(axis=1), strict=True) if c)
                out += ((int(x_ids[a]), int(found[b]), 0) for a, b in connecting(links))
            out += ((int(i), None, int(c)) for i, c in zip(y_ids, y_links, strict=True) if c)
        return pd.DataFrame(out, columns=["a", "b", "n"]).astype({"a": "Int64", "b": "Int64", "n": "Int64"})

    keys = ["list", "block", "group"]
    found = save(
        members.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInPandas(compare, "a long, b long, n long")
    )
    counts = found.groupBy(F.col("a").alias("place")).agg(F.sum("n").alias("n"))
    groups = save(components(found.where("b is not null").select("a", "b")))
    labelled = rows.select("id", "place").join(groups.withColumnRenamed("node", "place"), "place", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "place"))
    heads = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        labelled.join(heads, "component")
        .join(counts, "place", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n", F.lit(0)).alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
