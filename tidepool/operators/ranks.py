"""Exact average ranks and exact quantiles that scale past one task per group.

A plain ``Window.orderBy`` puts every row of a group into one task, and
``percentile`` keeps every value of a group in one aggregation buffer. Both
fail when one group holds a large share of the data. Here each group is first
reduced to its distinct values with their counts (a partial aggregation, so
repeats are combined map-side), the distinct values are split into value-range
buckets, running counts are computed inside each bucket by a window over
(group, bucket), and the totals of earlier buckets are added. The number of
buckets grows with the distinct values, so that no task does. Where buckets
begin only affects balance; positions, ranks and quantiles are exact.

Positions are 0-based in ascending order. A distinct value ``v`` with count
``cnt`` covers positions ``start .. start + cnt - 1``, so its average rank
(1-based, ties sharing the mean of their positions) is ``start + (cnt + 1) / 2``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_G = "_grp"
#: Distinct values that a window takes at a time, on average.
PER_BUCKET = 50_000


def value_counts_by(
    df: DataFrame, value: str, by: Sequence[str] = (), extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count of every non-null value per group (plus any extra aggregates)."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def bucket_bounds(counts: DataFrame, value: str, keys: Sequence[str], per_bucket: int) -> DataFrame:
    """Per group, values that cut it into buckets of about ``per_bucket`` distinct values.

    They are the values whose hash is a multiple of ``per_bucket``, in order as
    ``_bounds``; ``_heads`` has the first of every ``_step`` of them."""
    chosen = F.when(F.pmod(F.xxhash64(value), F.lit(per_bucket)) == 0, F.col(value))
    bounds = counts.groupBy(*keys).agg(F.array_sort(F.collect_list(chosen)).alias("_bounds"))
    step = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size("_bounds"))).cast("int"))
    heads = F.filter("_bounds", lambda _, i: i % F.col("_step") == 0)
    return bounds.withColumn("_step", step).withColumn("_heads", heads)


def positions(counts: DataFrame, value: str, by: Sequence[str] = (), per_bucket: int = PER_BUCKET) -> DataFrame:
    """Add ``start`` (first 0-based position) and ``n`` (group size) to a table
    of distinct values with their counts ``cnt``, one row per (by, value)."""
    keys = list(by)
    if not keys:
        counts = counts.withColumn(_G, F.lit(0))
        keys = [_G]
    v, step = F.col(value), F.col("_step")
    # Bounds below a value: those before its stretch of bounds, and those inside it.
    before = F.greatest(F.lit(0), F.size(F.filter("_heads", lambda b: b < v)) - 1) * step
    inside = F.size(F.filter(F.slice("_bounds", before + 1, step), lambda b: b < v))
    bucketed = counts.join(bucket_bounds(counts, value, keys, per_bucket), keys)
    bucketed = bucketed.withColumn("_bk", before + inside).drop("_bounds", "_heads", "_step")
    within = Window.partitionBy(*keys, "_bk").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucketed = bucketed.withColumn("_cum", F.sum("cnt").over(within))
    totals = bucketed.groupBy(*keys, "_bk").agg(F.sum("cnt").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bk",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(whole).alias("n"),
    )
    out = bucketed.join(offsets, [*keys, "_bk"]).withColumn(
        "start", F.col("_off") + F.col("_cum") - F.col("cnt")
    )
    drop = ["_bk", "_cum", "_off"] + ([_G] if not by else [])
    return out.drop(*drop)


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), **kw) -> DataFrame:
    """Average rank of every distinct non-null value per group.

    Output: by..., value, cnt, n, rank.
    """
    pos = positions(value_counts_by(df, value, by), value, by, **kw)
    return pos.withColumn("rank", F.col("start") + (F.col("cnt") + 1) / 2.0).drop("start")


def average_rank(
    df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank", **kw
) -> DataFrame:
    """Every row of ``df`` with the average rank of its value within its group.

    A null value gets a null rank. The per-value ranks are joined back on the
    value; adaptive execution splits a join partition skewed by a hot value.
    """
    ranks = value_ranks(df, value, by, **kw).select(*by, value, F.col("rank").alias(rank_col))
    return df.join(ranks, [*by, value], "left")


def quantiles_from_positions(
    pos: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position (n - 1) * p.

    ``pos`` is the output of :func:`positions`. Output: by..., n, p, q — one
    row per group and requested probability.
    """
    targets = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("p"),
                ((F.col("n") - 1) * F.lit(float(p))).alias("t"),
            )
            for p in probs
        ]
    )
    start, end = F.col("start"), F.col("start") + F.col("cnt") - 1

    def hit(x):
        return F.floor(x["t"]).between(start, end) | F.ceil(x["t"]).between(start, end)

    v = F.col(value)
    rows = pos.select(*by, "n", "start", "cnt", value, F.explode(F.filter(targets, hit)).alias("_at"))
    lo_hit = F.floor(F.col("_at.t")).between(start, end)
    hi_hit = F.ceil(F.col("_at.t")).between(start, end)
    picked = rows.groupBy(*by, "n", F.col("_at.p").alias("p"), F.col("_at.t").alias("t")).agg(
        F.max(F.when(lo_hit, v)).alias("_lo"), F.max(F.when(hi_hit, v)).alias("_hi")
    )
    frac = F.col("t") - F.floor(F.col("t"))
    q = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac
    return picked.select(*by, "n", "p", q.alias("q"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    **kw,
) -> DataFrame:
    """Exact interpolated quantiles per group, one wide row per group.

    Output: by..., n, then one column per probability (named by ``names`` or
    ``q<p>``). Groups without a non-null value do not appear.
    """
    pos = positions(value_counts_by(df, value, by), value, by, **kw)
    long = quantiles_from_positions(pos, value, probs, by)
    labels = list(names) if names else [f"q{p}" for p in probs]
    return long.groupBy(*by, "n").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name) for p, name in zip(probs, labels)]
    )
