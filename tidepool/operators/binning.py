"""Binning: fixed right-closed bins, quantile labels, equal-width histograms
and 2-D grids.

Bin edges of data-driven bins (min and max, quantiles) are one-row summaries
attached to every row by a broadcast equi-join, so the binning itself is a
per-row expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import ranks
from tidepool.operators.joins import attach_one_row


def bin_fixed(x: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Label of the interval (lo, hi] holding x; null outside the edges or for
    null (the lowest edge itself is outside, as in right-closed cuts)."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quantile_labels(
    df: DataFrame, value: str, out: str, labels: Sequence[str] = ("q1", "q2", "q3", "q4")
) -> DataFrame:
    """Label rows by the quantile interval of ``value``: the first interval
    includes the minimum, the others are (lo, hi]; equal values share a label.
    Duplicate edges are an error, as in quantile cuts that reject them."""
    k = len(labels)
    probs = [i / k for i in range(k + 1)]
    names = [f"_e{i}" for i in range(k + 1)]
    edges = ranks.exact_quantiles(df, value, probs, names=names)
    distinct = F.size(F.array_distinct(F.array(*[F.col(n) for n in names])))
    checked = edges.withColumn(
        "_ok",
        F.when(distinct == k + 1, F.lit(True)).otherwise(
            F.raise_error(F.lit(f"quantile edges of {value} are not unique"))
        ),
    )
    joined = attach_one_row(df, checked.select(*names, "_ok"))
    x = F.col(value)
    expr = F.when(x <= F.col(names[1]), F.lit(labels[0]))
    for i in range(2, k):
        expr = expr.when(x <= F.col(names[i]), F.lit(labels[i - 1]))
    expr = F.when(x.isNotNull() & F.col("_ok"), expr.otherwise(F.lit(labels[-1])))
    return joined.withColumn(out, expr).drop(*names, "_ok")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of x among ``bins`` equal-width bins over [lo, hi], the
    maximum in the last bin; a zero range is widened by 0.5 each way."""
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    width = (hi2 - lo2) / F.lit(float(bins))
    raw = F.floor((x - lo2) / width)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of each column between its min and max (per
    group ``by`` when given); empty bins are kept.

    Output: by..., column, bin, lower (the bin's lower edge), count.
    """
    long = (
        df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot(list(by), list(columns), "column", "value")
        .where(F.col("value").isNotNull())
    )
    keys = [*by, "column"]
    ranges = long.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    counted = (
        long.join(F.broadcast(ranges) if not by else ranges, keys)
        .withColumn("bin", equal_width_bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    lo2, hi2 = widened(F.col("_lo"), F.col("_hi"))
    width = (hi2 - lo2) / F.lit(float(bins))
    spine = ranges.select(
        *keys, lo2.alias("_lo2"), width.alias("_w"), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return spine.join(counted, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("_lo2") + F.col("bin") * F.col("_w")).alias("lower"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
