"""The aggregates behind exploratory charts: box summaries, letter values,
binned scatter grids, hexagonal cells and group rates.

Every output is bounded by the number of bins or groups, never by rows, so a
chart of a 100 TB table is a few thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import ranks
from tidepool.operators.binning import equal_width_bin, widened
from tidepool.operators.joins import attach_one_row


def box_summary(df: DataFrame, columns: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Per column: quartiles, the whiskers (the most extreme values within
    ``whis`` IQR of the quartiles) and the number of values beyond them."""
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], list(columns), "column", "value")
        .where(F.col("value").isNotNull())
    )
    q = ranks.exact_quantiles(long, "value", [0.25, 0.75], ["column"], names=["q1", "q3"])
    joined = long.join(F.broadcast(q), "column")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - whis * iqr, F.col("q3") + whis * iqr
    v = F.col("value")
    whiskers = joined.groupBy("column", "q1", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
    )
    return (
        long.join(F.broadcast(whiskers), "column")
        .groupBy("column", "q1", "q3", "whisker_low", "whisker_high")
        .agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("outliers"))
    )


def letter_values(df: DataFrame, value: str, by: str | Sequence[str], depth: int = 4) -> DataFrame:
    """Median (level 0) and nested tail quantiles 1/2^(d+1) and 1 - 1/2^(d+1)
    per class (levels 1..depth), with class size and mean on every level.

    ``by`` is one class column or several; several columns let one pass
    serve many measures stacked in long form (e.g. by column and class).
    """
    keys = [by] if isinstance(by, str) else list(by)
    present = F.col(value).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    kept = df.where(present)
    probs = [0.5]
    for d in range(1, depth + 1):
        probs += [1 / 2 ** (d + 1), 1 - 1 / 2 ** (d + 1)]
    pos = ranks.positions(ranks.value_counts_by(kept, value, keys), value, keys)
    q = ranks.quantiles_from_positions(pos, value, probs, keys)
    levels = [(0, 0.5, 0.5)] + [(d, 1 / 2 ** (d + 1), 1 - 1 / 2 ** (d + 1)) for d in range(1, depth + 1)]
    wide = q.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"_p{i}") for i, p in enumerate(probs)]
    )
    pidx = {p: i for i, p in enumerate(probs)}
    structs = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(f"_p{pidx[lo]}").alias("lower"),
            F.col(f"_p{pidx[hi]}").alias("upper"),
        )
        for level, lo, hi in levels
    ]
    means = kept.groupBy(*keys).agg(F.avg(value).alias("mean"))
    return (
        wide.select(*keys, "n", F.inline(F.array(*structs)))
        .join(means, keys)
        .select(*keys, F.col("level").cast("int"), "lower", "upper", F.col("n").cast("long"), "mean")
    )


def axis_ranges(kept: DataFrame, x: str, y: str) -> DataFrame:
    """One-row min and max of both axes, each widened by 0.5 if constant."""
    r = kept.agg(
        F.min(x).alias("_xlo"), F.max(x).alias("_xhi"), F.min(y).alias("_ylo"), F.max(y).alias("_yhi")
    )
    xlo, xhi = widened(F.col("_xlo"), F.col("_xhi"))
    ylo, yhi = widened(F.col("_ylo"), F.col("_yhi"))
    return r.select(xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))


def scatter_grid(df: DataFrame, x: str, y: str, by: str, bins: int = 20) -> DataFrame:
    """Counts per class and cell of a bins x bins grid over the joint range.

    Output: by, bx, by_ (named ``by``), count, x_lo, y_lo.
    """
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(by).isNotNull()).select(
        by, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)
    )
    joined = attach_one_row(kept, axis_ranges(kept, x, y))
    bx = equal_width_bin(F.col(x), F.col("_xlo"), F.col("_xhi"), bins)
    byy = equal_width_bin(F.col(y), F.col("_ylo"), F.col("_yhi"), bins)
    xw = (F.col("_xhi") - F.col("_xlo")) / bins
    yw = (F.col("_yhi") - F.col("_ylo")) / bins
    counted = joined.groupBy(by, bx.alias("bx"), byy.alias("by"), "_xlo", "_ylo", "_xhi", "_yhi").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        by,
        "bx",
        "by",
        "count",
        (F.col("_xlo") + F.col("bx") * xw).alias("x_lo"),
        (F.col("_ylo") + F.col("by") * yw).alias("y_lo"),
    )


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 30, margin_bins: int = 10) -> DataFrame:
    """Counts per hexagonal cell plus marginal histograms of both axes.

    Cells are pointy-top hexagons: the centres are the union of two
    rectangular lattices offset by half a cell, and each point goes to the
    nearer of its candidate centres (computed as expressions, no join).
    Output: section ('hex', 'x', 'y'), i, j, cx, cy, count.
    """
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    joined = attach_one_row(kept, axis_ranges(kept, "_x", "_y"))
    sx = (F.col("_xhi") - F.col("_xlo")) / gridsize
    sy = (F.col("_yhi") - F.col("_ylo")) / gridsize * math.sqrt(3)
    ux = (F.col("_x") - F.col("_xlo")) / sx
    uy = (F.col("_y") - F.col("_ylo")) / sy
    i1, j1 = F.round(ux), F.round(uy)
    i2, j2 = F.floor(ux) + 0.5, F.floor(uy) + 0.5
    d1 = (ux - i1) ** 2 + 3 * (uy - j1) ** 2
    d2 = (ux - i2) ** 2 + 3 * (uy - j2) ** 2
    first = d1 <= d2
    ci = F.when(first, i1).otherwise(i2)
    cj = F.when(first, j1).otherwise(j2)
    cells = joined.select(
        (ci * 2).cast("long").alias("i"),
        (cj * 2).cast("long").alias("j"),
        (F.col("_xlo") + ci * sx).alias("cx"),
        (F.col("_ylo") + cj * sy).alias("cy"),
    )
    hexes = cells.groupBy("i", "j", "cx", "cy").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("hex").alias("section"), "i", "j", "cx", "cy", "count"
    )
    margins = []
    for axis, lo, hi in (("x", "_xlo", "_xhi"), ("y", "_ylo", "_yhi")):
        col = "_x" if axis == "x" else "_y"
        b = equal_width_bin(F.col(col), F.col(lo), F.col(hi), margin_bins)
        width = (F.col(hi) - F.col(lo)) / margin_bins
        margins.append(
            joined.groupBy(b.alias("i"), lo, hi)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(
                F.lit(axis).alias("section"),
                F.col("i").cast("long").alias("i"),
                F.lit(0).cast("long").alias("j"),
                (F.col(lo) + (F.col("i") + 0.5) * width).alias("cx"),
                F.lit(None).cast("double").alias("cy"),
                "count",
            )
        )
    return hexes.unionByName(margins[0]).unionByName(margins[1])


def group_rate(df: DataFrame, flag: str, by: str, z: float = 1.96) -> DataFrame:
    """Mean of a 0/1 flag per class with a normal-approximation interval
    rate -/+ z * s / sqrt(n) (s the sample deviation; null when n < 2)."""
    kept = df.where(F.col(flag).isNotNull() & F.col(by).isNotNull())
    out = kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(flag).cast("double")).alias("rate"),
        F.stddev_samp(F.col(flag).cast("double")).alias("_s"),
    )
    half = F.when(F.col("n") >= 2, z * F.col("_s") / F.sqrt(F.col("n")))
    return out.select(
        by, "n", "rate", (F.col("rate") - half).alias("ci_low"), (F.col("rate") + half).alias("ci_high")
    )
