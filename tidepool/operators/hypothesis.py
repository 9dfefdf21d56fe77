"""Hypothesis tests as one-row DataFrames: Pearson, Spearman, chi-square and
Mann-Whitney.

Statistics are Spark aggregates; ranks come from the exact rank operator; the
p-values are computed on the one-row summary. Rows with a null input are
left out and the count used is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.stats import chi2_upper_tail, correlation_p_value, normal_upper_tail
from tidepool.operators import ranks
from tidepool.operators.joins import attach_one_row


def pearson_r(x: str, y: str) -> Column:
    """Correlation of two columns as an aggregate, null for fewer than 3 rows or
    a constant column. Rounding can't take it beyond -1 or 1."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.try_divide(F.covar_samp(x, y), sx * sy)
    n = F.count(F.lit(1))
    return F.when((n >= 3) & (sx > 0) & (sy > 0) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05, strong: float = 0.6) -> DataFrame:
    """Pearson r, two-sided p, and a verdict: reject at ``alpha``; if rejected,
    the direction and whether |r| >= ``strong``."""
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    row = kept.agg(F.count(F.lit(1)).alias("n"), pearson_r(x, y).alias("r"))
    p = correlation_p_value(F.col("r"), F.col("n"))
    row = row.withColumn("p", F.when(F.col("r").isNotNull(), p))
    reject = F.col("p") < alpha
    return row.select(
        "n",
        "r",
        "p",
        F.when(F.col("r").isNotNull(), reject).alias("reject"),
        F.when(reject, F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative"))).alias("direction"),
        F.when(reject, F.when(F.abs(F.col("r")) >= strong, F.lit("strong")).otherwise(F.lit("weak"))).alias(
            "strength"
        ),
    )


def spearman_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rank correlation and two-sided p for several (x, y) column pairs at once.

    Each pair keeps the rows where both x and y are non-null. All pairs are
    stacked into one long table, so one exact-rank computation (grouped by
    pair and side) ranks every column; the ranks are joined back on the
    values. Output: x, y, n, rho, p — one row per pair, n = 0 when no row
    has both values.
    """
    rows = None
    for x, y in pairs:
        part = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
            F.lit(x).alias("x"),
            F.lit(y).alias("y"),
            F.col(x).cast("double").alias("_vx"),
            F.col(y).cast("double").alias("_vy"),
        )
        rows = part if rows is None else rows.unionByName(part)
    sides = rows.select("x", "y", F.lit(0).alias("_side"), F.col("_vx").alias("_v")).unionByName(
        rows.select("x", "y", F.lit(1).alias("_side"), F.col("_vy").alias("_v"))
    )
    r = ranks.value_ranks(sides, "_v", by=["x", "y", "_side"]).select("x", "y", "_side", "_v", "rank")
    rx = r.where(F.col("_side") == 0).select("x", "y", F.col("_v").alias("_vx"), F.col("rank").alias("_rx"))
    ry = r.where(F.col("_side") == 1).select("x", "y", F.col("_v").alias("_vy"), F.col("rank").alias("_ry"))
    ranked = rows.join(rx, ["x", "y", "_vx"]).join(ry, ["x", "y", "_vy"])
    stats = ranked.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), pearson_r("_rx", "_ry").alias("rho"))
    wanted = df.sparkSession.createDataFrame(list(pairs), "x string, y string")
    out = wanted.join(stats, ["x", "y"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return out.select("x", "y", "n", "rho", correlation_p_value(F.col("rho"), F.col("n")).alias("p"))


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rank correlation of x and y (average ranks among rows with both) and its
    two-sided p-value."""
    return spearman_tests(df, [(x, y)]).select("n", "rho", "p")


def contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and expected counts for every pair of observed a and b values.

    Output: a, b, o, e, row_total, col_total, n. Zero cells are included, so
    the result has one row for each pair of levels, made where they are joined.
    """
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    cells = kept.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("row_total"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("col_total"))
    grid = attach_one_row(rows.crossJoin(cols), cells.agg(F.sum("o").alias("n")))
    out = grid.join(cells, [a, b], "left").withColumn("o", F.coalesce(F.col("o"), F.lit(0)))
    return out.select(
        a,
        b,
        F.col("o").cast("long").alias("o"),
        (F.col("row_total") * F.col("col_total") / F.col("n")).alias("e"),
        "row_total",
        "col_total",
        "n",
    )


def chi2_statistic(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square of a against b, its p-value and degrees of freedom; always one row.

    Only pairs that occur are counted. The expected counts of all pairs add up
    to n, which gives those of absent pairs together. With one degree of freedom
    every cell is equally far from its expected count, and the Yates correction
    min(0.5, |o - e|) applies. Without rows the statistic is 0."""
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = kept.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    rows, columns = (cells.groupBy(c).agg(F.sum("o").alias(name)) for c, name in ((a, "_row"), (b, "_column")))
    total = cells.agg(F.coalesce(F.sum("o"), F.lit(0)).alias("n"))
    off, expected = F.abs(F.col("o") - F.col("_e")), F.col("_row") * F.col("_column") / F.col("n")
    sums = attach_one_row(cells.join(rows, a).join(columns, b), total).withColumn("_e", expected).agg(
        F.sum(off * off / F.col("_e")).alias("_sum"),
        F.sum("_e").alias("_seen"),
        F.max(off).alias("_off"),
        F.count(F.lit(1)).alias("_cells"),
    )
    for side, name in ((rows, "_row"), (columns, "_column")):
        sums = attach_one_row(sums, side.agg(F.count(F.lit(1)).alias(f"{name}s"), F.sum(1 / F.col(name)).alias(f"{name}_parts")))
    absent = F.when(F.col("_cells") == F.col("_rows") * F.col("_columns"), 0.0).otherwise(F.col("n") - F.col("_seen"))
    corrected = F.col("_off") - F.least(F.lit(0.5), "_off")
    yates = corrected * corrected * F.col("n") * F.col("_row_parts") * F.col("_column_parts")
    chi2 = F.when(F.col("dof") == 1, yates).otherwise(F.col("_sum") + absent)
    row = attach_one_row(sums, total).withColumn("dof", (F.col("_rows") - 1) * (F.col("_columns") - 1))
    row = row.select("n", F.coalesce(chi2, F.lit(0.0)).alias("chi2"), "dof")
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_upper_tail(F.col("chi2"), F.col("dof")))
    return row.select("n", "chi2", p.alias("p"), "dof")


def chi2_test(df: DataFrame, a: str, b: str) -> tuple[DataFrame, DataFrame]:
    """(one-row result n, chi2, p, dof; the observed and expected cells)."""
    return chi2_statistic(df, a, b), contingency(df, a, b)


def mann_whitney_test(df: DataFrame, value: str, group: str, alternative: str = "two-sided") -> DataFrame:
    """Mann-Whitney U of group 0 against group 1 with tie and continuity
    corrections; ``alternative`` is 'two-sided', 'less' or 'greater'.

    Ranks come from per-value counts of both groups, so no row-level rank
    column is materialised: R0 = sum(count0 * rank) over distinct values.
    """
    if alternative not in ("two-sided", "less", "greater"):
        raise ValueError(alternative)
    kept = df.where(F.col(value).isNotNull() & F.col(group).isin(0, 1))
    counts = ranks.value_counts_by(
        kept, value, extra={"c0": F.count_if(F.col(group) == 0), "c1": F.count_if(F.col(group) == 1)}
    )
    pos = ranks.positions(counts, value)
    rank = F.col("start") + (F.col("cnt") + 1) / 2.0
    row = pos.agg(
        F.sum("c0").alias("n0"),
        F.sum("c1").alias("n1"),
        F.sum(F.col("c0") * rank).alias("r0"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("t"),
    )
    n0, n1 = F.coalesce(F.col("n0"), F.lit(0)), F.coalesce(F.col("n1"), F.lit(0))
    n = n0 + n1
    u = F.col("r0") - n0 * (n0 + 1) / 2.0
    prod = n0.cast("double") * n1
    m = prod / 2.0
    sd = F.sqrt(prod / 12.0 * ((n + 1) - F.col("t") / (n * (n - 1))))
    if alternative == "two-sided":
        z = (F.greatest(F.col("u"), prod - F.col("u")) - m - 0.5) / F.col("sd")
        p = F.least(F.lit(1.0), 2.0 * normal_upper_tail(z))
    elif alternative == "greater":
        p = normal_upper_tail((F.col("u") - m - 0.5) / F.col("sd"))
    else:
        p = normal_upper_tail((prod - F.col("u") - m - 0.5) / F.col("sd"))
    valid = (n0 > 0) & (n1 > 0)
    staged = row.select(
        n0.cast("long").alias("n0"),
        n1.cast("long").alias("n1"),
        F.when(valid, u).alias("u"),
        F.when(valid, sd).alias("sd"),
    )
    return staged.select(
        "n0",
        "n1",
        "u",
        F.when(F.col("u").isNotNull() & (F.col("sd") > 0), p).alias("p"),
        F.lit(alternative).alias("alternative"),
    )


def crosstab(df: DataFrame, a: str, b: str, total: str = "All") -> DataFrame:
    """Counts for every pair of a and b levels (as text), zero cells included,
    with margins (a, 'All'), ('All', b) and ('All', 'All')."""
    typed = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("string").alias(a), F.col(b).cast("string").alias(b)
    )
    cells = contingency(typed, a, b)
    inner = cells.select(a, b, F.col("o").alias("count"))
    row_m = cells.select(a, "row_total").distinct().select(a, F.lit(total).alias(b), F.col("row_total").alias("count"))
    col_m = cells.select(b, "col_total").distinct().select(F.lit(total).alias(a), b, F.col("col_total").alias("count"))
    grand = typed.agg(F.count(F.lit(1)).alias("count")).select(F.lit(total).alias(a), F.lit(total).alias(b), "count")
    return inner.unionByName(row_m).unionByName(col_m).unionByName(grand).select(
        a, b, F.col("count").cast("long").alias("count")
    )
