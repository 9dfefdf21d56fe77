"""Profiling: missing values, zeros, value counts, summaries and quantile fences.

Wide profiles are computed in a fixed number of passes whatever the column
count: per-column counts come from one aggregation over the table, and
value-level work runs on a long (column, value) form produced by ``unpivot``
and reduced by grouped aggregation, whose partial aggregation combines repeats
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.numeric import round_half_even
from tidepool.operators import ranks
from tidepool.operators.columns import is_numeric, type_name
from tidepool.operators.joins import attach_one_row


def long_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with the value as double: keep..., column, value."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), "column", "value")


def columns_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The column names of ``df`` with their position and SQL type name.

    Built from the schema on the driver: its size is the column count.
    """
    names = list(columns) if columns is not None else df.columns
    rows = [(n, i, type_name(df.schema[n].dataType)) for i, n in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, data_type string")


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Missing count and share (a 0-1 fraction) for every column."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls__{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"nulls__{i}").alias("number_missing_rows"),
            F.try_divide(f"nulls__{i}", "_rows").alias("percent_rows_missing"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*structs)))


def cols_missing(df: DataFrame) -> DataFrame:
    """Rows per number of missing columns, with that number as a fraction."""
    cols = df.columns
    missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return (
        df.select(missing.alias("num_cols_missing"))
        .groupBy("num_cols_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .withColumn("pct_cols_missing", F.col("num_cols_missing") / F.lit(float(len(cols))))
        .select(F.col("num_cols_missing").cast("int"), "num_rows", "pct_cols_missing")
    )


def missing_zero_values_table(df: DataFrame) -> DataFrame:
    """Per column: zeros (numeric columns only), nulls and their shares in
    percent rounded half-even to one place, and the type; by null share."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        zero = F.count_if(F.col(c) == 0) if is_numeric(dtype) or isinstance(dtype, T.BooleanType) else F.lit(0).cast("long")
        aggs += [zero.alias(f"z__{i}"), F.count_if(F.col(c).isNull()).alias(f"n__{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        z, n, rows = F.col(f"z__{i}"), F.col(f"n__{i}"), F.col("_rows")
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                z.alias("zero_values"),
                n.alias("null_count"),
                round_half_even(F.try_divide(100.0 * n, rows), 1).alias("pct_null"),
                (z + n).alias("total_zero_null"),
                round_half_even(F.try_divide(100.0 * (z + n), rows), 1).alias("pct_zero_null"),
                F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
            )
        )
    return agg.select(F.inline(F.array(*structs))).orderBy(F.desc("pct_null"), F.asc("column"))


def count_values(df: DataFrame, exclude: Sequence[str] = ("id", "parcelid")) -> DataFrame:
    """Count of every non-null value of every column but ``exclude``.

    Numeric values land in value_num, text in value_text exactly as stored.
    """
    skip = set(exclude)
    structs = []
    for c in df.columns:
        if c in skip:
            continue
        dtype = df.schema[c].dataType
        text = F.col(c).cast("string") if not is_numeric(dtype) else F.lit(None).cast("string")
        num = F.col(c).cast("double") if is_numeric(dtype) else F.lit(None).cast("double")
        structs.append(F.struct(F.lit(c).alias("column"), text.alias("value_text"), num.alias("value_num")))
    long = df.select(F.inline(F.array(*structs)))
    long = long.where(
        F.col("value_text").isNotNull() | (F.col("value_num").isNotNull() & ~F.isnan(F.col("value_num")))
    )
    return long.groupBy("column", "value_text", "value_num").agg(F.count(F.lit(1)).alias("count"))


def iqr_bounds(df: DataFrame, columns: Sequence[str], m: float = 1.5) -> DataFrame:
    """Interquartile fences per column, upper first; nothing is filtered.

    Quantiles are exact (linear interpolation at position (n - 1) p).
    """
    long = long_numeric(df, columns)
    q = ranks.exact_quantiles(long, "value", [0.25, 0.75], by=["column"], names=["q1", "q3"])
    names = columns_table(df, columns)
    iqr = F.col("q3") - F.col("q1")
    return names.join(q, "column", "left").select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1",
        "q3",
        (F.col("q3") + m * iqr).alias("upper"),
        (F.col("q1") - m * iqr).alias("lower"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Type, row and non-null counts, exact distinct count and, for numeric
    columns, mean, sample std, min, quartiles and max, one row per column."""
    cols = df.columns
    numeric = [c for c in cols if is_numeric(df.schema[c].dataType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"nn__{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                F.avg(x).alias(f"mean__{i}"),
                F.stddev_samp(x).alias(f"std__{i}"),
                F.min(x).alias(f"min__{i}"),
                F.max(x).alias(f"max__{i}"),
            ]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        num = c in numeric
        pick = (lambda m: F.col(f"{m}__{i}")) if num else (lambda m: F.lit(None).cast("double"))
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"nn__{i}").alias("non_null"),
                pick("mean").alias("mean"),
                pick("std").alias("std"),
                pick("min").alias("min"),
                pick("max").alias("max"),
            )
        )
    base = agg.select(F.inline(F.array(*structs)))
    # Distinct counts and quartiles share one long (column, value) table of
    # per-value counts; text columns are counted by their text.
    text_cols = [c for c in cols if c not in numeric]
    parts = []
    if numeric:
        parts.append(
            long_numeric(df, numeric)
            .where(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
    counts_num = parts[0] if parts else None
    distinct_frames = []
    if counts_num is not None:
        distinct_frames.append(counts_num.groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))
    if text_cols:
        long_text = df.select(*[F.col(c).cast("string").alias(c) for c in text_cols]).unpivot(
            [], text_cols, "column", "text"
        )
        distinct_frames.append(
            long_text.where(F.col("text").isNotNull())
            .groupBy("column", "text")
            .agg(F.lit(1).alias("_one"))
            .groupBy("column")
            .agg(F.count(F.lit(1)).alias("distinct"))
        )
    distinct = distinct_frames[0]
    for extra in distinct_frames[1:]:
        distinct = distinct.unionByName(extra)
    out = base.join(distinct, "column", "left")
    if counts_num is not None:
        pos = ranks.positions(counts_num, "value", ["column"])
        q = ranks.quantiles_from_positions(pos, "value", [0.25, 0.5, 0.75], ["column"])
        wide = q.groupBy("column").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
            F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
        )
        out = out.join(wide, "column", "left")
    else:
        out = out.withColumns({k: F.lit(None).cast("double") for k in ("q1", "median", "q3")})
    return out.select(
        "column",
        "data_type",
        "rows",
        "non_null",
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most n / accuracy,
    plus the exact count n; a mergeable sketch, so hot groups are fine."""
    pa = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), pa.alias("_q"))
    )
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls and HyperLogLog++ distinct estimates for every column in one
    aggregation; ``rsd`` is the relative standard deviation of the estimate."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n__{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"d__{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("_rows").alias("rows"),
            F.col(f"n__{i}").alias("nulls"),
            F.col(f"d__{i}").alias("distinct_approx"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per combination of non-null values, most frequent first."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), *columns)
    )


def freq_table(df: DataFrame, column: str) -> DataFrame:
    """Class, count and percent of non-null rows (half-even, 2 places)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return attach_one_row(counts, total).select(
        F.col(column).cast("string").alias("label"),
        "count",
        round_half_even(100.0 * F.col("count") / F.col("_total"), 2).alias("percent"),
    )
