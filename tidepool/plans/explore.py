"""Exploration of the train split of the featured properties: univariate
summaries, tests of a flag and of measures against county and logerror, the
pair grid, and the chart data behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import charts, hypothesis, ranks
from tidepool.operators.binning import equal_width_bin, histogram
from tidepool.operators.joins import attach_one_row
from tidepool.operators.profile import freq_table, long_numeric
from tidepool.plans.property import PROPERTY_SPLIT_SQL, train_from
from tidepool.session import job_dir
from tidepool.sources import store

CATEGORY = "county"
TARGET = "logerror"
UNIVARIATE_NUMERIC = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "logerror"]
QUANT_COLUMNS = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "age"]
PAIR_COLUMNS = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "age", "logerror"]
FLAGS = ["cola"]

SUMMARY_LABELS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def univariate(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Long table (section, column, label, count, value) of frequencies,
    summaries, 10-bin histograms and box data."""
    parts = []
    for c in categorical:
        f = freq_table(train, c)
        parts.append(
            f.select(
                F.lit("freq").alias("section"),
                F.lit(c).alias("column"),
                "label",
                "count",
                F.col("percent").alias("value"),
            )
        )
    long = long_numeric(train, numeric).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = ranks.exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column"], names=["25%", "50%", "75%"])
    summ = stats.join(quart.drop("n"), "column", "left")
    structs = [F.struct(F.lit(lbl).alias("label"), F.col(f"`{lbl}`").cast("double").alias("value")) for lbl in SUMMARY_LABELS]
    parts.append(
        summ.select("column", F.inline(F.array(*structs))).select(
            F.lit("summary").alias("section"), "column", "label", F.lit(None).cast("long").alias("count"), "value"
        )
    )
    hist = histogram(train, list(numeric), bins=10)
    parts.append(
        hist.select(
            F.lit("hist").alias("section"),
            "column",
            F.col("bin").cast("string").alias("label"),
            "count",
            F.col("lower").alias("value"),
        )
    )
    box = charts.box_summary(train, list(numeric))
    parts.append(
        box.select(
            "column",
            F.inline(
                F.array(
                    F.struct(F.lit("whisker_low").alias("label"), F.lit(None).cast("long").alias("count"), F.col("whisker_low").alias("value")),
                    F.struct(F.lit("whisker_high").alias("label"), F.lit(None).cast("long").alias("count"), F.col("whisker_high").alias("value")),
                    F.struct(F.lit("outliers").alias("label"), F.col("outliers").alias("count"), F.lit(None).cast("double").alias("value")),
                )
            ),
        ).select(F.lit("box").alias("section"), "column", "label", "count", "value")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bivariate_categorical(train: DataFrame, flags: Sequence[str], category: str, target: str) -> DataFrame:
    """Per flag and class: rate with a 95% interval; on every row of a flag
    its chi-square against the class and Mann-Whitney of the target."""
    parts = []
    for flag in flags:
        rate = charts.group_rate(train, flag, category)
        chi = hypothesis.chi2_statistic(train, category, flag)
        mw = hypothesis.mann_whitney_test(train, target, flag)
        tests = attach_one_row(
            chi.select("chi2", F.col("p").alias("chi2_p"), "dof"),
            mw.select(F.col("u").alias("mw_u"), F.col("p").alias("mw_p")),
        )
        parts.append(
            attach_one_row(rate, tests).select(
                F.lit(flag).alias("flag"),
                F.col(category).alias("county"),
                "n",
                "rate",
                "ci_low",
                "ci_high",
                "chi2",
                "chi2_p",
                "dof",
                "mw_u",
                "mw_p",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_by_group(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column and class."""
    long = long_numeric(df, columns, keep=[by]).where(F.col("value").isNotNull() & F.col(by).isNotNull())
    stats = long.groupBy("column", by).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = ranks.exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column", by], names=["q1", "median", "q3"])
    return stats.join(q.drop("n"), ["column", by], "left").select(
        "column", by, "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q1", "median", "q3", "max"
    )


def bivariate_quant(train: DataFrame, columns: Sequence[str], category: str, target: str) -> DataFrame:
    """Summary per column and class, with the column's Spearman correlation
    against the target over all rows repeated on its rows."""
    desc = describe_by_group(train, columns, category)
    sp = hypothesis.spearman_tests(train, [(c, target) for c in columns]).select(
        F.col("x").alias("column"), "rho", "p"
    )
    return desc.join(F.broadcast(sp), "column", "left").withColumnRenamed(category, "county")


def pair_grid(train: DataFrame, columns: Sequence[str], category: str, bins: int = 20, diag_bins: int = 10) -> DataFrame:
    """Binned joint counts of every pair x before y per class, and per-column
    histograms per class (y_col = x_col, by = 0)."""
    parts = []
    for i, x in enumerate(columns):
        for y in columns[i + 1 :]:
            g = charts.scatter_grid(train, x, y, category, bins=bins)
            parts.append(
                g.select(
                    F.lit(x).alias("x_col"),
                    F.lit(y).alias("y_col"),
                    F.col(category).alias("county"),
                    "bx",
                    "by",
                    "count",
                )
            )
    for c in columns:
        kept = train.where(F.col(c).isNotNull() & F.col(category).isNotNull()).select(
            category, F.col(c).cast("double").alias("_v")
        )
        rng = kept.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        b = equal_width_bin(F.col("_v"), F.col("_lo"), F.col("_hi"), diag_bins)
        parts.append(
            attach_one_row(kept, rng)
            .groupBy(F.col(category).alias("county"), b.alias("bx"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(c).alias("x_col"), F.lit(c).alias("y_col"), "county", "bx", F.lit(0).alias("by"), "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("x_col", "y_col", "county", F.col("bx").cast("int"), F.col("by").cast("int"), "count")


# --- jobs ------------------------------------------------------------------


def explore_univariate_job(spark: SparkSession, folder: str) -> DataFrame:
    return univariate(train_from(spark, folder), [CATEGORY], UNIVARIATE_NUMERIC)


def explore_bivariate_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    return bivariate_categorical(train_from(spark, folder), FLAGS, CATEGORY, TARGET)


def explore_bivariate_quant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and Spearman per measure; letter values and scatter grids of
    each measure are saved beside it."""
    train = train_from(spark, folder)
    base = job_dir(spark, "explore_bivariate_quant")
    long = long_numeric(train, QUANT_COLUMNS, keep=[CATEGORY])
    letters = charts.letter_values(long, "value", ["column", CATEGORY])
    store.write_version(letters, f"{base}/letter_values", partition_by=("column",))
    for c in QUANT_COLUMNS:
        store.write_version(charts.scatter_grid(train, c, TARGET, CATEGORY), f"{base}/scatter_grid/{c}")
    return bivariate_quant(train, QUANT_COLUMNS, CATEGORY, TARGET)


def explore_multivariate_job(spark: SparkSession, folder: str) -> DataFrame:
    return pair_grid(train_from(spark, folder), PAIR_COLUMNS, CATEGORY)


def pearson_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.pearson_test(train_from(spark, folder), "calculatedfinishedsquarefeet", "taxvaluedollarcnt")


def spearman_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.spearman_test(train_from(spark, folder), "calculatedfinishedsquarefeet", "logerror")


def chi2_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square of county against the city flag; cells are saved."""
    result, cells = hypothesis.chi2_test(train_from(spark, folder), CATEGORY, "cola")
    store.write_version(cells, job_dir(spark, "chi2_test") + "/cells")
    return result


def mann_whitney_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.mann_whitney_test(train_from(spark, folder), TARGET, "cola")


def crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    return hypothesis.crosstab(train_from(spark, folder), CATEGORY, "cola")


def letter_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.letter_values(train_from(spark, folder), TARGET, CATEGORY)


def scatter_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.scatter_grid(
        train_from(spark, folder), "calculatedfinishedsquarefeet", "taxvaluedollarcnt", CATEGORY
    )


def hexbin_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.hexbin(train_from(spark, folder), "calculatedfinishedsquarefeet", "taxvaluedollarcnt")



# --- reference SQL (DuckDB) --------------------------------------------------

CROSSTAB_SQL = f"""
WITH train AS (
  SELECT county::VARCHAR AS county, cola::VARCHAR AS cola FROM ({PROPERTY_SPLIT_SQL})
  WHERE split = 'train' AND county IS NOT NULL AND cola IS NOT NULL
),
counts AS (SELECT county, cola, count(*) AS n FROM train GROUP BY 1, 2),
grid AS (
  SELECT a.county, b.cola, coalesce(c.n, 0) AS count
  FROM (SELECT DISTINCT county FROM train) a CROSS JOIN (SELECT DISTINCT cola FROM train) b
  LEFT JOIN counts c ON c.county = a.county AND c.cola = b.cola
)
SELECT county, cola, count FROM grid
UNION ALL SELECT county, 'All', sum(count)::BIGINT FROM grid GROUP BY county
UNION ALL SELECT 'All', cola, sum(count)::BIGINT FROM grid GROUP BY cola
UNION ALL SELECT 'All', 'All', count(*) FROM train
"""
