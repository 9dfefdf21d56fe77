"""Regression evaluation and feature selection for home values.

Least-squares fits use the normal equations: one aggregation over the rows
builds the small Gram matrix X'X and X'y of the features, and only that
(k+1) x (k+1) matrix returns to the driver to be solved. Recursive feature
elimination refits on sub-matrices of the same Gram matrix, so it scans the
data once however many features it drops. Errors are then summed by Spark
with the coefficients as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.stats import f_test_p_value
from tidepool.operators import ranks
from tidepool.operators.hypothesis import pearson_r
from tidepool.operators.joins import attach_one_row
from tidepool.plans.property import PROPERTY_SPLIT_SQL, min_max_scale, split_from, train_from
from tidepool.sources.tables import load

TARGET = "taxvaluedollarcnt"
SELECTION_FEATURES = [
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
    "buildingqualitytypeid",
]
SIGNIFICANCE_FEATURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet"]


# --- scoring of saved model predictions -----------------------------------


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per (parcel, model): the latest scored_at, ties to the larger id."""
    return (
        scores.groupBy("parcelid", "model")
        .agg(F.max_by("predicted", F.struct("scored_at", "score_id")).alias("predicted"))
    )


def actual_values(properties: DataFrame) -> DataFrame:
    """Home value per parcel from its record with the largest id."""
    return properties.groupBy("parcelid").agg(F.max_by(TARGET, "id").alias("actual"))


def scored_pairs(scores: DataFrame, properties: DataFrame) -> DataFrame:
    return latest_scores(scores).join(actual_values(properties), "parcelid", "inner")


def residuals(pairs: DataFrame) -> DataFrame:
    return pairs.select("model", "parcelid", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def regression_errors(pairs: DataFrame) -> DataFrame:
    """Per model: SSE, ESS, TSS, MSE, RMSE, the mean-baseline RMSE and whether
    the model beats it. n counts all pairs; sums skip pairs with a null."""
    both = F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    means = pairs.groupBy("model").agg(F.avg("actual").alias("mean_actual"), F.count(F.lit(1)).alias("n"))
    # One row per model. No hint: adaptive execution measures the aggregated
    # side at run time and broadcasts it when it is under the broadcast
    # threshold, otherwise the join stays a shuffle join.
    joined = pairs.join(means, "model")
    sums = joined.groupBy("model", "n").agg(
        F.sum(F.when(both, (F.col("actual") - F.col("predicted")) ** 2)).alias("sse"),
        F.sum(F.when(both, (F.col("predicted") - F.col("mean_actual")) ** 2)).alias("ess"),
        F.sum(F.when(both, (F.col("actual") - F.col("mean_actual")) ** 2)).alias("tss"),
    )
    mse = F.col("sse") / F.col("n")
    out = sums.withColumn("mse", mse).withColumn("rmse", F.sqrt("mse"))
    out = out.withColumn("baseline_rmse", F.sqrt(F.col("tss") / F.col("n")))
    return out.select(
        "model",
        F.col("n").cast("long"),
        "sse",
        "ess",
        "tss",
        "mse",
        "rmse",
        "baseline_rmse",
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )


def baseline_errors(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Errors of predicting the target by its train mean and by its median."""
    med = ranks.exact_quantiles(train, target, [0.5], names=["median"]).select("median")
    stats = train.agg(F.avg(target).alias("mean"), F.count(F.lit(1)).alias("n"))
    both = attach_one_row(stats, med)
    long = both.select(
        "n",
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("baseline"), F.col("mean").alias("value")),
                F.struct(F.lit("median").alias("baseline"), F.col("median").alias("value")),
            )
        ),
    )
    # The two baselines are a fixed two-row table, broadcast to the train rows.
    per_row = train.select(F.col(target).alias("_y")).where(F.col("_y").isNotNull())
    rows = per_row.withColumn("_k", F.lit(1)).join(F.broadcast(long.withColumn("_k", F.lit(1))), "_k")
    out = rows.groupBy("baseline", "value", "n").agg(F.sum((F.col("_y") - F.col("value")) ** 2).alias("sse"))
    return out.select(
        "baseline",
        "value",
        F.col("n").cast("long"),
        "sse",
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )


# --- least squares ---------------------------------------------------------


def gram_matrix(df: DataFrame, features: Sequence[str], target: str) -> tuple[int, np.ndarray]:
    """Count and the Gram matrix of [1, features..., target] over rows where
    none of them is null, from one aggregation."""
    cols = [F.lit(1.0), *[F.col(c).cast("double") for c in features], F.col(target).cast("double")]
    kept = df.where(F.greatest(*[F.col(c).isNull() for c in [*features, target]]) == F.lit(False))
    m = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"g{i}_{j}") for i in range(m) for j in range(i, m)]
    row = kept.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    g = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    return int(row["n"]), g


def solve(g: np.ndarray, idx: Sequence[int]) -> np.ndarray:
    """Least-squares coefficients (intercept first) using features ``idx``
    (1-based positions in the Gram matrix)."""
    cols = [0, *idx]
    a = g[np.ix_(cols, cols)]
    b = g[cols, -1]
    return np.linalg.lstsq(a, b, rcond=None)[0]


def prediction(coef: Sequence[float], features: Sequence[str]):
    expr = F.lit(float(coef[0]))
    for c, name in zip(coef[1:], features):
        expr = expr + F.lit(float(c)) * F.col(name).cast("double")
    return expr


def significance(df: DataFrame, features: Sequence[str], target: str = TARGET) -> DataFrame:
    """R-squared, F statistic and its p-value of a least-squares fit with an
    intercept, plus the coefficients (intercept first).

    R-squared is null for a constant target; the test is null then, and for too
    few rows. A perfect fit has no F statistic, but a p-value of 0."""
    n, g = gram_matrix(df, features, target)
    coef = solve(g, range(1, len(features) + 1))
    kept = df.where(F.greatest(*[F.col(c).isNull() for c in [*features, target]]) == F.lit(False))
    y = F.col(target).cast("double")
    sums = kept.agg(F.avg(y).alias("_mean"))
    row = attach_one_row(kept, sums).agg(
        F.sum((y - prediction(coef, features)) ** 2).alias("sse"),
        F.sum((y - F.col("_mean")) ** 2).alias("tss"),
    )
    k = len(features)
    r2 = F.lit(1.0) - F.try_divide("sse", "tss")
    out = row.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(k).cast("int").alias("k"),
        r2.alias("r2"),
    )
    enough = F.col("r2").isNotNull() & (F.col("n") > k + 1)
    f_stat = F.try_divide(F.col("r2") * (F.col("n") - k - 1), (F.lit(1.0) - F.col("r2")) * k)
    coef_lit = F.array(*[F.lit(float(c)) for c in coef]).cast(T.ArrayType(T.DoubleType()))
    return out.select(
        "n",
        "k",
        "r2",
        F.when(enough, f_stat).alias("f_stat"),
        F.when(enough, f_test_p_value(F.col("r2"), F.col("n"), F.lit(k))).alias("p"),
        coef_lit.alias("coef"),
    )


def select_kbest(df: DataFrame, features: Sequence[str], target: str = TARGET, k: int = 2) -> DataFrame:
    """Univariate F score r^2 / (1 - r^2) * (n - 2) of every feature; the k
    largest are selected (ties to the earlier feature). A constant feature has
    no score, one on a straight line with the target an infinite one."""
    kept = df.where(F.greatest(*[F.col(c).isNull() for c in [*features, target]]) == F.lit(False))
    row = kept.agg(
        F.count(F.lit(1)).alias("n"),
        *[pearson_r(c, target).alias(f"r{i}") for i, c in enumerate(features)],
    )
    structs = []
    for i, c in enumerate(features):
        r = F.col(f"r{i}")
        f = F.when(r * r == 1, float("inf")).otherwise(F.try_divide(r * r, F.lit(1.0) - r * r) * (F.col("n") - 2))
        structs.append(F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), f.alias("f_score")))
    scores = row.select(F.inline(F.array(*structs)))
    # The feature list is small and fixed by the caller: rank it in one task.
    w = Window.orderBy(F.desc_nulls_last("f_score"), F.asc("position"))
    return scores.withColumn("selected", F.row_number().over(w) <= k).select(
        "feature", F.col("position").cast("int"), "f_score", "selected"
    )


def rfe(df: DataFrame, features: Sequence[str], target: str = TARGET, k: int = 2) -> DataFrame:
    """Recursive feature elimination by absolute least-squares coefficient."""
    _, g = gram_matrix(df, features, target)
    remaining = list(range(len(features)))
    dropped: list[int] = []
    while len(remaining) > k:
        coef = solve(g, [i + 1 for i in remaining])[1:]
        weakest = min(range(len(remaining)), key=lambda j: (abs(coef[j]), -remaining[j]))
        dropped.append(remaining.pop(weakest))
    ranking = {i: 1 for i in remaining}
    for order, i in enumerate(dropped):
        ranking[i] = 1 + len(dropped) - order
    rows = [(features[i], ranking[i]) for i in range(len(features))]
    return df.sparkSession.createDataFrame(rows, "feature string, ranking int")


# --- a model trained with Spark ML -----------------------------------------

MODEL_FEATURES = [
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
    "buildingqualitytypeid",
    "age",
]


#: Ridge penalties to choose from, in standard deviations of the target. The
#: strongest all but predicts the mean.
PENALTIES = (0.0, 0.1, 1.0, 10.0, 1000.0)


def home_value_model(splits: DataFrame, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """Ridge regression of home value on the numeric features and a one-hot
    county, fit on train rows and applied to test rows.

    The penalty is the strongest one whose mean squared error on the validate
    rows is within one standard error of the smallest, so noise is not taken
    for a relation; the test rows have no say in it."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    needed = [*MODEL_FEATURES, "county"]
    complete = F.greatest(*[F.col(c).isNull() for c in needed]) == F.lit(False)
    train = splits.where((F.col("split") == "train") & complete & F.col(TARGET).isNotNull())
    test = splits.where((F.col("split") == "test") & complete)
    validate = splits.where((F.col("split") == "validate") & complete & F.col(TARGET).isNotNull())
    spread = train.agg(F.stddev_samp(TARGET)).first()[0] or 1.0
    encode = Pipeline(
        stages=[
            StringIndexer(inputCol="county", outputCol="_county_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_county_idx"], outputCols=["_county_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*MODEL_FEATURES, "_county_vec"], outputCol="_features"),
        ]
    ).fit(train)
    train, validate = encode.transform(train), encode.transform(validate)
    models = [
        LinearRegression(featuresCol="_features", labelCol=TARGET, solver="normal", regParam=p * spread).fit(train)
        for p in sorted(penalties, reverse=True)
    ]
    # One pass over the validate rows gives the errors of all models.
    scored = validate
    for i, model in enumerate(models):
        scored = model.setPredictionCol(f"_p{i}").transform(scored)
    squared = [(F.col(f"_p{i}") - F.col(TARGET)) ** 2 for i in range(len(models))]
    errors = scored.agg(
        *[F.struct(F.avg(e).alias("mean"), (F.stddev_samp(e) / F.sqrt(F.count(e))).alias("off")) for e in squared]
    ).first()
    best = 0
    if errors[0]["mean"] is not None:
        least = min(errors, key=lambda e: e["mean"])
        limit = least["mean"] + (least["off"] or 0.0)
        best = next(i for i, e in enumerate(errors) if e["mean"] <= limit)
    return models[best].setPredictionCol("prediction").transform(encode.transform(test)).select(
        "parcelid", F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted")
    )


# --- jobs ------------------------------------------------------------------


def scored_from(spark: SparkSession, folder: str) -> DataFrame:
    return scored_pairs(load(spark, folder, "model_scores"), load(spark, folder, "property_records"))


def model_regression_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    return regression_errors(scored_from(spark, folder))


def residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    return residuals(scored_from(spark, folder))


def baseline_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_errors(train_from(spark, folder))


def model_significance_job(spark: SparkSession, folder: str) -> DataFrame:
    return significance(train_from(spark, folder), SIGNIFICANCE_FEATURES)


def select_kbest_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_kbest(train_from(spark, folder), SELECTION_FEATURES)


def rfe_job(spark: SparkSession, folder: str) -> DataFrame:
    scaled, _ = min_max_scale(split_from(spark, folder))
    return rfe(scaled.where(F.col("split") == "train"), SELECTION_FEATURES)


def home_value_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_value_model(split_from(spark, folder))


# --- reference SQL (DuckDB) --------------------------------------------------

_PAIRS_SQL_CTE = """latest AS (
  SELECT parcelid, model, CASE WHEN NOT isnan(predicted) THEN predicted END AS predicted
  FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY parcelid, model ORDER BY scored_at DESC, score_id DESC) = 1
),
actuals AS (
  SELECT parcelid, CASE WHEN NOT isnan(taxvaluedollarcnt) THEN taxvaluedollarcnt END AS actual
  FROM property_records
  QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY id DESC) = 1
),
pairs AS (
  SELECT l.model, l.parcelid, a.actual, l.predicted FROM latest l JOIN actuals a USING (parcelid)
)"""

RESIDUALS_SQL = f"""
WITH {_PAIRS_SQL_CTE}
SELECT model, parcelid, actual, predicted, actual - predicted AS residual FROM pairs
"""

MODEL_REGRESSION_ERRORS_SQL = f"""
WITH {_PAIRS_SQL_CTE},
means AS (SELECT model, avg(actual) AS mean_actual, count(*) AS n FROM pairs GROUP BY model),
sums AS (
  SELECT model, n,
         sum((actual - predicted) ** 2) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS sse,
         sum((predicted - mean_actual) ** 2) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS ess,
         sum((actual - mean_actual) ** 2) FILTER (WHERE actual IS NOT NULL AND predicted IS NOT NULL) AS tss
  FROM pairs JOIN means USING (model) GROUP BY model, n
)
SELECT model, n, sse, ess, tss, sse / n AS mse, sqrt(sse / n) AS rmse, sqrt(tss / n) AS baseline_rmse,
       sqrt(sse / n) < sqrt(tss / n) AS better
FROM sums
"""

BASELINE_ERRORS_SQL = f"""
WITH t AS ({PROPERTY_SPLIT_SQL}),
train AS (SELECT taxvaluedollarcnt AS a FROM t WHERE split = 'train'),
st AS (SELECT avg(a) AS mean, median(a) AS med, count(*) AS n FROM train),
b AS (SELECT 'mean' AS baseline, mean AS value, n FROM st UNION ALL SELECT 'median', med, n FROM st),
e AS (SELECT baseline, value, n, sum((a - value) ** 2) AS sse FROM b, train GROUP BY baseline, value, n)
SELECT baseline, value, n, sse, sse / n AS mse, sqrt(sse / n) AS rmse FROM e
"""
