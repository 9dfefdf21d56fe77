"""Several kinds of home value model, chosen between on homes that none was fitted on."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, PolynomialExpansion, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.models import MODEL_FEATURES, TARGET
from tidepool.plans.property import split_from
from tidepool.session import job_dir
from tidepool.sources import store

#: Penalties to choose from, in standard deviations of the home value.
LASSO_PENALTIES = (0.001, 0.01, 0.1)
POLYNOMIAL_PENALTIES = (0.0, 0.1, 1.0)
#: Variance and link powers to choose from: normal errors around a sum, and
#: errors that grow with the value around a product.
TWEEDIE_POWERS = ((0.0, 1.0), (1.5, 0.0))


def encoder() -> Pipeline:
    """Features with mean 0 and deviation 1; counties become indicators."""
    return Pipeline(stages=[
        StringIndexer(inputCol="county", outputCol="county_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="county_index", outputCol="county_flags"),
        VectorAssembler(inputCols=[*MODEL_FEATURES, "county_flags"], outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features", withMean=True),
    ])


def fit_candidates(train: DataFrame) -> list[tuple[str, Transformer]]:
    """Every kind of model with each of its settings, fitted on the encoded rows.

    Each adds a column ``predicted``. Predictions of the tweedie models stay within
    the fitted home values, as a product can exceed every number on an odd home."""
    mean, spread, low, high = train.agg(F.avg(TARGET), F.stddev_pop(TARGET), F.min(TARGET), F.max(TARGET)).first()

    def linear(features: str = "features", **settings) -> LinearRegression:
        return LinearRegression(featuresCol=features, labelCol=TARGET, predictionCol="predicted", solver="normal", **settings)

    found = [("mean", SQLTransformer(statement=f"SELECT *, DOUBLE('{mean!r}') AS predicted FROM __THIS__")), ("linear", linear().fit(train))]
    found += [("lasso", linear(regParam=p * spread, elasticNetParam=1.0).fit(train)) for p in LASSO_PENALTIES]
    bounded = SQLTransformer(statement=f"SELECT *, least(greatest(raw, DOUBLE('{low!r}')), DOUBLE('{high!r}')) AS predicted FROM __THIS__")
    for variance, link in TWEEDIE_POWERS:
        if variance == 0 or low >= 0:  # the others are not defined for negative values
            model = GeneralizedLinearRegression(
                family="tweedie", variancePower=variance, linkPower=link, labelCol=TARGET, predictionCol="raw"
            )
            found.append(("tweedie", PipelineModel([model.fit(train), bounded])))
    squares = PolynomialExpansion(degree=2, inputCol="features", outputCol="squares")
    expanded = squares.transform(train)
    found += [("polynomial", PipelineModel([squares, linear("squares", regParam=p * spread).fit(expanded)])) for p in POLYNOMIAL_PENALTIES]
    return found


def choose_model(splits: DataFrame, table: str) -> DataFrame:
    """Fit all models on the train rows and choose one by its error on the validate rows.

    Returns one row per model and complete home: ``parcelid``, ``split``, ``model``,
    ``actual``, ``predicted`` and ``chosen``. Test rows influence neither fit nor
    choice. Repeated fits agree up to rounding. Without validate rows the mean is chosen; without train rows there is no
    model and no row. Saved under ``table``: ``model``, the chosen one with its
    encoder, for ``PipelineModel.load``; and ``report``, each model's error per split
    and whether it beats the mean there."""
    spark = splits.sparkSession
    needed = [*MODEL_FEATURES, "county", TARGET]
    rows = spark.read.parquet(store.write_version(splits.dropna(subset=needed).select("parcelid", "split", *needed), f"{table}/rows"))
    train = rows.where("split = 'train'")
    if train.isEmpty():
        return spark.createDataFrame([], "parcelid long, split string, model string, actual double, predicted double, chosen boolean")
    encode = encoder().fit(train)
    encoded = encode.transform(train).select(TARGET, "features").persist()
    candidates = fit_candidates(encoded)
    encoded.unpersist()

    # One pass over the rows gives the predictions of all candidates.
    scored = encode.transform(rows).select("parcelid", "split", F.col(TARGET).alias("actual"), "features")
    for i, (_, model) in enumerate(candidates):
        scored = model.transform(scored).withColumnRenamed("predicted", f"p{i}").drop("raw", "squares")
    scored = spark.read.parquet(store.write_version(scored.drop("features"), f"{table}/scored"))
    squared = [F.avg((F.col(f"p{i}") - F.col("actual")) ** 2) for i in range(len(candidates))]
    errors = [float("inf") if e is None else e for e in scored.where("split = 'validate'").agg(*squared).first()]
    best: dict[str, int] = {}
    for i, (name, _) in enumerate(candidates):
        if name not in best or errors[i] < errors[best[name]]:
            best[name] = i
    chosen = min(best.values(), key=lambda i: errors[i])  # the first named of equally good ones

    path = f"{table}/model/{store.new_version_name()}"
    PipelineModel([encode, candidates[chosen][1]]).save(path)
    store.write_marker(spark, f"{path}/{store.MARKER}")
    each = [
        F.struct(F.lit(name).alias("model"), "actual", F.col(f"p{i}").alias("predicted"), F.lit(i == chosen).alias("chosen"))
        for name, i in best.items()
    ]
    predictions = scored.select("parcelid", "split", F.inline(F.array(*each)))
    store.write_version(error_report(predictions), f"{table}/report")
    return predictions


def error_report(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of each model per split, and whether it beats the mean there."""
    error = F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2))
    errors = predictions.groupBy("split", "model", "chosen").agg(error.alias("rmse"))
    mean = errors.where("model = 'mean'").select("split", F.col("rmse").alias("mean_rmse"))
    return errors.join(mean, "split").select("model", "split", "rmse", "chosen", (F.col("rmse") < F.col("mean_rmse")).alias("beats_mean"))


def home_value_model_choice_job(spark: SparkSession, folder: str) -> DataFrame:
    return choose_model(split_from(spark, folder), job_dir(spark, "home_value_model_choice"))
