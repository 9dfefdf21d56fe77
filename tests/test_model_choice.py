"""Choice between home value models. Homes and their values are made up, but for the last test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidepool.plans import model_choice
from tidepool.plans.models import MODEL_FEATURES, TARGET
from tidepool.plans.property import split_from
from tidepool.sources import store

NAMES = {"mean", "linear", "lasso", "tweedie", "polynomial"}


def homes(spark, value):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        x = rng.uniform(0, 10, len(MODEL_FEATURES)).tolist()
        split = ("train", "train", "train", "validate", "test")[i % 5]
        rows.append((i, split, ("Orange", "Ventura")[i % 2], *x, float(value(x))))
    rows.append((300, "test", "Orange", None, *rows[0][4:]))  # left out
    columns = ", ".join(f"{c} double" for c in [*MODEL_FEATURES, TARGET])
    return spark.createDataFrame(rows, f"parcelid long, split string, county string, {columns}")


def test_finds_a_square_and_saves_the_model(spark, tmp_path):
    data, table = homes(spark, lambda x: 100 + (x[1] - 5) ** 2 * 40), str(tmp_path / "a")
    found = model_choice.choose_model(data, table).collect()
    assert len(found) == 300 * 5 and {r.model for r in found} == NAMES
    assert {r.model for r in found if r.chosen} == {"polynomial"}
    report = {(r.model, r.split): r for r in store.read_latest(spark, f"{table}/report").collect()}
    assert len(report) == 15 and report["polynomial", "test"].beats_mean

    model = PipelineModel.load(store.latest_version(spark, f"{table}/model"))
    again = {r.parcelid: r.predicted for r in model.transform(data.where("parcelid < 300")).collect()}
    assert again == pytest.approx({r.parcelid: r.predicted for r in found if r.chosen})

    # Other values of the test homes change no prediction and no choice.
    other = data.withColumn(TARGET, F.when(F.col("split") == "test", -1e9).otherwise(F.col(TARGET)))
    changed = model_choice.choose_model(other, str(tmp_path / "b")).collect()
    assert {r.model for r in changed if r.chosen} == {"polynomial"}
    # Sums over partitions differ in their last digits from run to run.
    values = lambda rows: {(r.parcelid, r.model): r.predicted for r in rows}
    assert values(changed) == pytest.approx(values(found), rel=1e-5)


def test_equal_values_and_no_rows(spark, tmp_path):
    flat = model_choice.choose_model(homes(spark, lambda x: 7), str(tmp_path / "a")).collect()
    assert {r.model for r in flat} == NAMES and {r.model for r in flat if r.chosen} == {"mean"}
    assert all(r.predicted == pytest.approx(7, abs=1e-3) for r in flat)
    assert model_choice.choose_model(homes(spark, lambda x: 7).limit(0), str(tmp_path / "b")).count() == 0


def test_linear_model_is_the_least_squares_fit(spark, sf001, tmp_path):
    splits = split_from(spark, sf001)
    found = model_choice.choose_model(splits, str(tmp_path / "a"))
    assert found.where("predicted is null or isnan(predicted) or abs(predicted) = double('infinity')").isEmpty()
    error = found.where("model = 'linear' and split = 'train'").agg(F.avg((F.col("actual") - F.col("predicted")) ** 2)).first()[0]
    train = splits.where("split = 'train'").dropna(subset=[*MODEL_FEATURES, "county", TARGET]).toPandas()
    x = np.column_stack([train[MODEL_FEATURES], *[train.county == c for c in train.county.unique()], np.ones(len(train))]).astype(float)
    x /= np.abs(x).max(axis=0)
    rest = train[TARGET] - x @ np.linalg.lstsq(x, train[TARGET], rcond=None)[0]
    assert math.sqrt(error) <= 1.001 * math.sqrt((rest**2).mean())
