"""Scoring of saved model predictions against reference SQL, and the
normal-equation fit against numpy least squares on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import models

ORACLES = [
    (models.residuals_job, models.RESIDUALS_SQL),
    (models.model_regression_errors_job, models.MODEL_REGRESSION_ERRORS_SQL),
    (models.baseline_errors_job, models.BASELINE_ERRORS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def _rows(seed: int = 7, n: int = 60):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    b = rng.integers(1, 6, size=n).astype(float)
    c = rng.normal(size=n) * 3
    y = 2.0 + 1.5 * a - 0.7 * b + 0.2 * c + rng.normal(scale=0.5, size=n)
    rows = [(float(a[i]), float(b[i]), float(c[i]), float(y[i])) for i in range(n)]
    # Rows with a null in a feature or the target are left out of the fit.
    rows += [(None, 1.0, 1.0, 5.0), (1.0, 2.0, 3.0, None)]
    return rows


def test_significance_matches_numpy_least_squares(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = models.significance(df, ["a", "b", "c"], "y").first()
    full = np.array([r for r in rows if None not in r])
    x = np.column_stack([np.ones(len(full)), full[:, :3]])
    y = full[:, 3]
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    sse = float(((y - x @ coef) ** 2).sum())
    tss = float(((y - y.mean()) ** 2).sum())
    r2 = 1 - sse / tss
    f = (r2 / 3) / ((1 - r2) / (len(full) - 4))
    assert got.n == len(full) and got.k == 3
    assert got.r2 == pytest.approx(r2, rel=1e-9)
    assert got.f_stat == pytest.approx(f, rel=1e-9)
    assert list(got.coef) == pytest.approx(list(coef), rel=1e-7)
    assert 0.0 <= got.p < 1e-6


def test_home_value_model_learns_a_planted_relation_and_ignores_noise(spark):
    """Home values are made up for the test."""
    columns = {name: (F.rand(i) * 10).alias(name) for i, name in enumerate(models.MODEL_FEATURES)}
    place = F.col("id") % 5
    split = F.when(place < 3, "train").when(place == 3, "validate").otherwise("test").alias("split")
    rows = spark.range(300).select(F.col("id").alias("parcelid"), split, F.lit("Orange").alias("county"), *columns.values())
    rows = spark.createDataFrame(rows.collect(), rows.schema)

    def errors(target):
        data = rows.withColumn(models.TARGET, target)
        data = spark.createDataFrame(data.collect(), data.schema)
        mean = data.where("split = 'train'").agg(F.avg(models.TARGET)).first()[0]
        got = models.home_value_model(data)
        return got.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2), F.avg((F.col("actual") - mean) ** 2)).first()

    model, mean = errors(F.col("bathroomcnt") * 1000 + F.col("age") * 50 + 7)
    assert model < 1e-6 * mean
    model, mean = errors(F.randn(99) * 1000)
    assert model < 1.05 * mean


def test_constant_columns_and_few_rows_have_no_test(spark):
    rows = spark.createDataFrame([(float(i), 1.0, 3.0 * i) for i in range(9)], "a double, flat double, y double")
    got = models.significance(rows, ["a"], "flat").first()
    assert (got.n, got.r2, got.f_stat, got.p) == (9, None, None, None)
    few = models.significance(rows.where("a < 2"), ["a", "flat"], "y").first()
    assert (few.n, few.f_stat, few.p) == (2, None, None)
    assert models.significance(rows.limit(0), ["a"], "y").first().n == 0


def test_select_kbest_scores(spark):
    rows = [(float(i), 1.0, float(i % 4), 2.0 * i + i % 2) for i in range(12)]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0)], "a double, flat double, b double, y double")
    got = {r.feature: r for r in models.select_kbest(df, ["flat", "b", "a"], "y", k=1).collect()}
    data = np.array(rows)
    for name, column in (("a", 0), ("b", 2)):
        r = np.corrcoef(data[:, column], data[:, 3])[0, 1]
        assert got[name].f_score == pytest.approx(r * r / (1 - r * r) * 10)
    assert got["flat"].f_score is None
    assert [name for name, r in got.items() if r.selected] == ["a"]


def test_rfe_drops_the_weakest_feature_first(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 4))
    y = x @ [0.1, -5.0, 1.0, 3.0]
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "a double, b double, c double, d double, y double")
    assert dict(models.rfe(df, ["a", "b", "c", "d"], "y", k=2).collect()) == {"a": 3, "b": 1, "c": 2, "d": 1}
