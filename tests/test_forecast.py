"""Store forecasts: the weekday pattern is found, and later days have no say."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.plans.forecast import backtest, forecast_daily

START = dt.date(2020, 1, 6)


def series(store, first, days, level):
    """Made-up units: twice the level at weekends."""
    dates = [START + dt.timedelta(days=d) for d in range(first, first + days)]
    return [(store, day, float(level * (1 + (day.weekday() > 4)))) for day in dates]


@pytest.fixture(scope="module")
def daily(spark):
    rows = series(1, 0, 140, 10) + series(2, 0, 140, 3) + series(3, 98, 42, 5) + series(4, 120, 20, 7) + series(5, 0, 30, 9)
    return spark.createDataFrame(rows, "store_id long, day date, units double")


def test_backtest_repeats_the_pattern(daily):
    rows = backtest(daily).collect()
    window = {START + dt.timedelta(days=d) for d in range(112, 140)}
    assert {(r.store_id, r.day) for r in rows} == {(s, day) for s in (1, 2, 3, 5) for day in window}
    assert len(rows) == 4 * 28
    for r in rows:
        if r.store_id == 5:  # closed long ago
            assert (r.actual, r.forecast) == (0, 0)
        else:
            assert r.forecast == pytest.approx(r.actual, rel=1e-9)


def test_days_of_the_test_window_are_not_used(daily):
    cut = F.date_sub(F.lit(START + dt.timedelta(days=140)), 29)
    changed = daily.withColumn("units", F.when(F.col("day") > cut, 1e6).otherwise(F.col("units")))
    key = lambda df: sorted((r.store_id, r.day, r.forecast) for r in df.collect())
    assert key(backtest(changed)) == key(backtest(daily))


def test_no_rows_and_no_sales(daily):
    assert backtest(daily.limit(0)).count() == 0
    nothing = forecast_daily(daily.withColumn("units", F.lit(0.0)), F.lit(START + dt.timedelta(days=139)))
    assert {r.forecast for r in nothing.collect()} == {0.0}
