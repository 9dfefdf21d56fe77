"""Autocorrelation of daily series: laws, edge cases and a comparison with pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidepool.operators.autocorrelation import autocorrelation

START = dt.date(2020, 1, 6)


def run(spark, series, max_lag=365):
    rows = [(s, START + dt.timedelta(days=d), float(v)) for s, values in series.items() for d, v in enumerate(values)]
    # Rows arrive in no order.
    daily = spark.createDataFrame(rows[::-1], "shop long, day date, units double").repartition(3)
    found = autocorrelation(daily, "shop", "day", "units", max_lag).collect()
    return {(r.shop, r.lag): (r.pairs, r.autocorrelation) for r in found}


def test_rhythm_and_laws(spark):
    weekly = [d % 7 for d in range(70)]
    found = run(spark, {1: weekly, 2: [3 * v + 1000 for v in weekly]}, max_lag=20)
    assert len(found) == 2 * 20
    for lag in range(1, 21):
        pairs, r = found[1, lag]
        assert pairs == 70 - lag and -1 <= r <= 1
        assert found[2, lag] == (pairs, pytest.approx(r, abs=1e-9))
    assert [found[1, lag][1] for lag in (7, 14)] == pytest.approx([1, 1])


def test_series_without_a_correlation(spark):
    found = run(spark, {1: [5], 2: [1, 2], 3: [4] * 5, 4: [0, 0, 0, 9]})
    assert {k: v for k, v in found.items() if k[0] < 3} == {(2, 1): (1, None)}
    assert [found[3, lag] for lag in (1, 2, 3, 4)] == [(4, None), (3, None), (2, None), (1, None)]
    assert found[4, 1] == (3, None)  # the earlier values never vary
    assert run(spark, {1: [5]}) == {}


def test_matches_pandas(spark):
    random = np.random.default_rng(4)
    series = {shop: random.poisson(3, 400) * (1 + np.arange(400) % 7) for shop in range(3)}
    found = run(spark, series)
    assert set(found) == {(shop, lag) for shop in series for lag in range(1, 366)}
    for (shop, lag), (pairs, r) in found.items():
        assert pairs == 400 - lag
        assert r == pytest.approx(pd.Series(series[shop]).autocorr(lag), abs=1e-9)
