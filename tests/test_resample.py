"""Calendar resampling against a brute-force pandas version on small rows
built here: gaps of several periods, a series with one row, a busy series,
null timestamps and null measures."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.resample import resample

ROWS = [
    ("a", dt.datetime(2020, 1, 3, 10), 2.0),
    ("a", dt.datetime(2020, 1, 31, 23), None),
    ("a", dt.datetime(2020, 4, 1, 0), 5.0),
    ("a", dt.datetime(2021, 2, 28, 12), 1.0),
    ("b", dt.datetime(2020, 2, 29, 8), 7.0),
    ("c", None, 3.0),
    ("c", dt.datetime(2019, 12, 31, 23, 59), 4.0),
    ("c", dt.datetime(2020, 1, 1, 0, 0), 6.0),
] + [("hot", dt.datetime(2020, 1, 1) + dt.timedelta(days=3 * i), float(i)) for i in range(60)]


def _label(ts: pd.Timestamp, freq: str) -> dt.date:
    if freq == "D":
        return ts.date()
    if freq == "W":
        return ts.date() + dt.timedelta(days=6 - ts.weekday())
    if freq == "M":
        return (ts + pd.offsets.MonthEnd(0)).date()
    return dt.date(ts.year, 12, 31)


def _next_label(label: dt.date, freq: str) -> dt.date:
    if freq == "D":
        return label + dt.timedelta(days=1)
    if freq == "W":
        return label + dt.timedelta(days=7)
    if freq == "M":
        return (pd.Timestamp(label) + pd.offsets.MonthEnd(1)).date()
    return dt.date(label.year + 1, 12, 31)


def _brute_force(freq: str) -> set[tuple]:
    out = set()
    frame = pd.DataFrame(ROWS, columns=["k", "ts", "v"]).dropna(subset=["ts"])
    for k, g in frame.groupby("k"):
        labels = [_label(t, freq) for t in g["ts"]]
        cur, last = min(labels), max(labels)
        while cur <= last:
            vs = [v for lab, v in zip(labels, g["v"]) if lab == cur]
            present = [v for v in vs if not pd.isna(v)]
            total = float(sum(present)) if present else 0.0
            mean = round(sum(present) / len(present), 9) if present else None
            out.add((k, cur, len(vs), total, mean))
            cur = _next_label(cur, freq)
    return out


@pytest.mark.parametrize("freq", ["D", "W", "M", "Y"])
def test_resample_fills_every_gap(spark, freq):
    df = spark.createDataFrame(ROWS, "k string, ts timestamp, v double")
    got = resample(
        df,
        "ts",
        freq,
        {"n": F.count(F.lit(1)), "total": F.sum("v"), "mean": F.avg("v")},
        by=("k",),
        zero_fill=("n", "total"),
    )
    rows = {
        (r.k, r.period, r.n, float(r.total), None if r.mean is None else round(r.mean, 9))
        for r in got.collect()
    }
    assert got.count() == len(rows)
    assert rows == _brute_force(freq)


def test_resample_without_series_keys(spark):
    df = spark.createDataFrame(ROWS, "k string, ts timestamp, v double")
    got = resample(df, "ts", "M", {"n": F.count(F.lit(1))}, zero_fill=("n",))
    periods = [r.period for r in got.orderBy("period").collect()]
    assert periods[0] == dt.date(2019, 12, 31) and periods[-1] == dt.date(2021, 2, 28)
    assert len(periods) == 15
    assert sum(r.n for r in got.collect()) == len(ROWS) - 1
