"""How a daily series correlates with itself some days later."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Correlations smaller than this are rounding errors and given as 0.
SMALLEST = 1e-9


def correlation(earlier: np.ndarray, later: np.ndarray) -> float | None:
    """Pearson correlation; None without two pairs or if one side never varies."""
    if len(earlier) < 2 or np.ptp(earlier) == 0 or np.ptp(later) == 0:
        return None
    a, b = earlier - earlier.mean(), later - later.mean()
    r = min(1.0, max(-1.0, float((a / np.linalg.norm(a)) @ (b / np.linalg.norm(b)))))
    return r if abs(r) >= SMALLEST else 0.0


def autocorrelation(daily: DataFrame, key: str, day: str, value: str, max_lag: int = 365) -> DataFrame:
    """Correlation of every series with its own values 1 to ``max_lag`` days later.

    ``daily`` has one row per series and day, without gaps or null values. One row
    per series and lag that has a pair: ``key``, ``lag``, ``pairs`` and
    ``autocorrelation``. A series is gathered into one array, which grows with its
    days and not with the rows behind them, so its pairs are never shuffled."""
    points = F.array_sort(F.collect_list(F.struct(F.col(day).alias("day"), F.col(value).cast("double").alias("value"))))
    # Series are small but take time, so they are dealt to tasks by number, not by size.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = daily.repartition(tasks, key).groupBy(key).agg(points.getField("value").alias("values"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, values in batch.itertuples(index=False):
                y = np.asarray(values, dtype=float)
                lags = range(1, min(max_lag, len(y) - 1) + 1)
                yield pd.DataFrame({
                    key: pd.Series([name] * len(lags), dtype=batch[key].dtype),
                    "lag": lags,
                    "pairs": [len(y) - lag for lag in lags],
                    "autocorrelation": pd.Series([correlation(y[:-lag], y[lag:]) for lag in lags], dtype="Float64"),
                })

    key_type = daily.schema[key].dataType.simpleString()
    return series.mapInPandas(run, f"`{key}` {key_type}, lag int, pairs long, autocorrelation double")
