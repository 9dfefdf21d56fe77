"""tidepool: time-series and tabular data preparation on Spark DataFrames.

The library loads retail sales feeds, property tax rolls and weather and power
series; cleans, joins and resamples them by calendar period; profiles their
distributions and missing values; runs correlation, chi-square and rank tests;
and prepares, scores and selects features for regression. Every operator is a
function over Spark DataFrames built from Spark SQL expressions, so Catalyst
plans it and the work runs on the executors.
"""

__all__ = ["session"]
