"""Daily sales of stores over time: their weekly and yearly rhythm, and forecasts
with a test on the last weeks of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.autocorrelation import autocorrelation
from tidepool.operators.joins import attach_one_row
from tidepool.plans.retail import clean_from, store_daily
from tidepool.session import job_dir
from tidepool.sources import store

#: Days ahead that a forecast covers.
HORIZON = 28
#: Days that a store's level and the weekday pattern are learned from.
HISTORY = 56


def forecast_daily(daily: DataFrame, last_day: Column, horizon: int = HORIZON, history: int = HISTORY) -> DataFrame:
    """Units of every store on each of the ``horizon`` days after ``last_day``.

    A store's level is its mean units a day over the last ``history`` days, or
    since its first day if that is later. It is multiplied by how the weekday
    compares with all days, pooled over stores because one store's weekdays are
    noisy. Days after ``last_day`` are never read. ``last_day`` may refer to
    columns of ``daily``; stores without a day until then are left out."""
    known = daily.withColumn("_last", last_day).where(F.col("day") <= F.col("_last"))
    recent = F.col("day") > F.date_sub("_last", history)
    levels = known.groupBy("store_id", "_last").agg(
        F.sum(F.when(recent, F.col("units")).otherwise(0.0)).alias("_units"), F.min("day").alias("_first")
    )
    days = F.least(F.lit(history), F.datediff("_last", "_first") + 1)
    ahead = F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
    wanted = levels.select("store_id", (F.col("_units") / days).alias("_level"), ahead.alias("day"))

    weekdays = known.where(recent).groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("units").alias("_units"))
    total = weekdays.agg(F.sum("_units").alias("_total"))
    factor = F.coalesce(F.try_divide(F.col("_units") * 7, "_total"), F.lit(1.0))
    factors = attach_one_row(weekdays, total).select("_weekday", F.when(F.col("_total") > 0, factor).otherwise(1.0).alias("_factor"))
    out = wanted.withColumn("_weekday", F.weekday("day")).join(F.broadcast(factors), "_weekday", "left")  # seven rows
    return out.select("store_id", "day", (F.col("_level") * F.coalesce("_factor", F.lit(1.0))).alias("forecast"))


def backtest(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of the last ``horizon`` days from the days before them, beside
    the actual units (0 on days without a row)."""
    dated = attach_one_row(daily, daily.agg(F.max("day").alias("_end")))
    forecast = forecast_daily(dated, F.date_sub("_end", horizon), horizon)
    actual = daily.select("store_id", "day", F.col("units").alias("actual"))
    joined = forecast.join(actual, ["store_id", "day"], "left")
    return joined.select("store_id", "day", F.coalesce("actual", F.lit(0.0)).alias("actual"), "forecast")


def store_sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save a forecast of the four weeks after the data, and return the test on its last four weeks.

    The daily series is saved first, so the sales are merged and joined once."""
    out = job_dir(spark, "store_sales_forecast")
    daily = spark.read.parquet(store.write_version(store_daily(clean_from(spark, folder)), f"{out}/daily"))
    dated = attach_one_row(daily, daily.agg(F.max("day").alias("_end")))
    store.write_version(forecast_daily(dated, F.col("_end")), f"{out}/forecast")
    return backtest(daily)


def store_sales_autocorrelation_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each store's daily units correlate with its own units 1 to 365 days later."""
    return autocorrelation(store_daily(clean_from(spark, folder)), "store_id", "day", "units")
