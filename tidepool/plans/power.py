"""Daily electricity per grid area: cleaning and monthly totals.

Dates arrive as ISO text, occasionally as 'Jan 5 2006' or with a trailing
space. Rows whose date cannot be read are kept aside in a quarantine table
with their raw text rather than dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.dates import parse_day
from tidepool.operators.resample import resample
from tidepool.session import job_dir
from tidepool.sources import store
from tidepool.sources.csv import land_urls, read_csv_by_header
from tidepool.sources.tables import load

MEASURES = ["consumption", "wind", "solar", "wind_solar"]


def with_day(power: DataFrame) -> DataFrame:
    return power.withColumn("_day", parse_day(F.col("date")))


def clean(power: DataFrame) -> DataFrame:
    """Parsed date, month and year, missing measures as 0; unreadable dates
    left out (see :func:`quarantine`)."""
    p = with_day(power).where(F.col("_day").isNotNull())
    return p.select(
        "area",
        F.col("_day").alias("date"),
        F.month("_day").alias("month"),
        F.year("_day").alias("year"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES],
    )


def quarantine(power: DataFrame) -> DataFrame:
    return with_day(power).where(F.col("_day").isNull()).drop("_day")


def monthly(cleaned: DataFrame) -> DataFrame:
    """Monthly sums and the daily mean of consumption per area, with empty
    months; exact repeated rows count once."""
    return resample(
        cleaned.dropDuplicates(),
        "date",
        "M",
        {
            "days": F.count(F.lit(1)),
            "consumption_sum": F.sum("consumption"),
            "wind_sum": F.sum("wind"),
            "solar_sum": F.sum("solar"),
            "consumption_mean": F.avg("consumption"),
        },
        by=("area",),
        zero_fill=("days", "consumption_sum", "wind_sum", "solar_sum"),
    )


def trend_and_seasonality(months: DataFrame, value: str = "consumption_mean") -> DataFrame:
    """Split each area's monthly values into trend, yearly seasonality and remainder.

    The trend is the mean of the twelve months around a month, half of each
    outer one of thirteen; it is null if one of them is absent or null. The
    seasonal part of a calendar month is its mean distance from the trend over
    all years, less the mean of these over the calendar months."""
    number = F.year("period") * 12 + F.month("period")
    area = Window.partitionBy("area").orderBy("_number")
    year, inner = area.rangeBetween(-6, 6), area.rangeBetween(-5, 5)
    trend = (F.sum(value).over(year) + F.sum(value).over(inner)) / 24
    rows = months.select("area", "period", value, number.alias("_number"), F.month("period").alias("_month"))
    rows = rows.withColumn("trend", F.when(F.count(value).over(year) == 13, trend))
    by_month = rows.groupBy("area", "_month").agg(F.avg(F.col(value) - F.col("trend")).alias("_off"))
    seasonal = F.col("_off") - F.avg("_off").over(Window.partitionBy("area"))
    return rows.join(by_month.select("area", "_month", seasonal.alias("seasonal")), ["area", "_month"]).select(
        "area", "period", value, "trend", "seasonal", (F.col(value) - F.col("trend") - F.col("seasonal")).alias("remainder")
    )


def clean_power_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the power series, quarantine unreadable dates, order by area, date."""
    raw = load(spark, folder, "power_daily")
    store.write_version(quarantine(raw), job_dir(spark, "clean_power") + "/quarantine")
    return clean(raw).orderBy("area", "date")


def power_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly(clean(load(spark, folder, "power_daily")))


def power_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return trend_and_seasonality(monthly(clean(load(spark, folder, "power_daily"))))


POWER_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)


def power_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of daily power CSV exports with the declared schema;
    files may differ in column order and may carry a saved index column."""
    return read_csv_by_header(spark, folder, POWER_SCHEMA)


def power_url_load(spark: SparkSession, urls: Sequence[str], table: str) -> DataFrame:
    """Save a copy of the power CSV files at ``urls`` under ``table`` and load them."""
    return power_csv_load(spark, land_urls(spark, urls, table))


# --- reference SQL (DuckDB) --------------------------------------------------

_PARSED_POWER = """parsed AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_strptime(trim(date), '%Y-%m-%d') END,
      CASE WHEN regexp_matches(trim(date), '^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$')
           THEN try_strptime(trim(date), '%b %d %Y') END)::DATE AS day
  FROM power_daily
)"""

CLEAN_POWER_SQL = f"""
WITH {_PARSED_POWER}
SELECT area, day AS date, month(day)::INT AS month, year(day)::INT AS year,
       coalesce(consumption, 0) AS consumption, coalesce(wind, 0) AS wind,
       coalesce(solar, 0) AS solar, coalesce(wind_solar, 0) AS wind_solar
FROM parsed WHERE day IS NOT NULL
"""

POWER_MONTHLY_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM ({CLEAN_POWER_SQL})),
monthly AS (
  SELECT area, last_day(date) AS period, count(*) AS days, sum(consumption) AS consumption_sum,
         sum(wind) AS wind_sum, sum(solar) AS solar_sum, avg(consumption) AS consumption_mean
  FROM clean GROUP BY 1, 2
),
spine AS (
  SELECT area, last_day(g.m::DATE) AS period
  FROM (SELECT area, min(period) AS lo, max(period) AS hi FROM monthly GROUP BY 1),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
)
SELECT area, period, coalesce(days, 0) AS days, coalesce(consumption_sum, 0) AS consumption_sum,
       coalesce(wind_sum, 0) AS wind_sum, coalesce(solar_sum, 0) AS solar_sum, consumption_mean
FROM spine LEFT JOIN monthly USING (area, period)
"""

POWER_TREND_SQL = f"""
WITH months AS ({POWER_MONTHLY_SQL}),
trends AS (
  SELECT m.area, m.period, m.consumption_mean,
         CASE WHEN count(o.consumption_mean) = 13 THEN
           sum(o.consumption_mean * CASE WHEN abs(datediff('month', m.period, o.period)) = 6 THEN 0.5 ELSE 1 END) / 12
         END AS trend
  FROM months m JOIN months o ON m.area = o.area AND abs(datediff('month', m.period, o.period)) <= 6
  GROUP BY ALL
),
off AS (SELECT area, month(period) AS month, avg(consumption_mean - trend) AS off FROM trends GROUP BY ALL),
seasons AS (SELECT area, month, off - avg(off) OVER (PARTITION BY area) AS seasonal FROM off)
SELECT t.area, period, consumption_mean, trend, seasonal, consumption_mean - trend - seasonal AS remainder
FROM trends t JOIN seasons s ON t.area = s.area AND month(period) = s.month
"""
