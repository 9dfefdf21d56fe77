"""Daily weather reports per station: wettest, windiest and sunniest periods,
rain counts and seasonal precipitation profiles.

Stations report once a day; some days are reported twice as exact copies, so
every summary first drops exact repeats (one hash aggregation). Labels vary in
case and spacing, so label comparisons use the trimmed lower-case text, while
the value counts report the text exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import month_end
from tidepool.operators.resample import resample
from tidepool.operators.topk import best_per_group
from tidepool.sources.tables import load


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """Weather reports with exact repeats counted once."""
    return load(spark, folder, "daily_weather").dropDuplicates()


def label_is(label: str):
    return F.lower(F.trim(F.col("weather"))) == label


def monthly_extremes(weather: DataFrame) -> DataFrame:
    """Per station: wettest month by total precipitation and windiest month by
    mean wind (ties to the earliest month); null when a station has no value."""
    monthly = weather.groupBy("station_id", month_end(F.col("date")).alias("period")).agg(
        F.sum("precipitation").alias("precipitation_sum"),
        F.avg("wind").alias("wind_mean"),
    )
    wet = best_per_group(monthly, ["station_id"], "precipitation_sum", "period")
    windy = best_per_group(monthly, ["station_id"], "wind_mean", "period")
    stations = weather.select("station_id").distinct()
    return (
        stations.join(wet.withColumnRenamed("period", "wettest_month"), "station_id", "left")
        .join(windy.withColumnRenamed("period", "windiest_month"), "station_id", "left")
        .select("station_id", "wettest_month", "precipitation_sum", "windiest_month", "wind_mean")
    )


def sunniest_year(weather: DataFrame) -> DataFrame:
    """Per station with any sun day: the year with the most, ties to the earliest."""
    yearly = (
        weather.where(label_is("sun"))
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("sun_days"))
    )
    return best_per_group(yearly, ["station_id"], "sun_days", "year")


def rain_days_per_month(weather: DataFrame) -> DataFrame:
    """Rainy days and reports per station and month, for stations with rain,
    every month of the station's reporting span included."""
    rainy = weather.where(label_is("rain")).select("station_id").distinct()
    rows = weather.join(rainy, "station_id", "left_semi")
    return resample(
        rows,
        "date",
        "M",
        {
            "rain_days": F.count_if(label_is("rain")),
            "reports": F.count(F.lit(1)),
        },
        by=("station_id",),
        zero_fill=("rain_days", "reports"),
    )


def rain_day_rate(weather: DataFrame) -> DataFrame:
    """Days with precipitation and the wet share per month of year, pooled."""
    return (
        weather.where(F.col("precipitation").isNotNull())
        .groupBy(F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("precipitation") > 0).alias("wet_days"),
        )
        .withColumn("share", F.col("wet_days") / F.col("days"))
    )


def seasonal_precip(weather: DataFrame) -> DataFrame:
    """Total and mean daily precipitation per month of year, pooled."""
    return (
        weather.where(F.col("precipitation").isNotNull())
        .groupBy(F.month("date").alias("month"))
        .agg(
            F.sum("precipitation").alias("precipitation_sum"),
            F.avg("precipitation").alias("precipitation_mean"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def spells(weather: DataFrame) -> DataFrame:
    """Dry and wet spells per station: runs of consecutive days of one kind.

    A day is wet if any of its reports has precipitation, and dry if none has but
    one measured it. Other days, and days without a report, end a spell. ``longest``
    marks the station's longest spells of each kind, all of them if several tie."""
    measured = weather.where(F.col("precipitation").isNotNull())
    days = measured.groupBy("station_id", F.to_date("date").alias("day")).agg(
        F.when(F.max("precipitation") > 0, "wet").otherwise("dry").alias("kind"),
        F.sum("precipitation").alias("precipitation"),
    )
    kind = Window.partitionBy("station_id", "kind")
    # Consecutive days of a kind are as many days past their position among its days.
    run = F.date_sub("day", F.row_number().over(kind.orderBy("day")))
    runs = days.withColumn("run", run).groupBy("station_id", "kind", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("precipitation").alias("precipitation"),
    )
    longest = F.col("days") == F.max("days").over(kind)
    return runs.select("station_id", "first_day", "last_day", "kind", "days", "precipitation", longest.alias("longest"))


def value_counts(weather: DataFrame) -> DataFrame:
    """Reports per stored label text, most frequent first (ties by text)."""
    return (
        weather.where(F.col("weather").isNotNull())
        .groupBy("weather")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("weather"))
    )


def weather_monthly_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_extremes(reports(spark, folder))


def sunniest_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return sunniest_year(reports(spark, folder))


def rain_days_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return rain_days_per_month(reports(spark, folder))


def rain_day_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return rain_day_rate(reports(spark, folder))


def seasonal_precip_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_precip(reports(spark, folder))


def weather_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    return spells(reports(spark, folder))


def weather_value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(load(spark, folder, "daily_weather"))


# --- reference SQL (DuckDB) --------------------------------------------------

_REPORTS = "reports AS (SELECT DISTINCT * FROM daily_weather)"

WEATHER_MONTHLY_EXTREMES_SQL = f"""
WITH {_REPORTS},
monthly AS (
  SELECT station_id, last_day(date::DATE) AS period, sum(precipitation) AS precipitation_sum,
         avg(wind) AS wind_mean
  FROM reports GROUP BY 1, 2
),
wet AS (
  SELECT station_id, period AS wettest_month, precipitation_sum FROM monthly
  WHERE precipitation_sum IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY precipitation_sum DESC, period) = 1
),
windy AS (
  SELECT station_id, period AS windiest_month, wind_mean FROM monthly WHERE wind_mean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY wind_mean DESC, period) = 1
)
SELECT s.station_id, wettest_month, precipitation_sum, windiest_month, wind_mean
FROM (SELECT DISTINCT station_id FROM reports) s
LEFT JOIN wet USING (station_id) LEFT JOIN windy USING (station_id)
"""

SUNNIEST_YEAR_SQL = f"""
WITH {_REPORTS}
SELECT station_id, year, sun_days FROM (
  SELECT station_id, year(date)::INT AS year, count(*) AS sun_days FROM reports
  WHERE lower(trim(weather)) = 'sun' GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY sun_days DESC, year) = 1
"""

RAIN_DAYS_PER_MONTH_SQL = f"""
WITH {_REPORTS},
rainy AS (SELECT DISTINCT station_id FROM reports WHERE lower(trim(weather)) = 'rain'),
monthly AS (
  SELECT station_id, last_day(date::DATE) AS period,
         count(*) FILTER (WHERE lower(trim(weather)) = 'rain') AS rain_days, count(*) AS reports
  FROM reports WHERE station_id IN (SELECT station_id FROM rainy) GROUP BY 1, 2
),
spine AS (
  SELECT station_id, last_day(g.m::DATE) AS period
  FROM (SELECT station_id, min(period) AS lo, max(period) AS hi FROM monthly GROUP BY 1),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
)
SELECT station_id, period, coalesce(rain_days, 0) AS rain_days, coalesce(reports, 0) AS reports
FROM spine LEFT JOIN monthly USING (station_id, period)
"""

RAIN_DAY_RATE_BY_MONTH_SQL = f"""
WITH {_REPORTS}
SELECT month(date)::INT AS month, count(*) AS days,
       count(*) FILTER (WHERE precipitation > 0) AS wet_days,
       count(*) FILTER (WHERE precipitation > 0) / count(*) AS share
FROM reports WHERE precipitation IS NOT NULL GROUP BY 1
"""

SEASONAL_PRECIP_PROFILE_SQL = f"""
WITH {_REPORTS}
SELECT month(date)::INT AS month, sum(precipitation) AS precipitation_sum,
       avg(precipitation) AS precipitation_mean, count(*) AS days
FROM reports WHERE precipitation IS NOT NULL GROUP BY 1
"""

WEATHER_VALUE_COUNTS_SQL = """
SELECT weather, count(*) AS count FROM daily_weather WHERE weather IS NOT NULL GROUP BY 1
"""

# A spell starts on a day whose day before is absent or of the other kind.
WEATHER_SPELLS_SQL = """
WITH reports AS (
  SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(precipitation) THEN precipitation END AS precipitation)
  FROM daily_weather
),
days AS (
  SELECT station_id, date::DATE AS day, CASE WHEN max(precipitation) > 0 THEN 'wet' ELSE 'dry' END AS kind,
         sum(precipitation) AS rain
  FROM reports WHERE precipitation IS NOT NULL GROUP BY 1, 2
),
starts AS (
  SELECT d.*, (b.day IS NULL)::INT AS is_start
  FROM days d LEFT JOIN days b ON b.station_id = d.station_id AND b.kind = d.kind AND b.day = d.day - 1
),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY station_id ORDER BY day) AS spell FROM starts)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, kind, count(*) AS days, sum(rain) AS precipitation,
       count(*) = max(count(*)) OVER (PARTITION BY station_id, kind) AS longest
FROM numbered GROUP BY station_id, kind, spell
"""
