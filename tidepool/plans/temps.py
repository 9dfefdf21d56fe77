"""Temperature readings per station: daily and monthly summaries, extremes,
approximate medians and the latest readings.

Readings arrive with re-deliveries (same ``reading_id``, later ``received_at``);
every summary works on the first delivery of each reading, found with one
grouped ``min_by`` that is reduced map-side. NaN temperatures count as missing.
Days and months are those of ``observed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import month_end
from tidepool.operators.resample import resample
from tidepool.operators.topk import best_per_group, top_k_per_group
from tidepool.sources.tables import load

READING_COLUMNS = ["reading_id", "station_id", "observed_at", "temp", "received_at"]


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per reading_id: the delivery with the earliest received_at."""
    fields = [c for c in READING_COLUMNS if c != "reading_id"]
    return (
        raw.groupBy("reading_id")
        .agg(F.min_by(F.struct(*fields), F.struct("received_at", "station_id", "observed_at")).alias("r"))
        .select("reading_id", *[F.col(f"r.{c}").alias(c) for c in fields])
    )


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return first_deliveries(load(spark, folder, "sensor_temps"))


def daily_summary(rd: DataFrame) -> DataFrame:
    """Daily count, min, max and mean temperature per station, empty days kept."""
    return resample(
        rd,
        "observed_at",
        "D",
        {
            "n": F.count("temp"),
            "temp_min": F.min("temp"),
            "temp_max": F.max("temp"),
            "temp_mean": F.avg("temp"),
        },
        by=("station_id",),
        zero_fill=("n",),
        period="day",
    )


def monthly_means(rd: DataFrame) -> DataFrame:
    return (
        rd.where(F.col("temp").isNotNull())
        .groupBy("station_id", month_end(F.col("observed_at")).alias("period"))
        .agg(F.avg("temp").alias("mean"))
    )


def monthly_extremes(rd: DataFrame) -> DataFrame:
    """Coldest and warmest calendar month of each station by mean temperature."""
    monthly = monthly_means(rd)
    cold = best_per_group(monthly, ["station_id"], "mean", "period", largest=False)
    warm = best_per_group(monthly, ["station_id"], "mean", "period", largest=True)
    return cold.select(
        "station_id",
        F.col("period").alias("coldest_month"),
        F.col("mean").alias("coldest_mean"),
    ).join(
        warm.select(
            "station_id",
            F.col("period").alias("warmest_month"),
            F.col("mean").alias("warmest_mean"),
        ),
        "station_id",
    )


def daily_range_by_month(rd: DataFrame) -> DataFrame:
    """Mean daily temperature range per station and month; ``widest`` marks
    each station's month with the largest mean range (ties: earliest)."""
    daily = rd.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        (F.max("temp") - F.min("temp")).alias("range")
    )
    monthly = resample(
        daily,
        "day",
        "M",
        {"days": F.count("range"), "mean_range": F.avg("range")},
        by=("station_id",),
        zero_fill=("days",),
    )
    best = best_per_group(monthly, ["station_id"], "mean_range", "period").select(
        "station_id", F.col("period").alias("_best")
    )
    return monthly.join(best, "station_id", "left").select(
        "station_id",
        "period",
        "days",
        "mean_range",
        F.coalesce(F.col("period") == F.col("_best"), F.lit(False)).alias("widest"),
    )


def approx_monthly_median(rd: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median temperature per station and month.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most n / accuracy, so a hot station-month is combined map-side.
    """
    return (
        rd.where(F.col("temp").isNotNull())
        .groupBy("station_id", month_end(F.col("observed_at")).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("temp", 0.5, accuracy).alias("median"),
        )
    )


def latest_readings(rd: DataFrame, k: int = 5) -> DataFrame:
    """The k most recent readings per station (ties by reading_id), pos 1 first."""
    top = top_k_per_group(
        rd,
        ["station_id"],
        [F.desc("observed_at"), F.desc("reading_id")],
        k,
        salt_col="reading_id",
    )
    return top.select(
        "station_id",
        F.col("pos").cast("int").alias("pos"),
        "reading_id",
        "observed_at",
        "temp",
    )


def daily_temp_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_summary(readings(spark, folder))


def monthly_temp_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_extremes(readings(spark, folder))


def daily_range_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_range_by_month(readings(spark, folder))


def approx_monthly_temp_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_median(readings(spark, folder))


def station_latest_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_readings(readings(spark, folder))


# --- reference SQL (DuckDB) --------------------------------------------------

_READINGS = """readings AS (
  SELECT reading_id, station_id, observed_at,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp, received_at
  FROM sensor_temps
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
)"""

DAILY_TEMP_SUMMARY_SQL = f"""
WITH {_READINGS},
daily AS (
  SELECT station_id, observed_at::DATE AS day, count(temp) AS n, min(temp) AS temp_min,
         max(temp) AS temp_max, avg(temp) AS temp_mean
  FROM readings GROUP BY 1, 2
),
spine AS (
  SELECT station_id, g.d::DATE AS day
  FROM (SELECT station_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT station_id, day, coalesce(n, 0) AS n, temp_min, temp_max, temp_mean
FROM spine LEFT JOIN daily USING (station_id, day)
"""

MONTHLY_TEMP_EXTREMES_SQL = f"""
WITH {_READINGS},
monthly AS (
  SELECT station_id, last_day(observed_at::DATE) AS period, avg(temp) AS mean
  FROM readings WHERE temp IS NOT NULL GROUP BY 1, 2
),
cold AS (
  SELECT station_id, period AS coldest_month, mean AS coldest_mean FROM monthly
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY mean, period) = 1
),
warm AS (
  SELECT station_id, period AS warmest_month, mean AS warmest_mean FROM monthly
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY mean DESC, period) = 1
)
SELECT * FROM cold JOIN warm USING (station_id)
"""

DAILY_RANGE_BY_MONTH_SQL = f"""
WITH {_READINGS},
daily AS (
  SELECT station_id, observed_at::DATE AS day, max(temp) - min(temp) AS range
  FROM readings GROUP BY 1, 2
),
monthly AS (
  SELECT station_id, last_day(day) AS period, count(range) AS days, avg(range) AS mean_range
  FROM daily GROUP BY 1, 2
),
spine AS (
  SELECT station_id, last_day(g.m::DATE) AS period
  FROM (SELECT station_id, min(period) AS lo, max(period) AS hi FROM monthly GROUP BY 1),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
),
filled AS (
  SELECT station_id, period, coalesce(days, 0) AS days, mean_range
  FROM spine LEFT JOIN monthly USING (station_id, period)
),
best AS (
  SELECT station_id, period AS best FROM filled WHERE mean_range IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY mean_range DESC, period) = 1
)
SELECT f.station_id, f.period, f.days, f.mean_range, coalesce(f.period = b.best, false) AS widest
FROM filled f LEFT JOIN best b USING (station_id)
"""

STATION_LATEST_READINGS_SQL = f"""
WITH {_READINGS}
SELECT station_id, pos::INT AS pos, reading_id, observed_at, temp FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, reading_id DESC) AS pos
  FROM readings)
WHERE pos <= 5
"""
