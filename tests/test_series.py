"""Weather, temperature and power jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import power, temps, weather

ORACLES = [
    (weather.weather_monthly_extremes_job, weather.WEATHER_MONTHLY_EXTREMES_SQL),
    (weather.sunniest_year_job, weather.SUNNIEST_YEAR_SQL),
    (weather.rain_days_per_month_job, weather.RAIN_DAYS_PER_MONTH_SQL),
    (weather.rain_day_rate_job, weather.RAIN_DAY_RATE_BY_MONTH_SQL),
    (weather.seasonal_precip_job, weather.SEASONAL_PRECIP_PROFILE_SQL),
    (weather.weather_value_counts_job, weather.WEATHER_VALUE_COUNTS_SQL),
    (weather.weather_spells_job, weather.WEATHER_SPELLS_SQL),
    (temps.daily_temp_summary_job, temps.DAILY_TEMP_SUMMARY_SQL),
    (temps.monthly_temp_extremes_job, temps.MONTHLY_TEMP_EXTREMES_SQL),
    (temps.daily_range_by_month_job, temps.DAILY_RANGE_BY_MONTH_SQL),
    (temps.station_latest_readings_job, temps.STATION_LATEST_READINGS_SQL),
    (power.clean_power_job, power.CLEAN_POWER_SQL),
    (power.power_monthly_job, power.POWER_MONTHLY_SQL),
    (power.power_trend_job, power.POWER_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_spells_end_at_unknown_and_missing_days(spark):
    # Made-up reports; a list holds the reports of one day.
    rain = {"2019-12-30": [0.0], "2019-12-31": [0.0, None], "2020-01-01": [0.0, 2.0], "2020-01-02": [1.5, 2.5],
            "2020-01-03": [None], "2020-01-04": [3.0], "2020-01-06": [0.0], "2020-01-07": [0.0]}
    rows = [(1, day, amount) for day, amounts in rain.items() for amount in amounts]
    reports = spark.createDataFrame(rows, "station_id long, date string, precipitation double")
    found = weather.spells(reports.withColumn("date", F.to_timestamp("date"))).orderBy("first_day").collect()
    assert [(str(r.first_day), str(r.last_day), r.kind, r.days, r.precipitation, r.longest) for r in found] == [
        ("2019-12-30", "2019-12-31", "dry", 2, 0.0, True),
        ("2020-01-01", "2020-01-02", "wet", 2, 6.0, True),
        ("2020-01-04", "2020-01-04", "wet", 1, 3.0, False),
        ("2020-01-06", "2020-01-07", "dry", 2, 0.0, True),
    ]
    assert weather.spells(reports.limit(0)).count() == 0
