"""Small hand-built inputs in the layout of the raw incident and weather tables.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

INCIDENT_SCHEMA = (
    "event_id string, location_type string, occurrence_year int, occurrence_month string, "
    "occurrence_day int, day_of_year int, day_of_week string, crime_type string, hood_id string, "
    "neighbourhood_name string, offence string, ucr_code int, premises_type string, occurrence_hour int, "
    "reported_at timestamp_ntz, division string, longitude double, latitude double, source_file string, "
    "line_number bigint"
)

WEATHER_SCHEMA = (
    "longitude_x double, latitude_y double, station_name string, climate_id string, date_time string, "
    "year int, month int, day int, time string, temp_c double, temp_flag string, dew_point_temp_c double, "
    "dew_point_temp_flag string, rel_hum_pct int, rel_hum_flag string, wind_dir_10s_deg int, "
    "wind_dir_flag string, wind_spd_kmh int, wind_spd_flag string, visibility_km double, "
    "visibility_flag string, stn_press_kpa double, stn_press_flag string, hmdx int, hmdx_flag string, "
    "wind_chill int, wind_chill_flag string, weather string, source_file string, line_number bigint"
)

# (event_id, location_type, year, month, day, day_of_year, day_of_week, crime_type, hood_id, name)
HAND_INCIDENTS = [
    ("GO-1", "Apartment", 2017, "January", 1, 1, "Sunday", "Assault", "2", "Beta"),
    ("GO-1", "Outside", 2017, "January", 1, 1, "Sunday", "Robbery", "2", "Beta"),
    ("GO-2", "House", 2016, "December", 31, 366, "Saturday", "Theft", "1", "Alpha"),
    ("GO-2", "House", 2017, "January", 2, 2, "Monday", "Theft", "1", "Alpha"),
    ("GO-3", "Outside", 2017, "January", 1, 1, "Sunday", "Robbery", "NSA", "NSA"),
    ("GO-4", "Shop", 2017, "January", 2, 2, "Monday", "Theft", "1", "Alpha"),
    ("GO-5", "House", 2017, "January", 3, 3, "Tuesday", "Assault", "2", "Beta"),
]

# (source_file, year, month, day, time, temp_c, weather), one station, in file order.
HAND_WEATHER = [
    ("a.csv", 2017, 1, 1, "00:00", -3.5, "Fog"),
    ("a.csv", 2017, 1, 1, "01:00", -1.5, None),
    ("b.csv", 2017, 1, 1, "01:00", 40.0, "Snow"),
    ("b.csv", 2017, 1, 2, "00:00", 1.5, "Rain"),
    ("b.csv", 2017, 1, 2, "01:00", 1.75, "Snow"),
    ("b.csv", 2017, 1, 2, "02:00", None, None),
    ("b.csv", 2017, 1, 4, "00:00", 0.0, None),
]


def incidents_df(spark: SparkSession, rows=HAND_INCIDENTS, source_file: str = "mci.csv") -> DataFrame:
    """Incident lines from 10-field tuples; the line number follows the list order."""
    full = []
    for i, r in enumerate(rows):
        full.append((*r, "offence", 1430, "Outside", 12, dt.datetime(2017, 1, 5, 10, 0), "D11",
                     -79.4, 43.7, source_file, i + 2))
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def weather_df(spark: SparkSession, rows=HAND_WEATHER, climate_id: str = "6000001") -> DataFrame:
    """Hourly lines from (file, y, m, d, time, temp, label) tuples; line numbers count per file."""
    full = []
    per_file: dict[str, int] = {}
    for f, y, m, d, t, temp, label in rows:
        per_file[f] = per_file.get(f, 1) + 1
        full.append((-79.4, 43.8, "STATION", climate_id, f"{y:04d}-{m:02d}-{d:02d} {t}", y, m, d, t, temp,
                     None, None, None, None, None, None, None, None, None, None, None, None, None, None,
                     None, None, None, label, f, per_file[f]))
    return spark.createDataFrame(full, WEATHER_SCHEMA)
