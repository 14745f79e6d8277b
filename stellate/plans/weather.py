"""Hourly weather station readings: deduplication, daily rollups, coverage and gaps.

Station files overlap (each yearly file repeats the last hours of the year before) and
revised readings are appended at the end of a file, so one station hour can appear more
than once; the first line in file order is the original.  A station hour is a bounded
group (a few copies at most), and one station's series is bounded by the calendar, so
windows over either stay small per task whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.functions import exact_decimal, fill_null, mean_of_sum, require_columns
from stellate.operators import fill_gaps_nearest, flag_first, keep_first

FILE_ORDER = ("source_file", "line_number")
HOUR_KEY = ("climate_id", "year", "month", "day", "time")
DAY_KEY = ("year", "month", "day")

# The columns of an hourly station file, with their types.
EXPORT_SCHEMA = (
    "longitude_x double, latitude_y double, station_name string, climate_id string, date_time string, "
    "year int, month int, day int, time string, temp_c double, temp_flag string, "
    "dew_point_temp_c double, dew_point_temp_flag string, rel_hum_pct int, rel_hum_flag string, "
    "wind_dir_10s_deg int, wind_dir_flag string, wind_spd_kmh int, wind_spd_flag string, "
    "visibility_km double, visibility_flag string, stn_press_kpa double, stn_press_flag string, "
    "hmdx int, hmdx_flag string, wind_chill int, wind_chill_flag string, weather string"
)

# The columns that the daily rollup uses, in order.
READING_COLUMNS = ("year", "month", "day", "time", "temp_c", "weather", "source_file", "line_number")
# All others describe the station or measure something else (climate_id counts only as part of the hour key).
DESCRIPTIVE_COLUMNS = tuple(
    name for name, _ in (column.split() for column in EXPORT_SCHEMA.split(", ")) if name not in READING_COLUMNS)

# Label of an hour without observed conditions in the daily rollup.
NORMAL_LABEL = "normal"
# Label of an hour without observed conditions before gap filling.
UNKNOWN_LABEL = "UNKNOWN"
# Reach of gap filling, in rows.
FILL_DISTANCE = 8

DAILY_COLUMNS = ("year", "month", "day", "temperature_mean", "temperature_min", "temperature_max", "weather")


def dedup_hourly_readings(raw: DataFrame) -> DataFrame:
    """The first line in file order for every station hour, with all columns."""
    return keep_first(raw, list(HOUR_KEY), FILE_ORDER)


def first_readings(raw: DataFrame, layout_checked: bool = False) -> DataFrame:
    """Temperature and label of every station hour, from its first line in file order.

    Rejects input that lacks any of the descriptive columns: a station file without its
    full layout is not a station file that the daily rollup understands.  Where the layout was checked
    when the files were read, the needed columns are enough.
    """
    require_columns(raw, [*HOUR_KEY, *READING_COLUMNS] if layout_checked else [*DESCRIPTIVE_COLUMNS, *READING_COLUMNS])
    return dedup_hourly_readings(raw).select(*HOUR_KEY, "temp_c", "weather")


def daily_rollup(
    readings: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    null_label: str = NORMAL_LABEL,
    with_count: bool = False,
) -> DataFrame:
    """Mean, min and max of the non-null ``temp_c`` and the greatest label per group.

    The label is lower-cased, a missing one counts as ``null_label``, and "greatest" is
    binary string order, not the commonest label.  The mean is the exact average of the
    readings (summed as exact decimals), so rounding it later decides ties correctly.
    """
    label = fill_null(F.lower("weather"), null_label)
    aggs = [
        F.sum(exact_decimal("temp_c")).alias("_units"),
        F.count("temp_c").alias("_n"),
        F.min("temp_c").alias("temperature_min"),
        F.max("temp_c").alias("temperature_max"),
        F.max(label).alias("weather"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    daily = readings.groupBy(*keys).agg(*aggs)
    return daily.select(
        *[F.col(k).cast("int").alias(k) if k in DAY_KEY else F.col(k) for k in keys],
        *(["readings"] if with_count else []),
        mean_of_sum("_units", "_n").alias("temperature_mean"),
        "temperature_min",
        "temperature_max",
        "weather",
    )


def daily_weather(raw: DataFrame, null_label: str = NORMAL_LABEL) -> DataFrame:
    """One city-wide row per day over all stations (``DAILY_COLUMNS``), from the ``first_readings``."""
    return daily_rollup(first_readings(raw), DAY_KEY, null_label).select(*DAILY_COLUMNS)


def daily_weather_smoothed(raw: DataFrame, max_distance: int = FILL_DISTANCE) -> DataFrame:
    """Daily weather where a day without any label takes the nearest labelled day's.

    Missing hourly labels count as ``UNKNOWN``, which loses to every lower-case label, so
    it survives only on days without one; those days are then filled from the nearest day
    (in rows of the daily series) at most ``max_distance`` rows away, the earlier on a
    tie.  The daily series has one row per calendar day, so its single window is small.
    """
    daily = daily_weather(raw, null_label=UNKNOWN_LABEL)
    filled = fill_gaps_nearest(daily, "weather", list(DAY_KEY), max_distance=max_distance, missing=UNKNOWN_LABEL)
    return filled.select(*DAILY_COLUMNS)


def station_daily_rollup(raw: DataFrame) -> DataFrame:
    """Per station and day: reading count, mean/min/max temperature and greatest label."""
    return daily_rollup(dedup_hourly_readings(raw), ("climate_id", *DAY_KEY), NORMAL_LABEL, with_count=True)


def station_daily_weather_smoothed(raw: DataFrame, max_distance: int = FILL_DISTANCE) -> DataFrame:
    """Per station and day, with a day without any label filled from the same station's days.

    As ``station_daily_rollup`` but a missing hourly label counts as ``UNKNOWN``; a station
    day left ``UNKNOWN`` takes the label of the nearest labelled day of that station at
    most ``max_distance`` rows away (the earlier on a tie).  One station's days are bounded
    by the calendar, so each station's window is small.
    """
    daily = daily_rollup(dedup_hourly_readings(raw), ("climate_id", *DAY_KEY), UNKNOWN_LABEL, with_count=True)
    return fill_gaps_nearest(daily, "weather", list(DAY_KEY), partition_by=["climate_id"],
                             max_distance=max_distance, missing=UNKNOWN_LABEL)


def fill_missing_temperatures(raw: DataFrame, max_distance: int = FILL_DISTANCE) -> DataFrame:
    """Each station hour with ``temp_filled``: its reading or the nearest known one within reach."""
    hours = dedup_hourly_readings(raw).select(*HOUR_KEY, "temp_c")
    return fill_gaps_nearest(
        hours, "temp_c", ["year", "month", "day", "time"], partition_by=["climate_id"],
        max_distance=max_distance, output="temp_filled",
    )


def weather_quarantine(raw: DataFrame) -> DataFrame:
    """Readings the daily rollup ignores: ``repeated_hour`` lines, and first lines without a temperature.

    The first line per station hour is found without gathering any hour's lines into one
    task (``flag_first``), so a heavily repeated hour cannot stall the job.
    """
    marked = flag_first(raw, list(HOUR_KEY), list(FILE_ORDER), carry=["temp_c"], name="_first")
    reason = (
        F.when(~F.col("_first"), F.lit("repeated_hour"))
        .when(F.col("temp_c").isNull(), F.lit("missing_temperature"))
    )
    return (
        marked.select(*FILE_ORDER, *HOUR_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def weather_coverage(raw: DataFrame, years: Sequence[int] = (2017, 2018, 2019, 2020)) -> DataFrame:
    """Per station and year: hours and days with readings and how many are missing.

    Two grouped aggregates (station day, then station year) instead of distinct counts.
    """
    hours = dedup_hourly_readings(raw).where(F.col("year").isin(list(years)))
    days = hours.groupBy("climate_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.count(F.when(F.col("temp_c").isNull(), F.lit(1))).alias("_no_temp"),
    )
    per_year = days.groupBy("climate_id", "year").agg(
        F.sum("_hours").alias("hours_present"),
        F.sum("_no_temp").alias("hours_without_temperature"),
        F.count(F.lit(1)).alias("_days_present"),
    )
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))).cast("long")
    return per_year.select(
        "climate_id",
        F.col("year").cast("int").alias("year"),
        F.col("hours_present").cast("long").alias("hours_present"),
        (days_in_year * 24 - F.col("hours_present")).cast("long").alias("hours_missing"),
        F.col("hours_without_temperature").cast("long").alias("hours_without_temperature"),
        (days_in_year - F.col("_days_present")).cast("long").alias("days_missing"),
    )


def temperature_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly temperature per station and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the rank error is at
    most ``1 / accuracy`` of the group size.
    """
    hours = dedup_hourly_readings(raw).where(F.col("temp_c").isNotNull())
    q = F.percentile_approx("temp_c", [0.5, 0.9], accuracy)
    out = hours.groupBy("climate_id", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return out.select(
        "climate_id", "year", "month", F.col("readings").cast("long"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
    )
