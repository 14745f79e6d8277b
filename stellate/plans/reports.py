"""Questions answered from the cleaned data and the warehouse.

Each report aggregates before it joins: incident rows are first counted per small key
(day, key pair), and only those counts meet the calendar- or neighbourhood-sized lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators import bounded_broadcast, latest_known
from stellate.plans.weather import DAILY_COLUMNS, DAY_KEY, daily_rollup
from stellate.session import materialize


def daily_incidents_weather(clean: DataFrame, daily: DataFrame, daily_materialized: bool = False) -> DataFrame:
    """Per incident day: the number of incidents and that day's weather (null if none)."""
    counts = clean.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("incidents"))
    side = bounded_broadcast(daily.select(*DAILY_COLUMNS), materialize=not daily_materialized)
    return counts.join(side, list(DAY_KEY), "left").select(
        *DAY_KEY, "incidents", "temperature_mean", "temperature_min", "temperature_max", "weather"
    )


def incidents_by_weather_label(clean: DataFrame, daily: DataFrame, daily_materialized: bool = False) -> DataFrame:
    """Incidents and distinct days per daily weather label and crime type.

    Incidents are counted per day and crime type before they meet the daily weather, so
    the join and the final grouping see one row per (day, crime type).
    """
    per_day = clean.groupBy(*DAY_KEY, "crime_type").agg(F.count(F.lit(1)).alias("_n"))
    side = bounded_broadcast(daily.select(*DAY_KEY, "weather"), materialize=not daily_materialized)
    per_day = per_day.join(side, list(DAY_KEY), "left")
    return per_day.groupBy("weather", "crime_type").agg(
        F.sum("_n").cast("long").alias("incidents"), F.count(F.lit(1)).cast("long").alias("days")
    )


def approx_distinct_events_daily(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct incident numbers per day (HyperLogLog++, mergeable per task)."""
    return clean.groupBy(*DAY_KEY).agg(
        F.approx_count_distinct("event_id", rsd=relative_error).cast("long").alias("events")
    )


def neighbourhood_yearly_counts(fact: DataFrame, hood_map: DataFrame, date_map: DataFrame) -> DataFrame:
    """Fact rows per neighbourhood id and year, reached through the surrogate maps.

    The maps are joined as given; pass them marked for broadcast when they are small.
    """
    pairs = fact.groupBy("date_surrogate_key", "neighbourhood_surrogate_key").agg(F.count(F.lit(1)).alias("_n"))
    joined = pairs.join(hood_map.select("neighbourhood_surrogate_key", "hood_id"), ["neighbourhood_surrogate_key"], "left")
    joined = joined.join(date_map.select("date_surrogate_key", "year"), ["date_surrogate_key"], "left")
    return joined.groupBy("hood_id", "year").agg(F.sum("_n").cast("long").alias("incidents"))


def temperature_band_incidents(fact: DataFrame, climate_keyed: DataFrame) -> DataFrame:
    """Fact rows and climate days per whole-degree daily mean; no climate key gives null.

    The climate rows are joined as given; pass them marked for broadcast when small.
    """
    per_key = fact.groupBy("climate_surrogate_key").agg(F.count(F.lit(1)).alias("_n"))
    bands = climate_keyed.select("climate_surrogate_key", "temperature_mean")
    joined = per_key.join(bands, ["climate_surrogate_key"], "left")
    return joined.groupBy("temperature_mean").agg(
        F.sum("_n").cast("long").alias("incidents"),
        F.count("climate_surrogate_key").cast("long").alias("days"),
    )


# Bands of days between the occurrence date and the report, in order, with their upper
# bounds in days (a negative delay is a report dated before the occurrence).
DELAY_BANDS = (
    ("before_occurrence", -1),
    ("same_day", 0),
    ("within_week", 7),
    ("within_month", 31),
    ("within_year", 365),
)
LATER_BAND = "later"
UNDATED_BAND = "invalid_date"


def calendar_date() -> Column:
    """The date of ``year``, ``month`` and ``day``; null if the calendar has no such day."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", "year", "month", "day"), "yyyy-MM-dd")


def reporting_delay_bands(clean_with_report: DataFrame) -> DataFrame:
    """Cleaned incidents per crime type and reporting-delay band.

    The delay is the number of days from the occurrence date (year, month, day) to the
    date of ``reported_at``.  A calendar triple that is not a real date falls in
    ``invalid_date``.  One grouped count; no ordering or quantiles needed.
    """
    occurred = calendar_date()
    delay = F.datediff(F.to_date("reported_at"), occurred)
    band = F.when(occurred.isNull(), F.lit(UNDATED_BAND))
    for name, upper in DELAY_BANDS:
        band = band.when(delay <= upper, F.lit(name))
    band = band.otherwise(F.lit(LATER_BAND))
    return clean_with_report.groupBy("crime_type", band.alias("delay_band")).agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.min(delay).cast("int").alias("min_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def neighbourhood_name_conflicts(clean: DataFrame) -> DataFrame:
    """Neighbourhood ids seen under more than one name, one row per (id, name).

    Each pair gets its incident count and first and last occurrence year; ``names`` is the
    number of names of that id.  Pairs are grouped first, so the window that counts names
    per id sees a handful of rows per id.
    """
    pairs = clean.groupBy("hood_id", "neighbourhood_name").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("hood_id")).cast("long")
    return pairs.withColumn("names", names).where(F.col("names") > 1).select(
        "hood_id", "neighbourhood_name", "names", "incidents", "first_year", "last_year"
    )


def incident_weather_coverage(clean: DataFrame, readings: DataFrame) -> DataFrame:
    """Per incident day, the incidents without weather and the stations that reported.

    ``readings`` has one row per station hour.  ``null_key_reason`` tells why the day has no climate
    key: ``no_reading`` if no station reported, ``no_temperature`` if none measured a temperature.
    """
    stations = readings.groupBy(*DAY_KEY, "climate_id").agg(F.count("temp_c").alias("_temperatures"))
    reported = stations.groupBy(*DAY_KEY).agg(
        F.sort_array(F.collect_list("climate_id")).alias("stations"),
        F.count_if(F.col("_temperatures") > 0).alias("stations_with_temperature"),
    )
    counts = clean.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("incidents"))
    reason = F.when(F.col("stations").isNull(), "no_reading").when(F.col("stations_with_temperature") == 0, "no_temperature")
    return counts.join(reported, list(DAY_KEY), "left").select(
        *DAY_KEY,
        "incidents",
        F.when(F.col("stations").isNull(), F.col("incidents")).otherwise(F.lit(0)).cast("long").alias("incidents_without_weather"),
        F.coalesce("stations", F.array().cast("array<string>")).alias("stations"),
        F.coalesce("stations_with_temperature", F.lit(0)).cast("long").alias("stations_with_temperature"),
        reason.alias("null_key_reason"),
    )


CUBE_PERIODS = (("year", "month"), ("year",), ())
CUBE_COLUMNS = ("hood_id", "crime_type", "weather")


def incident_cube(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Incidents and distinct days for every combination of period and kept columns.

    The period is year and month, year, or none.  ``kept_columns`` names the columns a row is
    grouped by, so a subtotal differs from the group of incidents whose day has no weather.
    Incidents are counted per day, neighbourhood and crime type first; only these counts are
    repeated for the combinations.  ``daily`` must be stored already.
    """
    cells = clean.groupBy(*DAY_KEY, "hood_id", "crime_type").agg(F.count(F.lit(1)).alias("_n"))
    cells = cells.join(bounded_broadcast(daily.select(*DAY_KEY, "weather"), materialize=False), list(DAY_KEY), "left")
    kept = [()]
    for column in CUBE_COLUMNS:
        kept += [(*columns, column) for columns in kept]
    columns = ("year", "month", *CUBE_COLUMNS)
    sets = [[F.col(c) for c in (*period, *rest)] for period in CUBE_PERIODS for rest in kept]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    return cells.withColumn("_day", F.struct(*DAY_KEY)).groupingSets(sets, *columns).agg(
        names.alias("kept_columns"), F.sum("_n").cast("long").alias("incidents"), F.count_distinct("_day").alias("days"),
    ).select("kept_columns", *columns, "incidents", "days")


def _hour_number(hour: Column) -> Column:
    """Hours from 1970 to ``hour`` of the row's day, every day having 24."""
    return F.when(hour.between(0, 23), F.datediff(calendar_date(), F.lit("1970-01-01").cast("date")).cast("long") * 24 + hour)


def incident_hour_weather(clean_with_hour: DataFrame, readings: DataFrame) -> DataFrame:
    """Each incident with the temperature and label of the latest measured hour up to its own.

    An hour is measured if any station has a temperature.  ``age_hours`` is how long before the
    incident that was.  Incidents without a valid hour, or before all measured ones, have nulls.
    """
    numbered = readings.withColumn("_hour", _hour_number(F.substring("time", 1, 2).try_cast("int")))
    hours = daily_rollup(numbered.where(F.col("_hour").isNotNull()), ("_hour",))
    measured = hours.where(F.col("temperature_mean").isNotNull()).select(
        "_hour", F.col("temperature_mean").alias("temperature"), "weather")
    placed = clean_with_hour.withColumn("_hour", _hour_number(F.col("occurrence_hour")))
    latest = latest_known(placed.select("_hour"), measured, "_hour", block=24 * 30)
    found = placed.join(bounded_broadcast(latest), "_hour", "left")
    return found.select(
        "event_id", "crime_type", "hood_id", *DAY_KEY, F.col("occurrence_hour").alias("hour"),
        "latest.temperature", "latest.weather", (F.col("_hour") - F.col("latest._hour")).cast("long").alias("age_hours"),
    )


def incident_weather_effect(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Incidents per weather label and crime type beside the number that month and weekday alone explain.

    ``daily`` is the stored daily weather; its days count with or without incidents.  A day is expected to have
    its type's average over all days of the same month of the year and weekday.  Incidents are counted per
    day and type first, so all that follows is small.
    """
    group = ("_month", "_weekday")
    dated = daily.select("weather", calendar_date().alias("_date")).where("_date IS NOT NULL")
    days = dated.withColumns({"_month": F.month("_date"), "_weekday": F.weekday("_date")})
    counts = materialize(clean.groupBy(calendar_date().alias("_date"), "crime_type").agg(F.count(F.lit(1)).alias("_n")), "daily-counts")
    types = counts.select("crime_type").distinct()
    seen = counts.join(bounded_broadcast(days, materialize=False), "_date")
    usual = seen.groupBy("crime_type", *group).agg(F.sum("_n").alias("_group_incidents"))
    sizes = days.groupBy(*group).agg(F.count(F.lit(1)).alias("_group_days"))
    labelled = days.groupBy("weather", *group).agg(F.count(F.lit(1)).alias("_days"))
    share = F.col("_days") * F.col("_group_incidents") / F.col("_group_days")
    expected = (labelled.join(sizes, list(group)).join(usual, list(group))
                .groupBy("weather", "crime_type").agg(F.lit(0).cast("long").alias("incidents"), F.sum(share).alias("expected")))
    happened = seen.groupBy("weather", "crime_type").agg(F.sum("_n").alias("incidents"), F.lit(0.0).alias("expected"))
    # A row for every label and type, also for those that never met.  Labels and types are a few dozen each.
    labels = days.groupBy("weather").agg(F.count(F.lit(1)).alias("days")).agg(F.collect_list(F.struct("weather", "days")).alias("_labels"))
    table = types.select("crime_type", F.inline(labels.scalar()))
    sums = expected.unionByName(happened).groupBy("weather", "crime_type").agg(
        F.sum("incidents").alias("incidents"), F.sum("expected").alias("expected"))
    same = F.col("t.weather").eqNullSafe(F.col("s.weather")) & F.col("t.crime_type").eqNullSafe(F.col("s.crime_type"))
    incidents, expectation = F.coalesce("s.incidents", F.lit(0)), F.coalesce("s.expected", F.lit(0.0))
    return table.alias("t").join(sums.alias("s"), same, "left").select(
        "t.weather", "t.crime_type", "t.days", incidents.cast("long").alias("incidents"), expectation.alias("expected"),
        F.when(expectation > 0, incidents / expectation).alias("ratio"))
