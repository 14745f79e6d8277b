"""Expected incidents per day and crime type, from the calendar and the weather.

A type's average day is multiplied by one factor for each trait of the day: its month, day of the
month, weekday and temperature, and the type's own month.  A factor is the ratio of incidents seen
to incidents expected so far on the earlier days that share the trait; with few incidents it stays
near 1.  Incidents are counted per day first, so all that follows reads a table of days and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators import bounded_broadcast
from stellate.plans.reports import calendar_date
from stellate.plans.weather import DAY_KEY
from stellate.session import materialize

# Incidents that count as seen and expected before any are, for every trait.
PRIOR_INCIDENTS = 50.0
# Width in degrees of the temperature bands.
BAND_WIDTH = 5
TRAITS = (("month",), ("day",), ("_weekday",), ("_band",), ("crime_type", "month"))


def daily_incident_counts(clean: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Incidents of every calendar day of the years and every crime type, 0 where there are none."""
    counts = materialize(clean.groupBy(calendar_date().alias("_date"), "crime_type").agg(F.count(F.lit(1)).alias("incidents")), "daily-counts")
    days = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))
    empty = counts.select("crime_type").distinct().select(F.explode(days).alias("_date"), "crime_type", F.lit(0).cast("long").alias("incidents"))
    inside = counts.where(F.year("_date").between(first_year, last_year))
    return inside.unionByName(empty).groupBy("_date", "crime_type").agg(F.sum("incidents").alias("incidents"))


def daily_incident_forecast(clean: DataFrame, daily: DataFrame, year: int = 2020, first_year: int = 2017) -> DataFrame:
    """Incidents and their expected number for each day of ``year`` and crime type.

    Learns from the days from ``first_year`` up to ``year``; incidents of ``year`` itself never
    change an expectation.  ``daily`` is the stored daily weather; a day without it has a band of its own.
    """
    table = daily_incident_counts(clean, first_year, year).select(
        F.year("_date").alias("year"), F.month("_date").alias("month"), F.day("_date").alias("day"),
        F.weekday("_date").alias("_weekday"), "crime_type", "incidents")
    bands = daily.select(*DAY_KEY, F.floor(F.col("temperature_mean") / BAND_WIDTH).alias("_band"))
    table = table.join(bounded_broadcast(bands, materialize=False), list(DAY_KEY), "left")
    earlier = F.col("year") < year
    table = table.withColumn("predicted", F.avg(F.when(earlier, F.col("incidents"))).over(Window.partitionBy("crime_type")))
    for trait in TRAITS:
        alike = Window.partitionBy(*trait)
        seen, expected = (F.coalesce(F.sum(F.when(earlier, F.col(c))).over(alike), F.lit(0)) for c in ("incidents", "predicted"))
        table = table.withColumn("predicted", F.col("predicted") * (seen + PRIOR_INCIDENTS) / (expected + PRIOR_INCIDENTS))
    return table.where(~earlier).select(*DAY_KEY, "crime_type", "incidents", "predicted")
