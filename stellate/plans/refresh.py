"""Adding newly arrived incident lines or hourly readings to a stored warehouse.

Stored keys never change: only natural keys that a map lacks are numbered, after its highest key.
Tables of rows and maps are appended to.  The fact is stored by month, and only months with new rows,
or with days whose weather has changed, are written anew.  All changes become visible together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators import Numbered, bounded_broadcast, dense_number_counted
from stellate.plans.build import FACT, READINGS_TABLE, REPORT_SCHEMA, SEEN_TABLE, checked_report, recount_days
from stellate.plans.incidents import CLEAN_COLUMNS, FILE_ORDER, clean_incidents
from stellate.plans.warehouse import (
    CLIMATE_COLUMNS,
    CLIMATE_GROUP,
    DATE_COLUMNS,
    EVENT_COLUMNS,
    FACT_COLUMNS,
    HOOD_COLUMNS,
    MONTH,
    attach_map,
    climate_days,
    climate_rows,
    incident_weather,
    month_number_of_day,
)
from stellate.plans.weather import DAILY_COLUMNS, DAY_KEY, HOUR_KEY, daily_rollup, first_readings
from stellate.sources import TableStore
from stellate.sources.store import Transaction

TEMPERATURES = ("temperature_mean", "temperature_min", "temperature_max")


def _same(keys: Sequence[str], other: str) -> Column:
    return reduce(and_, [F.col(k).eqNullSafe(F.col(f"{other}{k}")) for k in keys])


def _renamed(rows: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def _absent(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys are not stored; nulls are equal."""
    return rows.join(_renamed(stored, keys, "_known_"), _same(keys, "_known_"), "left_anti")


def _number_new(tx: Transaction, name: str, key: str, found: DataFrame, natural: Sequence[str], order: Sequence[str | Column]) -> tuple[Numbered, DataFrame]:
    """Continue a stored key map with the natural keys it lacks; returns the whole map and the new rows."""
    stored = tx.read(name)
    last = stored.agg(F.max(key)).collect()[0][0] or 0
    new = dense_number_counted(_absent(found, stored, natural), order, key, start=last + 1)
    tx.append(name, new.df)
    return Numbered(tx.read(name), last + new.rows), new.df


def _months(rows: DataFrame) -> list[str]:
    """The months of some rows, as the names of parts; as many as the calendar has."""
    return [str(r[0]) for r in rows.select(MONTH).distinct().collect()]


def refresh_warehouse(store: TableStore, lines: DataFrame, strict: bool = True) -> DataFrame:
    """Add incident lines to the stored warehouse; returns the per-table report of a build.

    Lines of incident numbers seen in an earlier load are ignored, so adding lines again changes
    nothing.  A failure, or in strict mode a key violation, leaves the warehouse as it was.
    """
    with store.begin() as tx:
        fresh = _absent(lines, tx.read(SEEN_TABLE), ["event_id"])
        clean = clean_incidents(fresh, keep_order=True)
        wide = tx.write("crime_weather_source_table__staging", incident_weather(clean, tx.read("weather_source_table"), True))
        tx.append(SEEN_TABLE, fresh.select("event_id").distinct())
        for name, columns in (("crime_source_table", CLEAN_COLUMNS), ("date_source_table", DATE_COLUMNS), ("crime_event_source_table", EVENT_COLUMNS)):
            tx.append(name, wide.select(*columns))
        for name, columns in (("date_dimension_table", DATE_COLUMNS), ("crime_event_dimension_table", EVENT_COLUMNS),
                              ("neighbourhood_dimension_table", HOOD_COLUMNS)):
            tx.append(name, _absent(wide.select(*columns).distinct(), tx.read(name), columns))

        dates, _ = _number_new(tx, "date_surrogate_table", "date_surrogate_key", wide.select(*DAY_KEY).distinct(), DAY_KEY, DAY_KEY)
        events, _ = _number_new(tx, "crime_event_surrogate_table", "event_surrogate_key", wide.select("event_id").distinct(), ["event_id"], ["event_id"])
        climate, days = _number_new(tx, "climate_surrogate_table", "climate_surrogate_key", climate_days(wide), DAY_KEY, CLIMATE_GROUP)
        tx.append("climate_dimension_table", climate_rows(days).select(*CLIMATE_COLUMNS))
        first = wide.groupBy("hood_id").agg(F.min(F.struct(*FILE_ORDER)).alias("_first"))
        hoods, _ = _number_new(tx, "neighbourhood_surrogate_table", "neighbourhood_surrogate_key", first, ["hood_id"], ["_first", "hood_id"])

        keyed = attach_map(wide, dates, DAY_KEY, ("date_surrogate_key",))
        keyed = attach_map(keyed, events, ("event_id",), ("event_surrogate_key",))
        keyed = attach_map(keyed, climate, DAY_KEY, ("climate_surrogate_key",))
        keyed = attach_map(keyed, hoods, ("hood_id",), ("neighbourhood_surrogate_key",))
        new_rows = keyed.withColumn("crime_number", F.lit(0).cast("long")).select(*FACT_COLUMNS)
        months = _months(wide.select(month_number_of_day()))
        touched = tx.write(f"{FACT}__staging", tx.read(FACT, months).unionByName(new_rows))
        by_key = Numbered(dates.df.select("date_surrogate_key", month_number_of_day()), dates.rows)
        tx.replace_parts(FACT, attach_map(recount_days(touched), by_key, ("date_surrogate_key",), (MONTH,)), months)
        tx.drop(f"{FACT}__staging")
        tx.drop("crime_weather_source_table__staging")
        report = checked_report(tx, strict)
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def _add_readings(tx: Transaction, readings: DataFrame) -> DataFrame:
    """Store the readings of hours that have none yet, and return the new weather of the days they touch.

    Only the months of the arriving readings are read.
    """
    late = first_readings(readings).withColumn(MONTH, month_number_of_day())
    months = _months(late)
    new = tx.write("_late_readings", _absent(late, tx.read(READINGS_TABLE, months), HOUR_KEY))
    tx.append(READINGS_TABLE, new)
    days = bounded_broadcast(_renamed(new.distinct(), DAY_KEY, "_late_").distinct())
    touched = tx.read(READINGS_TABLE, months).join(days, _same(DAY_KEY, "_late_"), "left_semi")
    daily = tx.write("_late_days", daily_rollup(touched).select(*DAILY_COLUMNS))
    tx.drop("_late_readings")
    return daily


def refresh_weather(store: TableStore, readings: DataFrame, strict: bool = True) -> DataFrame:
    """Add hourly readings to the stored warehouse; returns the per-table report of a build.

    The first reading of a station hour counts, also one of an earlier load, so adding readings again
    changes nothing.  Days that get new readings are rolled up again from all of theirs; incident days
    without weather so far get climate keys after the highest, in date order.  A failure, or in strict
    mode a key violation, leaves the warehouse as it was.  Warehouses with smoothed labels keep no
    readings and cannot be refreshed.
    """
    with store.begin() as tx:
        if not tx.exists(READINGS_TABLE):
            raise ValueError("this warehouse was built without keeping its readings")
        daily = _add_readings(tx, readings)
        before = _renamed(tx.read("weather_source_table"), DAILY_COLUMNS, "_old_")
        changed = daily.join(bounded_broadcast(before), _same(DAY_KEY, "_old_"), "left").where(~_same(TEMPERATURES, "_old_"))
        weather = tx.write("weather_source_table", _absent(tx.read("weather_source_table"), daily, DAY_KEY).unionByName(daily))

        dates = tx.read("date_surrogate_table").select("date_surrogate_key", *DAY_KEY)
        climate, _ = _number_new(tx, "climate_surrogate_table", "climate_surrogate_key",
                                 climate_days(weather.join(dates, list(DAY_KEY), "left_semi")), DAY_KEY, CLIMATE_GROUP)
        tx.write("climate_dimension_table", climate_rows(climate.df.join(weather, list(DAY_KEY))).select(*CLIMATE_COLUMNS))

        corrected = (changed.select(*DAY_KEY, F.struct(*TEMPERATURES).alias("_new"))
                     .join(climate.df, list(DAY_KEY), "left").withColumnRenamed("climate_surrogate_key", "_new_key"))
        days = tx.write("_fact_days", dates.join(corrected, list(DAY_KEY), "left").select("date_surrogate_key", month_number_of_day(), "_new", "_new_key"))
        months = _months(days.where(F.col("_new").isNotNull()))
        fact, is_new = tx.read(FACT, months).join(bounded_broadcast(days, materialize=False), "date_surrogate_key"), F.col("_new").isNotNull()
        for column, value in (("climate_surrogate_key", "_new_key"), *[(t, f"_new.{t}") for t in TEMPERATURES]):
            fact = fact.withColumn(column, F.when(is_new, F.col(value)).otherwise(F.col(column)))
        tx.replace_parts(FACT, fact, months)
        tx.drop("_late_days")
        tx.drop("_fact_days")
        report = checked_report(tx, strict)
    return store.spark.createDataFrame(report, REPORT_SCHEMA)
