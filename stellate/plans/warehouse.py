"""The incident-and-weather warehouse: wide table, four dimensions, surrogate maps, fact.

Layout (a snowflake: fact -> surrogate map -> dimension):

=============================  ==========================================================
table                          rows
=============================  ==========================================================
crime_source_table             cleaned incidents
weather_source_table           daily weather
date_source_table              one calendar row per incident
date_dimension_table           distinct calendar rows; key (year, month, day)
date_surrogate_table           date_surrogate_key -> (year, month, day)
crime_event_source_table       one event row per incident
crime_event_dimension_table    distinct event rows; key event_id
crime_event_surrogate_table    event_surrogate_key -> event_id
climate_dimension_table        whole-degree weather of incident days; key (year, month, day)
climate_surrogate_table        climate_surrogate_key -> (year, month, day)
neighbourhood_dimension_table  distinct (hood_id, neighbourhood_name); key hood_id
neighbourhood_surrogate_table  neighbourhood_surrogate_key -> hood_id
fact_table                     one row per incident: four keys, day count, temperatures
=============================  ==========================================================

``WarehouseFrames`` derives every table lazily from the two raw inputs and memoizes it,
so a report that needs only the date dimension computes only that.  The wide table is
the one large intermediate every branch reads; it is written once (to the checkpoint
folder, or as the staging table during a build) and read back by every branch.  Lookups
keyed by calendar day or neighbourhood are broadcast after a row-count check; the event
map is as large as the fact and joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions import round_half_even, truncate_to_int
from stellate.operators import (
    ForeignKey,
    Numbered,
    PrimaryKey,
    bounded_broadcast,
    dense_number_counted,
    surrogate_keys_first_seen_counted,
)
from stellate.operators.relational import broadcast_row_limit
from stellate.plans.incidents import CLEAN_COLUMNS, FILE_ORDER, clean_incidents
from stellate.plans.weather import DAILY_COLUMNS, DAY_KEY, daily_rollup, daily_weather, daily_weather_smoothed
from stellate.session import materialize, run_concurrently

WEATHER_COLUMNS = ("temperature_mean", "temperature_min", "temperature_max", "weather")
WIDE_COLUMNS = (*CLEAN_COLUMNS, *WEATHER_COLUMNS)
DATE_COLUMNS = ("year", "month", "day", "day_of_year", "day_of_week")
EVENT_COLUMNS = ("event_id", "crime_type", "year", "month", "day", "day_of_year", "day_of_week", "location_type")
CLIMATE_GROUP = ("year", "month", "day", "temperature_min", "temperature_max", "weather")
CLIMATE_COLUMNS = ("index", "day", "month", "year", "temperature_mean", "temperature_min", "temperature_max", "weather")
HOOD_COLUMNS = ("hood_id", "neighbourhood_name")
FACT_KEYS = ("date_surrogate_key", "event_surrogate_key", "climate_surrogate_key", "neighbourhood_surrogate_key")
FACT_COLUMNS = (*FACT_KEYS, "crime_number", "temperature_mean", "temperature_min", "temperature_max")
# Descriptive wide-table columns the fact does not keep.
WIDE_DESCRIPTIVE = (
    "event_id", "location_type", "year", "month", "day", "day_of_year",
    "day_of_week", "crime_type", "hood_id", "neighbourhood_name", "weather",
)

STORED_TABLES = (
    "crime_source_table", "weather_source_table", "date_source_table", "date_dimension_table",
    "date_surrogate_table", "crime_event_source_table", "crime_event_dimension_table",
    "crime_event_surrogate_table", "climate_dimension_table", "climate_surrogate_table",
    "neighbourhood_dimension_table", "neighbourhood_surrogate_table", "fact_table",
)
# Tables that the incidents alone decide; the others hang on the weather, and all but one of them on both.
INCIDENT_TABLES = tuple(name for name in STORED_TABLES if name != "fact_table" and not name.startswith(("weather", "climate")))
STAGING_TABLES = ("crime_weather_source_table",)
# The column that splits the stored fact, and other tables of dated rows, into parts: 201803 is March 2018.
MONTH = "month_number"

PRIMARY_KEYS = (
    PrimaryKey("fact_table", FACT_KEYS),
    PrimaryKey("date_dimension_table", DAY_KEY),
    PrimaryKey("date_surrogate_table", ("date_surrogate_key",)),
    PrimaryKey("crime_event_dimension_table", ("event_id",)),
    PrimaryKey("crime_event_surrogate_table", ("event_surrogate_key",)),
    PrimaryKey("climate_dimension_table", DAY_KEY),
    PrimaryKey("climate_surrogate_table", ("climate_surrogate_key",)),
    PrimaryKey("neighbourhood_dimension_table", ("hood_id",)),
    PrimaryKey("neighbourhood_surrogate_table", ("neighbourhood_surrogate_key",)),
)

FOREIGN_KEYS = (
    ForeignKey("fact_table", ("date_surrogate_key",), "date_surrogate_table", ("date_surrogate_key",), "cascade"),
    ForeignKey("fact_table", ("event_surrogate_key",), "crime_event_surrogate_table", ("event_surrogate_key",), "cascade"),
    ForeignKey("fact_table", ("climate_surrogate_key",), "climate_surrogate_table", ("climate_surrogate_key",)),
    ForeignKey("fact_table", ("neighbourhood_surrogate_key",), "neighbourhood_surrogate_table",
               ("neighbourhood_surrogate_key",)),
    ForeignKey("date_surrogate_table", DAY_KEY, "date_dimension_table", DAY_KEY, "cascade"),
    ForeignKey("crime_event_surrogate_table", ("event_id",), "crime_event_dimension_table", ("event_id",), "cascade"),
    ForeignKey("climate_surrogate_table", DAY_KEY, "climate_dimension_table", DAY_KEY),
    ForeignKey("neighbourhood_surrogate_table", ("hood_id",), "neighbourhood_dimension_table", ("hood_id",)),
)

# Foreign keys of the keyed wide table (before the fact exists).
WIDE_FOREIGN_KEYS = (
    ForeignKey("crime_weather_source_table", ("date_surrogate_key",), "date_surrogate_table",
               ("date_surrogate_key",), "cascade"),
    ForeignKey("crime_weather_source_table", ("event_surrogate_key",), "crime_event_surrogate_table",
               ("event_surrogate_key",), "cascade"),
)

Materialize = Callable[[str, DataFrame], DataFrame]


def _stage(name: str, df: DataFrame) -> DataFrame:
    return materialize(df, name.replace("_", "-"))


def incident_weather(clean: DataFrame, daily: DataFrame, daily_materialized: bool = False) -> DataFrame:
    """Every cleaned incident with its day's weather (null where the day has none).

    Extra columns of ``clean`` (such as file order) are carried after the fourteen.
    """
    side = bounded_broadcast(daily.select(*DAILY_COLUMNS), materialize=not daily_materialized)
    joined = clean.join(side, list(DAY_KEY), "left")
    extra = [c for c in clean.columns if c not in CLEAN_COLUMNS]
    return joined.select(*WIDE_COLUMNS, *extra)


def month_number_of_day() -> Column:
    """``MONTH`` of a row with ``year`` and ``month``."""
    return (F.col("year") * 100 + F.col("month")).alias(MONTH)


def lookup_side(numbered: Numbered, max_rows: int | None = None) -> DataFrame:
    """A numbered key map marked for broadcast when its known row count fits the budget."""
    limit = broadcast_row_limit(numbered.df) if max_rows is None else max_rows
    return F.broadcast(numbered.df) if numbered.rows <= limit else numbered.df


def attach_map(df: DataFrame, numbered: Numbered, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Left-join ``columns`` of a numbered map onto ``df`` by ``keys``."""
    side = lookup_side(Numbered(numbered.df.select(*keys, *columns), numbered.rows))
    return df.join(side, list(keys), "left").select(*df.columns, *columns)


def climate_days(wide: DataFrame) -> DataFrame:
    """The incident days whose weather is known, with their unrounded temperatures."""
    for c in CLIMATE_GROUP:
        wide = wide.where(F.col(c).isNotNull())
    return wide.groupBy(*CLIMATE_GROUP).agg(F.min("temperature_mean").alias("temperature_mean"))


def climate_rows(numbered: DataFrame) -> DataFrame:
    """Climate dimension rows of numbered climate days: key, ``index`` and whole degrees."""
    return numbered.select(
        F.col("climate_surrogate_key").cast("long").alias("climate_surrogate_key"),
        (F.col("climate_surrogate_key") - 1).cast("long").alias("index"),
        "day", "month", "year",
        round_half_even("temperature_mean").alias("temperature_mean"),
        truncate_to_int("temperature_min").alias("temperature_min"),
        truncate_to_int("temperature_max").alias("temperature_max"),
        "weather",
    )


class WarehouseFrames:
    """Lazily derived warehouse tables over raw incident lines and hourly readings.

    ``materialize(name, df)`` stores the daily weather and the wide table and returns a
    DataFrame reading them back; by default it writes them to the shared checkpoint
    folder.  ``smoothed`` uses gap-filled daily labels.  ``readings`` may give the first
    readings of ``weather`` if they are stored already.
    """

    def __init__(
        self,
        incidents: DataFrame,
        weather: DataFrame,
        smoothed: bool = False,
        materialize: Materialize | None = None,
        readings: DataFrame | None = None,
    ):
        self.incidents = incidents
        self.weather = weather
        self.smoothed = smoothed
        self.readings = readings
        self._materialize = materialize or _stage

    # -- sources ----------------------------------------------------------------------
    @cached_property
    def daily_weather(self) -> DataFrame:
        if self.readings is not None:
            daily = daily_rollup(self.readings).select(*DAILY_COLUMNS)
        else:
            daily = daily_weather_smoothed(self.weather) if self.smoothed else daily_weather(self.weather)
        return self._materialize("weather_source_table", daily)

    def take_incidents(self, read: Callable[[str], DataFrame], rows: Callable[[str], int]) -> None:
        """Use the stored incident tables in place of deriving them; given how to read and count a table."""
        self.clean_ordered = read("crime_source_table")
        for field, name in (("event_numbered", "crime_event"), ("neighbourhood_numbered", "neighbourhood")):
            setattr(self, field, Numbered(read(f"{name}_surrogate_table"), rows(f"{name}_surrogate_table")))
        self.event_dimension = read("crime_event_dimension_table")

    @cached_property
    def wide_ordered(self) -> DataFrame:
        clean = self.__dict__.get("clean_ordered")
        if clean is None:
            clean = clean_incidents(self.incidents, keep_order=True)
        return self._materialize("crime_weather_source_table", incident_weather(clean, self.daily_weather, True))

    @cached_property
    def wide(self) -> DataFrame:
        return self.wide_ordered.select(*WIDE_COLUMNS)

    @cached_property
    def clean_ordered(self) -> DataFrame:
        """The incident columns of the wide table, which holds every cleaned incident once, in file order."""
        return self.wide_ordered.select(*CLEAN_COLUMNS, *FILE_ORDER)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_ordered.select(*CLEAN_COLUMNS)

    # -- date -------------------------------------------------------------------------
    @cached_property
    def date_source(self) -> DataFrame:
        return self.clean_ordered.select(*DATE_COLUMNS)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return self.date_source.distinct()

    @cached_property
    def date_numbered(self) -> Numbered:
        """Dense keys of the incident days with each day's incident count."""
        days = self.clean_ordered.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("crime_number"))
        return dense_number_counted(days, list(DAY_KEY), "date_surrogate_key")

    @cached_property
    def date_surrogate(self) -> DataFrame:
        return self.date_numbered.df.select("date_surrogate_key", *DAY_KEY)

    @cached_property
    def date_dimension_keyed(self) -> DataFrame:
        """``(date_surrogate_key, *DATE_COLUMNS)``, one row per dimension row."""
        return attach_map(self.date_dimension, self.date_numbered, DAY_KEY, ("date_surrogate_key",)).select(
            "date_surrogate_key", *DATE_COLUMNS
        )

    # -- event ------------------------------------------------------------------------
    @cached_property
    def event_source(self) -> DataFrame:
        return self.clean_ordered.select(*EVENT_COLUMNS)

    @cached_property
    def event_dimension(self) -> DataFrame:
        """The distinct event rows.

        Nearly every incident has one row, which cannot repeat; only the rows of the others are shuffled.
        """
        repeated = self._event_rows.df.where(F.col("_rows") > 1).select(F.col("event_id").alias("_repeated"))
        if repeated.count() > broadcast_row_limit(repeated):
            return self.event_source.distinct()
        same = F.col("event_id").eqNullSafe(F.col("_repeated"))
        once = self.event_source.join(F.broadcast(repeated), same, "left_anti")
        return once.unionByName(self.event_source.join(F.broadcast(repeated), same, "left_semi").distinct())

    @cached_property
    def _event_rows(self) -> Numbered:
        """Dense keys of the incident numbers with each number's count of rows."""
        counts = self.clean_ordered.groupBy("event_id").agg(F.count(F.lit(1)).alias("_rows"))
        return dense_number_counted(counts, ["event_id"], "event_surrogate_key")

    @cached_property
    def event_numbered(self) -> Numbered:
        return Numbered(self._event_rows.df.select("event_surrogate_key", "event_id"), self._event_rows.rows)

    @cached_property
    def event_surrogate(self) -> DataFrame:
        return self.event_numbered.df

    @cached_property
    def event_dimension_keyed(self) -> DataFrame:
        return self.event_dimension.join(self.event_surrogate, ["event_id"]).select(
            "event_surrogate_key", *EVENT_COLUMNS
        )

    # -- climate ----------------------------------------------------------------------
    @cached_property
    def climate_keys(self) -> Numbered:
        return dense_number_counted(climate_days(self.wide), list(CLIMATE_GROUP), "climate_surrogate_key")

    @cached_property
    def climate_numbered(self) -> DataFrame:
        return self.climate_keys.df

    @cached_property
    def climate_dimension_keyed(self) -> DataFrame:
        """``climate_surrogate_key``, ``index`` and the whole-degree climate columns."""
        return climate_rows(self.climate_numbered)

    @cached_property
    def climate_dimension(self) -> DataFrame:
        return self.climate_dimension_keyed.select(*CLIMATE_COLUMNS)

    @cached_property
    def climate_surrogate(self) -> DataFrame:
        return self.climate_numbered.select("climate_surrogate_key", *DAY_KEY)

    # -- neighbourhood ----------------------------------------------------------------
    @cached_property
    def neighbourhood_dimension(self) -> DataFrame:
        return self.clean_ordered.select(*HOOD_COLUMNS).distinct()

    @cached_property
    def neighbourhood_numbered(self) -> Numbered:
        return surrogate_keys_first_seen_counted(
            self.clean_ordered, ["hood_id"], list(FILE_ORDER), "neighbourhood_surrogate_key"
        )

    @cached_property
    def neighbourhood_surrogate(self) -> DataFrame:
        return self.neighbourhood_numbered.df

    @cached_property
    def neighbourhood_dimension_keyed(self) -> DataFrame:
        return attach_map(self.neighbourhood_dimension, self.neighbourhood_numbered, ("hood_id",),
                          ("neighbourhood_surrogate_key",)).select("neighbourhood_surrogate_key", *HOOD_COLUMNS)

    def prepare_keys(self) -> None:
        """Number the four key maps side by side (they only share the stored wide table)."""
        self.wide
        run_concurrently([lambda: self.date_numbered, lambda: self.event_numbered,
                          lambda: self.climate_keys, lambda: self.neighbourhood_numbered])

    # -- keyed wide table and fact ----------------------------------------------------
    @cached_property
    def keyed_wide(self) -> DataFrame:
        """The wide table with date and event keys attached."""
        with_date = attach_map(self.wide, self.date_numbered, DAY_KEY, ("date_surrogate_key",))
        return attach_map(with_date, self.event_numbered, ("event_id",), ("event_surrogate_key",))

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_by_month.select(*FACT_COLUMNS)

    @cached_property
    def fact_by_month(self) -> DataFrame:
        """One row per wide row: the four keys, the day's count and unrounded temperatures; and ``MONTH``.

        ``crime_number`` is ``count(date_surrogate_key) OVER (PARTITION BY
        date_surrogate_key)``; it is taken from the day counts computed with the date keys
        (a grouped count, partially aggregated), so no window puts a busy day in one task.
        """
        self.prepare_keys()
        keyed = attach_map(self.wide, self.date_numbered, DAY_KEY, ("date_surrogate_key", "crime_number"))
        keyed = attach_map(keyed, self.event_numbered, ("event_id",), ("event_surrogate_key",))
        keyed = attach_map(keyed, self.climate_keys, DAY_KEY, ("climate_surrogate_key",))
        keyed = attach_map(keyed, self.neighbourhood_numbered, ("hood_id",), ("neighbourhood_surrogate_key",))
        crime_number = F.when(F.col("date_surrogate_key").isNull(), F.lit(0)).otherwise(F.col("crime_number"))
        return keyed.select(*FACT_KEYS, crime_number.cast("long").alias("crime_number"),
                            "temperature_mean", "temperature_min", "temperature_max", month_number_of_day())

    def tables(self) -> dict[str, DataFrame]:
        """The thirteen stored tables, by name."""
        return {
            "crime_source_table": self.clean,
            "weather_source_table": self.daily_weather,
            "date_source_table": self.date_source,
            "date_dimension_table": self.date_dimension,
            "date_surrogate_table": self.date_surrogate,
            "crime_event_source_table": self.event_source,
            "crime_event_dimension_table": self.event_dimension,
            "crime_event_surrogate_table": self.event_surrogate,
            "climate_dimension_table": self.climate_dimension,
            "climate_surrogate_table": self.climate_surrogate,
            "neighbourhood_dimension_table": self.neighbourhood_dimension,
            "neighbourhood_surrogate_table": self.neighbourhood_surrogate,
            "fact_table": self.fact,
        }
