"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, folder)``, reads ``incident_reports``, ``weather_hourly`` or
``climate_export_lines`` from ``<folder>/<table>.parquet`` and returns a DataFrame.  Jobs
that store tables write them to a fresh table store below the session's checkpoint
folder and return what they read back, so the result shows what was stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from stellate.functions import (
    drop_columns,
    fill_null,
    lowercase_values,
    month_number,
    rename_by_position,
    round_half_even,
    select_columns,
    truncate_to_int,
)
from stellate.operators import (
    ForeignKey,
    Numbered,
    PrimaryKey,
    bounded_broadcast,
    discover_keys,
    distinct_first_seen,
    orphan_count,
    orphans,
    partition_count,
    row_index,
    sort_with_position,
    surrogate_keys,
    surrogate_keys_first_seen,
    top_k,
    table_shapes,
)
from stellate.plans import build, forecast, history, incidents, refresh, reports, warehouse, weather
from stellate.plans.warehouse import DAY_KEY, WarehouseFrames
from stellate.session import materialize, run_concurrently, scratch_folder
from stellate.sources import (
    TableExistsError,
    TableStore,
    parse_csv_lines,
    range_report,
    read_jdbc_balanced,
    read_jdbc_ranges,
    read_table,
    write_jdbc,
)

INCIDENTS = "incident_reports"
WEATHER = "weather_hourly"
CLIMATE_LINES = "climate_export_lines"


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCIDENTS)


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER)


def _frames(spark: SparkSession, folder: str, smoothed: bool = False) -> WarehouseFrames:
    return WarehouseFrames(_incidents(spark, folder), _weather(spark, folder), smoothed=smoothed)


def new_store(spark: SparkSession, purpose: str = "warehouse") -> TableStore:
    """An empty table store in a new folder below the checkpoint folder."""
    return TableStore(spark, scratch_folder(spark, purpose))


# -- projections, filters, renames ------------------------------------------------------

def rename_calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents with positions 2-4 renamed year, month and day."""
    return rename_by_position(_incidents(spark, folder), {2: "year", 3: "month", 4: "day"})


def drop_descriptive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings without the 22 descriptive columns (unknown names are refused)."""
    return drop_columns(_weather(spark, folder), list(weather.DESCRIPTIVE_COLUMNS))


def event_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The event attributes of every raw incident line, in event-dimension order."""
    return select_columns(_incidents(spark, folder), [
        "event_id", "crime_type", "occurrence_year", "occurrence_month", "occurrence_day",
        "day_of_year", "day_of_week", "location_type",
    ])


def incidents_in_years(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident lines with an occurrence year of 2017-2020."""
    return incidents.filter_years(_incidents(spark, folder))


def first_incident_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first line in file order of every incident number."""
    return incidents.dedup_incidents(_incidents(spark, folder))


def first_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading in file order of every station hour."""
    return weather.dedup_hourly_readings(_weather(spark, folder))


def lowercase_incident_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident lines with the six text columns lower-cased."""
    return lowercase_values(_incidents(spark, folder), list(incidents.TEXT_COLUMNS))


def month_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's month name and its number 1..12 (null when not a full English name)."""
    return _incidents(spark, folder).select(
        "source_file", "line_number", "occurrence_month", month_number("occurrence_month").alias("month")
    )


def neighbourhood_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's neighbourhood with the not-specified sentinels replaced."""
    df = incidents.normalize_neighbourhood(_incidents(spark, folder))
    return df.select("source_file", "line_number", "hood_id", "neighbourhood_name")


def hood_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw hood ids with their first line and rank in file order."""
    out = distinct_first_seen(_incidents(spark, folder), "hood_id", list(incidents.FILE_ORDER))
    return out.select("hood_id", "first_source_file", "first_line_number", F.col("position").cast("long"))


def raw_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the three raw tables."""
    return table_shapes({name: read_table(spark, folder, name) for name in (INCIDENTS, WEATHER, CLIMATE_LINES)})


def daily_incident_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned incident with the number of cleaned incidents on its day."""
    clean = incidents.clean_incidents(_incidents(spark, folder)).select("event_id", *DAY_KEY)
    return partition_count(materialize(clean, "clean-incidents"), list(DAY_KEY), "day_count")


def filled_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Station hours with missing temperatures filled from the nearest reading within 8 rows."""
    return weather.fill_missing_temperatures(_weather(spark, folder))


def sorted_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbourhood dimension by hood id (nulls last) and name, with its position."""
    dim = _frames(spark, folder).neighbourhood_dimension_keyed
    return sort_with_position(dim, [F.asc_nulls_last("hood_id"), F.asc_nulls_last("neighbourhood_name")])


def date_key_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the date surrogate map joined to the date dimension."""
    joined = date_key_join(spark, folder)
    order = ["year", "month", "day", "date_surrogate_key", "day_of_year", "day_of_week"]
    return top_k(joined, order, 10)


def first_incident_lines_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw incident lines in file order."""
    return top_k(_incidents(spark, folder), list(incidents.FILE_ORDER), 5)


def station_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for (station, day) of the kept hourly readings, in key order."""
    hours = weather.dedup_hourly_readings(_weather(spark, folder))
    return surrogate_keys(hours, ["climate_id", "year", "month", "day"], "station_day_key")


def location_type_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for location types by first appearance in file order."""
    return surrogate_keys_first_seen(
        _incidents(spark, folder), ["location_type"], list(incidents.FILE_ORDER), "location_key"
    )


def daily_weather_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather in date order with its zero-based ``index`` first."""
    return row_index(weather.daily_weather(_weather(spark, folder)), list(DAY_KEY))


def hourly_label_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly line's label with a missing one replaced by 'normal'."""
    return _weather(spark, folder).select(
        "source_file", "line_number", fill_null("weather", weather.NORMAL_LABEL).alias("weather")
    )


def in_range_integer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Integer calendar and neighbourhood fields of in-range lines; fails on null or junk."""
    return incidents.cast_in_range_lines(_incidents(spark, folder))


def daily_mean_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature and its round-half-even whole degree."""
    daily = weather.daily_weather(_weather(spark, folder))
    return daily.select(*DAY_KEY, "temperature_mean", round_half_even("temperature_mean").alias("rounded"))


def daily_extremes_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min and max temperature cut toward zero."""
    daily = weather.daily_weather(_weather(spark, folder))
    return daily.select(
        *DAY_KEY,
        truncate_to_int("temperature_min").alias("temperature_min_int"),
        truncate_to_int("temperature_max").alias("temperature_max_int"),
    )


# -- joins and aggregates -----------------------------------------------------------

def wide_with_climate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with the climate surrogate key (null where the day has no climate row)."""
    f = _frames(spark, folder)
    return warehouse.attach_map(f.wide, f.climate_keys, DAY_KEY, ("climate_surrogate_key",))


def incidents_with_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents inner-joined to the date surrogate map by explicit equality."""
    f = _frames(spark, folder)
    keys = warehouse.lookup_side(Numbered(f.date_surrogate.select(
        "date_surrogate_key", *[F.col(c).alias(f"key_{c}") for c in DAY_KEY]
    ), f.date_numbered.rows))
    cond = (F.col("year") == F.col("key_year")) & (F.col("month") == F.col("key_month")) & (F.col("day") == F.col("key_day"))
    return f.clean.join(keys, cond, "inner").select("event_id", "year", "month", "day", "date_surrogate_key")


def date_key_join(spark: SparkSession, folder: str) -> DataFrame:
    """Date surrogate map joined to the date dimension using (year, month, day)."""
    f = _frames(spark, folder)
    joined = f.date_surrogate.join(f.date_dimension, list(DAY_KEY), "inner")
    return joined.select(*DAY_KEY, "date_surrogate_key", "day_of_year", "day_of_week")


def station_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: readings, mean/min/max temperature and greatest label."""
    return weather.station_daily_rollup(_weather(spark, folder))


def least_mean_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Least daily mean per group of six wide columns, rows with a null group column dropped."""
    wide = _frames(spark, folder).wide
    for c in warehouse.CLIMATE_GROUP:
        wide = wide.where(F.col(c).isNotNull())
    return wide.groupBy(*warehouse.CLIMATE_GROUP).agg(F.min("temperature_mean").alias("temperature_mean"))


def hood_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw (hood_id, neighbourhood_name) pairs, compared exactly."""
    return _incidents(spark, folder).select("hood_id", "neighbourhood_name").distinct()


def whole_weather_table(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly readings table as stored."""
    return _weather(spark, folder)


# -- stored tables --------------------------------------------------------------------

def replace_crime_source(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an existing crime_source_table of another schema with the cleaned incidents."""
    store = new_store(spark, "replace")
    daily = weather.daily_weather(_weather(spark, folder))
    store.replace("crime_source_table", daily)
    store.replace("crime_source_table", incidents.clean_incidents(_incidents(spark, folder)))
    return store.read("crime_source_table")


def append_weather_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Append the daily weather to a new table twice; every day then has two copies."""
    store = new_store(spark, "append")
    daily = materialize(weather.daily_weather(_weather(spark, folder)), "daily-weather")
    store.append("weather_source_table", daily)
    store.append("weather_source_table", daily)
    stored = store.read("weather_source_table")
    return stored.groupBy(*weather.DAILY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def create_date_source(spark: SparkSession, folder: str) -> DataFrame:
    """Store the date source rows as a new table; a second create is refused."""
    store = new_store(spark, "create")
    source = _frames(spark, folder).date_source
    store.create("date_source_table", source)
    try:
        store.create("date_source_table", source.limit(0))
    except TableExistsError:
        pass
    else:
        raise RuntimeError("creating an existing table must fail")
    return store.read("date_source_table")


DATE_SURROGATE_SCHEMA = StructType([
    StructField("date_surrogate_key", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
])


def insert_date_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed date surrogate table, then fill it by column name."""
    store = new_store(spark, "insert")
    keys = _frames(spark, folder).date_surrogate
    with store.begin() as tx:
        tx.create_empty("date_surrogate_table", DATE_SURROGATE_SCHEMA)
        tx.insert_by_name("date_surrogate_table", keys.select("year", "day", "month", "date_surrogate_key"))
    return store.read("date_surrogate_table")


def swap_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the keyed wide table by itself minus the eleven descriptive columns."""
    store = new_store(spark, "swap")
    keyed = _frames(spark, folder).keyed_wide
    store.replace("crime_weather_source_table", keyed)
    with store.begin() as tx:
        build.swap_without_columns(tx, "crime_weather_source_table", list(warehouse.WIDE_DESCRIPTIVE))
    if store.exists("crime_weather_source_table__staging"):
        raise RuntimeError("staging copy left behind")
    return store.read("crime_weather_source_table")


def _database(url: str | None) -> tuple[str, dict[str, str]]:
    """A database's URL and connection properties; by default a new one in memory that only this process sees."""
    url = url or f"jdbc:derby:memory:stellate_{uuid.uuid4().hex[:8]};create=true"
    return url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}


def balanced_database_read(spark: SparkSession, folder: str, url: str | None = None, ranges: int = 16) -> DataFrame:
    """Write all incident lines to a database table and read them back in ranges of incident numbers of similar size."""
    url, props = _database(url)
    types = {"createTableColumnTypes": "event_id VARCHAR(100)"}
    write_jdbc(_incidents(spark, folder), url, "INCIDENT_LINES", properties=props | types)
    return range_report(read_jdbc_balanced(spark, url, "INCIDENT_LINES", "event_id", ranges, properties=props), "event_id")


def jdbc_daily_weather(spark: SparkSession, folder: str, url: str | None = None, partitions: int = 4) -> DataFrame:
    """Write daily weather to a database table and read it back in year ranges.

    Without ``url`` an in-memory Derby database private to this process is used.
    """
    url, props = _database(url)
    daily = weather.daily_weather(_weather(spark, folder))
    write_jdbc(daily, url, "WEATHER_SOURCE_TABLE", properties=props)
    back = read_jdbc_ranges(spark, url, "WEATHER_SOURCE_TABLE", "year", partitions, properties=props)
    return back.toDF(*[c.lower() for c in back.columns]).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        "temperature_mean", "temperature_min", "temperature_max", "weather",
    )


CLIMATE_DAILY_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("temperature_mean", DoubleType()),
    StructField("temperature_min", DoubleType()),
    StructField("temperature_max", DoubleType()),
    StructField("weather", StringType()),
])


def bulk_load_climate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily climate export lines into an existing typed table, whole files only.

    Returns the loaded rows with their file and line (kept as ``climate_daily_load_log``);
    rejected files are stored in ``climate_daily_rejected``.
    """
    store = new_store(spark, "bulk")
    lines = read_table(spark, folder, CLIMATE_LINES)
    accepted, rejected = parse_csv_lines(lines, CLIMATE_DAILY_SCHEMA)
    with store.begin() as tx:
        tx.create_empty("climate_daily_table", CLIMATE_DAILY_SCHEMA)
        loaded = tx.write("climate_daily_load_log", accepted)
        tx.insert_by_name("climate_daily_table", loaded)
        tx.write("climate_daily_rejected", rejected)
    return store.read("climate_daily_load_log")


# -- pipelines --------------------------------------------------------------------------

def cleaned_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents, stored as crime_source_table and read back."""
    store = new_store(spark, "clean")
    store.replace("crime_source_table", incidents.clean_incidents(_incidents(spark, folder)))
    return store.read("crime_source_table")


def city_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide daily weather, stored as weather_source_table and read back."""
    store = new_store(spark, "daily")
    store.replace("weather_source_table", weather.daily_weather(_weather(spark, folder)))
    return store.read("weather_source_table")


def city_daily_weather_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather with missing labels filled from the nearest labelled day."""
    return weather.daily_weather_smoothed(_weather(spark, folder))


def wide_incident_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table, stored as crime_weather_source_table and read back."""
    store = new_store(spark, "wide")
    clean = incidents.clean_incidents(_incidents(spark, folder))
    store.replace("crime_weather_source_table", warehouse.incident_weather(clean, _daily(spark, folder), True))
    return store.read("crime_weather_source_table")


def _store_checked(
    spark: SparkSession,
    folder: str,
    tables_of: Callable[[WarehouseFrames], dict[str, DataFrame]],
) -> TableStore:
    """Store the tables that ``tables_of`` derives from one wide table, with the results of their key checks.

    The wide table and the daily weather they are derived from are staged in the same store and
    dropped before the tables become visible.
    """
    store = new_store(spark, "dimension")
    with store.begin() as tx:
        staged: list[str] = []

        def stage(name: str, df: DataFrame) -> DataFrame:
            staged.append(f"{name}__staging")
            return tx.write(staged[-1], df)

        frames = WarehouseFrames(_incidents(spark, folder), _weather(spark, folder), materialize=stage)
        tables = tables_of(frames)
        run_concurrently([lambda n=name, d=df: tx.write(n, d) for name, df in tables.items()])
        stored = {name: tx.read(name) for name in tables}
        tx.write("key_checks", build.constraint_checks(stored, *_keys_of(*tables)))
        for name in staged:
            tx.drop(name)
    return store


def _keys_of(*names: str) -> tuple[list[PrimaryKey], list[ForeignKey]]:
    """The declared keys of and among the named tables."""
    pks = [pk for pk in warehouse.PRIMARY_KEYS if pk.table in names]
    fks = [fk for fk in (*warehouse.FOREIGN_KEYS, *warehouse.WIDE_FOREIGN_KEYS)
           if fk.table in names and fk.parent in names]
    return pks, fks


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension rows with their surrogate key, read from the stored tables.

    Stores the date source, the dimension, the key map and the wide table with its date key.
    """
    store = _store_checked(spark, folder, lambda f: {
        "date_source_table": f.date_source,
        "date_dimension_table": f.date_dimension,
        "date_surrogate_table": f.date_surrogate,
        "crime_weather_source_table": warehouse.attach_map(f.wide, f.date_numbered, DAY_KEY, ("date_surrogate_key",)),
    })
    keyed = store.read("date_dimension_table").join(store.read("date_surrogate_table"), list(DAY_KEY))
    return keyed.select("date_surrogate_key", *warehouse.DATE_COLUMNS)


def event_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Event dimension rows with their surrogate key, read from the stored tables.

    Stores the event source, the dimension, the key map and the wide table with its event key.
    """
    store = _store_checked(spark, folder, lambda f: {
        "crime_event_source_table": f.event_source,
        "crime_event_dimension_table": f.event_dimension,
        "crime_event_surrogate_table": f.event_surrogate,
        "crime_weather_source_table": warehouse.attach_map(f.wide, f.event_numbered, ("event_id",), ("event_surrogate_key",)),
    })
    keyed = store.read("crime_event_dimension_table").join(store.read("crime_event_surrogate_table"), ["event_id"])
    return keyed.select("event_surrogate_key", *warehouse.EVENT_COLUMNS)


def climate_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Climate dimension rows with key and index, read from the stored tables.

    Stores the dimension, the key map and the wide table with its climate key (null where the day
    has no climate row).
    """
    store = _store_checked(spark, folder, lambda f: {
        "climate_dimension_table": f.climate_dimension,
        "climate_surrogate_table": f.climate_surrogate,
        "crime_weather_source_table": warehouse.attach_map(f.wide, f.climate_keys, DAY_KEY, ("climate_surrogate_key",)),
    })
    keyed = store.read("climate_dimension_table").join(store.read("climate_surrogate_table"), list(DAY_KEY))
    return keyed.select("climate_surrogate_key", *warehouse.CLIMATE_COLUMNS)


def neighbourhood_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood dimension rows with their first-seen key, read from the stored tables.

    Stores the dimension, the key map and the wide table with its neighbourhood key.
    """
    store = _store_checked(spark, folder, lambda f: {
        "neighbourhood_dimension_table": f.neighbourhood_dimension,
        "neighbourhood_surrogate_table": f.neighbourhood_surrogate,
        "crime_weather_source_table": warehouse.attach_map(
            f.wide, f.neighbourhood_numbered, ("hood_id",), ("neighbourhood_surrogate_key",)),
    })
    keyed = store.read("neighbourhood_dimension_table").join(store.read("neighbourhood_surrogate_table"), ["hood_id"])
    return keyed.select("neighbourhood_surrogate_key", *warehouse.HOOD_COLUMNS)


def keyed_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with date and event keys; orphan keys are counted before returning."""
    f = _frames(spark, folder)
    keyed = materialize(f.keyed_wide, "keyed-wide")
    tables = {
        "crime_weather_source_table": keyed,
        "date_surrogate_table": f.date_surrogate,
        "crime_event_surrogate_table": f.event_surrogate,
    }
    for fk in warehouse.WIDE_FOREIGN_KEYS:
        n = orphan_count(tables[fk.table], tables[fk.parent], fk.columns, fk.parent_columns).collect()[0][0]
        if n:
            raise RuntimeError(f"{n} rows of the keyed wide table have no {fk.parent} row")
    return keyed


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table: four surrogate keys, day count and unrounded temperatures.

    Stores the fact with the surrogate tables it refers to and the results of its key checks, and
    returns the stored rows.
    """
    return _store_checked(spark, folder, lambda f: {
        "fact_table": f.fact,
        "date_surrogate_table": f.date_surrogate,
        "crime_event_surrogate_table": f.event_surrogate,
        "climate_surrogate_table": f.climate_surrogate,
        "neighbourhood_surrogate_table": f.neighbourhood_surrogate,
    }).read("fact_table")


def build_warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the whole warehouse (violations reported, not fatal)."""
    return build.build_warehouse(_incidents(spark, folder), _weather(spark, folder), new_store(spark), strict=False)


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three source tables and report their row counts."""
    return build.load_source_tables(_incidents(spark, folder), _weather(spark, folder), new_store(spark, "sources"))


def load_sources_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """The source tables with gap-filled daily labels."""
    return build.load_source_tables(_incidents(spark, folder), _weather(spark, folder),
                                    new_store(spark, "sources"), smoothed=True)


def _built_store(spark: SparkSession, folder: str) -> TableStore:
    store = new_store(spark)
    build.build_warehouse(_incidents(spark, folder), _weather(spark, folder), store, strict=False)
    return store


def validate_built_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and list every declared key with its violations."""
    return build.validate_warehouse(_built_store(spark, folder))


def repeated_incident_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Incident numbers on more than one raw line."""
    return incidents.repeated_event_ids(_incidents(spark, folder))


def incidents_without_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents whose day has no daily weather row."""
    clean = incidents.clean_incidents(_incidents(spark, folder))
    daily = bounded_broadcast(weather.daily_weather(_weather(spark, folder)).select(*DAY_KEY))
    return orphans(clean, daily, list(DAY_KEY))


def delete_january_2018(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then delete January 2018 from the date dimension with cascades."""
    return build.delete_dates(_built_store(spark, folder))


def delete_robberies(spark: SparkSession, folder: str) -> DataFrame:
    """Build, then delete all incidents with a robbery and recount the days they happened on."""
    store = _built_store(spark, folder)
    build.delete_events(store, F.col("crime_type") == "robbery")
    return store.read("fact_table")


def restrict_climate_delete(spark: SparkSession, folder: str) -> DataFrame:
    """After the January 2018 cascade, delete unreferenced January 2018/2019 climate rows."""
    store = _built_store(spark, folder)
    build.delete_dates(store)
    return build.delete_climate_days(store)


# -- reports --------------------------------------------------------------------------

def _daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather written once to the checkpoint folder (small, read by a broadcast)."""
    return materialize(weather.daily_weather(_weather(spark, folder)), "daily-weather")


def daily_incidents_weather(spark: SparkSession, folder: str) -> DataFrame:
    """How many incidents happened each day, and in what weather."""
    clean = incidents.clean_incidents(_incidents(spark, folder))
    return reports.daily_incidents_weather(clean, _daily(spark, folder), daily_materialized=True)


def incidents_by_weather_label(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and days per daily weather label and crime type."""
    clean = incidents.clean_incidents(_incidents(spark, folder))
    return reports.incidents_by_weather_label(clean, _daily(spark, folder), daily_materialized=True)


def neighbourhood_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per neighbourhood and year."""
    f = _frames(spark, folder)
    return reports.neighbourhood_yearly_counts(
        f.fact, warehouse.lookup_side(f.neighbourhood_numbered), warehouse.lookup_side(f.date_numbered)
    )


def temperature_band_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and days per whole-degree daily mean."""
    f = _frames(spark, folder)
    keyed = Numbered(f.climate_dimension_keyed, f.climate_keys.rows)
    return reports.temperature_band_incidents(f.fact, warehouse.lookup_side(keyed))


def approx_distinct_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct incidents per day."""
    return reports.approx_distinct_events_daily(incidents.clean_incidents(_incidents(spark, folder)))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile per station and month."""
    return weather.temperature_quantiles(_weather(spark, folder))


def incident_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incident lines the cleaning drops, with the reason; stored and read back."""
    store = new_store(spark, "quarantine")
    store.replace("incident_quarantine", incidents.incident_quarantine(_incidents(spark, folder)))
    return store.read("incident_quarantine")


def weather_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings the rollup ignores, with the reason; stored and read back."""
    store = new_store(spark, "quarantine")
    store.replace("weather_quarantine", weather.weather_quarantine(_weather(spark, folder)))
    return store.read("weather_quarantine")


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and days with and without readings per station and year."""
    return weather.weather_coverage(_weather(spark, folder))


def event_id_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Incident numbers kept in two spellings that collide when lower-cased."""
    return incidents.event_id_case_collisions(_incidents(spark, folder))


def incident_reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incidents per crime type and band of days between occurrence and report."""
    clean = incidents.clean_incidents(_incidents(spark, folder), carry=["reported_at"])
    return reports.reporting_delay_bands(clean)


def neighbourhood_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood ids of the cleaned incidents that carry more than one name."""
    return reports.neighbourhood_name_conflicts(incidents.clean_incidents(_incidents(spark, folder)))


def station_daily_weather_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day, days without a label filled from the station's nearest labelled day."""
    return weather.station_daily_weather_smoothed(_weather(spark, folder))


def event_key_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten incidents of the wide table with their date and event keys.

    The keys depend on the row alone, so only the ten rows found first meet the key maps.
    """
    f = _frames(spark, folder)
    order = [F.asc_nulls_last(c) for c in ("event_id", *[c for c in warehouse.WIDE_COLUMNS if c != "event_id"])]
    head = top_k(f.wide, order, 10)
    head = warehouse.attach_map(head, f.date_numbered, DAY_KEY, ("date_surrogate_key",))
    return warehouse.attach_map(head, f.event_numbered, ("event_id",), ("event_surrogate_key",))


def incident_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident day: incidents left without weather, the stations that reported, and why a climate key is missing."""
    clean = incidents.clean_incidents(_incidents(spark, folder))
    return reports.incident_weather_coverage(clean, weather.dedup_hourly_readings(_weather(spark, folder)))


def incident_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and days by period, neighbourhood, crime type and daily weather, with all subtotals."""
    clean = incidents.clean_incidents(_incidents(spark, folder))
    return reports.incident_cube(clean, _daily(spark, folder))


def incident_hour_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident with the weather of its hour, or of the latest measured hour before it."""
    clean = incidents.clean_incidents(_incidents(spark, folder), carry=["occurrence_hour"])
    return reports.incident_hour_weather(clean, weather.dedup_hourly_readings(_weather(spark, folder)))


def daily_incident_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of each day of 2020 and crime type, and how many the years before led to expect."""
    return forecast.daily_incident_forecast(incidents.clean_incidents(_incidents(spark, folder)), _daily(spark, folder))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build from the incidents reported before 2020, add all others, and return the stored fact."""
    lines, store = _incidents(spark, folder), new_store(spark)
    early = F.coalesce(F.col("reported_at") < F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"), F.lit(False))
    build.build_warehouse(lines.where(early), _weather(spark, folder), store, strict=False)
    refresh.refresh_warehouse(store, lines.where(~early), strict=False)
    return store.read("fact_table")


def refresh_warehouse_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build with the readings up to noon of the last month of 2019, add all others, and return the stored fact."""
    readings, store = _weather(spark, folder), new_store(spark)
    late = (F.col("year") == 2019) & (F.col("month") == 12) & (F.col("time") >= "12:00")
    early = F.coalesce(F.col("year").between(2017, 2019) & ~late, F.lit(False))
    build.build_warehouse(_incidents(spark, folder), readings.where(early), store, strict=False)
    refresh.refresh_weather(store, readings.where(~early), strict=False)
    return store.read("fact_table")


def neighbourhood_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name a neighbourhood has had with its days.

    Stores the history, and the incidents with the key of the name that held on their day.
    """
    store = new_store(spark, "history")
    clean = materialize(incidents.clean_incidents(_incidents(spark, folder)), "clean-incidents")
    with store.begin() as tx:
        periods = tx.write("neighbourhood_history_table", history.neighbourhood_history(clean))
        tx.write("crime_history_table", history.attach_history(clean, periods))
    return store.read("neighbourhood_history_table")


def incident_weather_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How many more or fewer incidents each kind of weather brings than season and weekday alone explain."""
    return reports.incident_weather_effect(incidents.clean_incidents(_incidents(spark, folder)), _daily(spark, folder))


def warehouse_keys_from_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and foreign keys of the dimensions and the fact, found from their stored rows alone.

    Measurements (``double`` columns) are not tried.  Only the keys found, a few dozen, pass the driver.
    """
    store = _store_checked(spark, folder, lambda f: {
        "date_dimension": f.date_dimension_keyed,
        "event_dimension": f.event_dimension_keyed,
        "climate_dimension": f.climate_dimension_keyed,
        "neighbourhood_dimension": f.neighbourhood_dimension_keyed,
        "fact_table": f.fact,
    })
    tables = {n: store.read(n) for n in store.names() if n != "key_checks"}
    found = discover_keys({n: df.drop(*[c for c, kind in df.dtypes if kind == "double"]) for n, df in tables.items()})
    rows = [("foreign" if k.parent else "primary", k.table, ",".join(k.columns), k.parent, k.violations) for k in found]
    return spark.createDataFrame(rows, "kind string, table_name string, key_columns string, referenced_table string, violations bigint")
