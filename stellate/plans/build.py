"""Building, validating and maintaining the stored warehouse.

``build_warehouse`` writes all tables inside one store transaction: the daily weather
and the wide staging table are written first (they are the lineage cuts the other
tables read), then the dimensions, surrogate maps and the fact.  Keys are validated on
the written tables before the transaction commits; strict mode aborts on any violation,
deleting what the run wrote, so nothing becomes visible.  A run that stops at any point
leaves no visible change, and rerunning on the same input publishes the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stellate.operators import (
    ForeignKey,
    PrimaryKey,
    bounded_broadcast,
    cascade_delete,
    fingerprint,
    orphan_counts,
    partition_count,
    primary_key_violation_count,
    restrict_delete,
)
from stellate.plans import incidents, weather
from stellate.plans.incidents import clean_incidents
from stellate.plans.warehouse import (
    FACT_COLUMNS,
    FOREIGN_KEYS,
    INCIDENT_TABLES,
    MONTH,
    PRIMARY_KEYS,
    STAGING_TABLES,
    STORED_TABLES,
    WarehouseFrames,
    incident_weather,
    month_number_of_day,
)
from stellate.plans.weather import first_readings
from stellate.session import run_concurrently
from stellate.sources.files import read_csv_exports
from stellate.sources.store import TableStore, Transaction

CONSTRAINT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("constraint_type", StringType()),
    StructField("key_columns", StringType()),
    StructField("referenced_table", StringType()),
    StructField("violations", LongType()),
])

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("pk_violations", LongType()),
    StructField("fk_violations", LongType()),
])

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


FACT = "fact_table"
# Incident numbers, as spelled in the exports, of all lines loaded so far, dropped ones included.
SEEN_TABLE = "_incident_numbers_seen"
# The first reading of every station hour loaded so far, in parts by month.
READINGS_TABLE = "_first_readings"


class WarehouseIntegrityError(RuntimeError):
    """Raised in strict mode when a key check fails; nothing has been published."""


def constraint_checks(
    tables: Mapping[str, DataFrame],
    primary_keys: Sequence[PrimaryKey] = PRIMARY_KEYS,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """One row per declared key with its violation count, as a single union of aggregates."""
    parts = []
    for pk in primary_keys:
        parts.append(primary_key_violation_count(tables[pk.table], pk.columns).select(
            F.lit(pk.table).alias("table_name"), F.lit("PRIMARY KEY").alias("constraint_type"),
            F.lit(",".join(pk.columns)).alias("key_columns"),
            F.lit(None).cast("string").alias("referenced_table"), "violations",
        ))
    for name in dict.fromkeys(fk.table for fk in foreign_keys):
        own = [fk for fk in foreign_keys if fk.table == name]
        counts = orphan_counts(tables[name], [(fk.columns, tables[fk.parent], fk.parent_columns) for fk in own])
        rows = F.explode(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit("FOREIGN KEY").alias("constraint_type"), F.lit(",".join(fk.columns)).alias("key_columns"),
            F.lit(fk.parent).alias("referenced_table"), F.col(f"_{n}").alias("violations")) for n, fk in enumerate(own)]))
        parts.append(counts.select(rows.alias("_row")).select("_row.*"))
    if not parts:
        return tables[next(iter(tables))].sparkSession.createDataFrame([], CONSTRAINT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checked_report(tx: Transaction, strict: bool) -> list[tuple]:
    """Rows of ``REPORT_SCHEMA`` for the stored tables; in strict mode a key violation is an error.

    Row counts come from the writes, so the fact is read once for its primary and once for its foreign keys.
    """
    broken = {(name, kind): 0 for name in STORED_TABLES for kind in ("PRIMARY KEY", "FOREIGN KEY")}
    for r in constraint_checks({name: tx.read(name) for name in STORED_TABLES}).collect():
        broken[r.table_name, r.constraint_type] += r.violations
    rows = [(name, tx.row_count(name), broken[name, "PRIMARY KEY"], broken[name, "FOREIGN KEY"]) for name in STORED_TABLES]
    bad = [r for r in rows if r[2] or r[3]]
    if strict and bad:
        raise WarehouseIntegrityError("key violations: " + ", ".join(f"{r[0]} (pk {r[2]}, fk {r[3]})" for r in bad))
    return rows


def write_fact(tx: Transaction, fact: DataFrame) -> DataFrame:
    """Store the fact in parts by month, looking up the months of its date keys if it comes without."""
    if MONTH not in fact.columns:
        months = bounded_broadcast(tx.read("date_surrogate_table").select("date_surrogate_key", month_number_of_day()), materialize=False)
        fact = fact.join(months, "date_surrogate_key", "left").select(*FACT_COLUMNS, MONTH)
    return tx.write(FACT, fact, by=MONTH)


def build_warehouse(
    incidents: DataFrame,
    weather: DataFrame,
    store: TableStore,
    strict: bool = True,
    smoothed: bool = False,
    on_table_written: Callable[[str], None] | None = None,
    keep_unchanged: bool = False,
    layout_checked: bool = False,
) -> DataFrame:
    """Build and publish the thirteen warehouse tables; returns the per-table report.

    ``on_table_written`` is called with each table name after it is written (for
    progress reporting).  See the module docstring for the failure behaviour.

    Beside the tables the store keeps what adding rows later needs: the incident numbers of all lines,
    and the first reading of every station hour (not with ``smoothed`` labels, which hang on other days).

    With ``keep_unchanged`` each input is read once more for its ``fingerprint``, and tables that an
    earlier such build made from the same rows stay as they are.  ``layout_checked`` is that of ``first_readings``.
    """
    spark = incidents.sparkSession
    origins = _origins(incidents, weather, smoothed) if keep_unchanged else {}
    with store.begin() as tx:
        kept = {name for name in origins if tx.origin(name) == origins[name]}
        written: dict[str, DataFrame] = {}

        def materialize(name: str, df: DataFrame) -> DataFrame:
            written[name] = write_fact(tx, frames.fact_by_month) if name == FACT else tx.write(name, df)
            if on_table_written:
                on_table_written(name)
            return written[name]

        readings = None
        if "weather_source_table" not in kept:
            tx.drop(READINGS_TABLE)
            readings = None if smoothed else tx.write(READINGS_TABLE, first_readings(weather, layout_checked).withColumn(MONTH, month_number_of_day()), by=MONTH)
        frames = WarehouseFrames(incidents, weather, smoothed=smoothed, materialize=materialize, readings=readings)
        if "weather_source_table" in kept:
            frames.daily_weather = tx.read("weather_source_table")
        if kept >= set(INCIDENT_TABLES):
            frames.take_incidents(tx.read, tx.row_count)
        if len(kept) < len(STORED_TABLES):
            # The four key maps are independent; number them side by side, then write every
            # table that is not yet stored, also side by side.
            frames.prepare_keys()
            pending = [(name, df) for name, df in frames.tables().items() if name not in written and name not in kept]
            run_concurrently([lambda: tx.write(SEEN_TABLE, incidents.select("event_id").distinct()),
                              *[lambda n=name, d=df: materialize(n, d) for name, df in pending]])
        for name, origin in origins.items():
            tx.note_origin(name, origin)
        for name in STAGING_TABLES:
            tx.drop(name)
        rows = checked_report(tx, strict)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _origins(incidents: DataFrame, weather: DataFrame, smoothed: bool) -> dict[str, str]:
    """What each stored table is made from, as fingerprints of the input tables that decide its rows."""
    crimes, readings = run_concurrently([lambda: fingerprint(incidents), lambda: fingerprint(weather)])
    readings += " smoothed" if smoothed else ""
    return {name: crimes if name in INCIDENT_TABLES else readings if name == "weather_source_table" else f"{crimes} {readings}"
            for name in STORED_TABLES}


def rebuild_warehouse(incidents: DataFrame, weather: DataFrame, store: TableStore, strict: bool = True) -> DataFrame:
    """Build again, computing only tables whose input has changed: ``table_name``, ``row_count`` and ``written``."""
    names: list[str] = []
    report = build_warehouse(incidents, weather, store, strict=strict, on_table_written=names.append, keep_unchanged=True)
    return report.select("table_name", "row_count", F.col("table_name").isin(names).alias("written"))


def build_warehouse_from_csv(
    spark: SparkSession, incident_files: str, weather_files: str, store: TableStore, strict: bool = True
) -> DataFrame:
    """``build_warehouse`` straight from folders of incident exports and hourly station files.

    File order is file name, then line.  A file that lacks a header fails the build before it writes.
    Only the columns that the tables are made from are converted.
    """
    crimes = read_csv_exports(spark, incident_files, StructType.fromDDL(incidents.EXPORT_SCHEMA), columns=incidents.RAW_COLUMNS)
    readings = read_csv_exports(spark, weather_files, StructType.fromDDL(weather.EXPORT_SCHEMA),
                                columns=[*weather.HOUR_KEY, *weather.READING_COLUMNS])
    return build_warehouse(crimes, readings, store, strict=strict, layout_checked=True)


def validate_warehouse(store: TableStore) -> DataFrame:
    """Every declared primary and foreign key of the stored warehouse with its violations."""
    tables = {name: store.read(name) for name in STORED_TABLES}
    rows = constraint_checks(tables).collect()
    return store.spark.createDataFrame([tuple(r) for r in rows], CONSTRAINT_SCHEMA)


def load_source_tables(incidents: DataFrame, weather: DataFrame, store: TableStore, smoothed: bool = False) -> DataFrame:
    """First build stage: store the cleaned incidents, daily weather and their join.

    Each table is replaced, so a rerun does not double the weather rows.
    """
    spark = incidents.sparkSession
    with store.begin() as tx:
        frames = WarehouseFrames(incidents, weather, smoothed=smoothed,
                                 materialize=lambda name, df: tx.write(name, df))
        clean = tx.write("crime_source_table", clean_incidents(incidents))
        tx.write("crime_weather_source_table", incident_weather(clean, frames.daily_weather, True))
        names = ["crime_source_table", "weather_source_table", "crime_weather_source_table"]
        counts = {r.table_name: r.row_count for r in row_counts({n: tx.read(n) for n in names}).collect()}
    return spark.createDataFrame([(n, int(counts[n])) for n in names], COUNT_SCHEMA)


def _day_in(months: Sequence[tuple[int, int]]):
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def delete_dates(store: TableStore, months: Sequence[tuple[int, int]] = ((2018, 1),)) -> DataFrame:
    """Delete the date dimension rows of the given (year, month)s and cascade.

    Date surrogate rows of those days go, then fact rows with those date keys; every
    other table keeps its rows and stored day counts are not recomputed.  The reduced
    tables are checked for orphans on the cascading keys before they are published.  Returns
    ``(table_name, rows_before, rows_after)`` for the date chain, the fact and the event
    surrogate map.
    """
    spark = store.spark
    names = ["date_dimension_table", "date_surrogate_table", "fact_table", "crime_event_surrogate_table"]
    with store.begin() as tx:
        tables = {name: tx.read(name) for name in STORED_TABLES}
        before = {r.table_name: r.row_count for r in row_counts({n: tables[n] for n in names}).collect()}
        after_tables = cascade_delete(tables, FOREIGN_KEYS, "date_dimension_table", _day_in(months))
        changed = ["date_dimension_table", "date_surrogate_table", "fact_table"]
        for name in changed[:2]:
            tx.write(name, after_tables[name])
        write_fact(tx, after_tables[FACT])
        reduced = _without_orphans(tx, changed)
        after = {r.table_name: r.row_count for r in row_counts({n: reduced[n] for n in names}).collect()}
    schema = "table_name string, rows_before bigint, rows_after bigint"
    return spark.createDataFrame([(n, int(before[n]), int(after[n])) for n in names], schema)


def _without_orphans(tx: Transaction, changed: Sequence[str]) -> dict[str, DataFrame]:
    """The stored tables, after checking that a cascade left no orphans in the ``changed`` ones."""
    tables = {name: tx.read(name) for name in STORED_TABLES}
    cascading = [fk for fk in FOREIGN_KEYS if fk.on_delete == "cascade" and fk.table in changed]
    left_over = [r for r in constraint_checks(tables, (), cascading).collect() if r.violations]
    if left_over:
        raise WarehouseIntegrityError(f"cascade left orphans: {[tuple(r) for r in left_over]}")
    return tables


def recount_days(fact: DataFrame) -> DataFrame:
    """The fact with ``crime_number`` set to the number of its rows that share the row's date key."""
    return partition_count(fact.drop("crime_number"), ["date_surrogate_key"], "crime_number", "date_surrogate_key").select(*FACT_COLUMNS)


def delete_events(store: TableStore, condition: Column) -> None:
    """Delete the incidents that have an event dimension row matching ``condition``, and recount their days.

    All dimension rows of such an incident go, then its surrogate and fact rows.  The daily counts
    of the remaining fact rows are computed anew; keys and all other tables stay as they are.
    """
    dimension, surrogate, fact = "crime_event_dimension_table", "crime_event_surrogate_table", "fact_table"
    with store.begin() as tx:
        tables = {name: tx.read(name) for name in STORED_TABLES}
        doomed = tables[dimension].where(condition).select("event_id", F.lit(True).alias("_doomed")).distinct()
        marked = tables[dimension].join(doomed, "event_id", "left")
        after = cascade_delete({**tables, dimension: marked}, FOREIGN_KEYS, dimension, F.col("_doomed"))
        tx.write(dimension, after[dimension].select(*tables[dimension].columns))
        tx.write(surrogate, after[surrogate])
        tx.write(f"{fact}__staging", after[fact])
        write_fact(tx, recount_days(tx.read(f"{fact}__staging")))
        tx.drop(f"{fact}__staging")
        _without_orphans(tx, [surrogate, fact])


def delete_climate_days(store: TableStore, months: Sequence[tuple[int, int]] = ((2018, 1), (2019, 1))) -> DataFrame:
    """Request deleting climate surrogate rows of the given months under the fact's restricting key.

    Rows still referenced by fact rows are refused and stay; the others are deleted.
    Returns one decision row per requested row.
    """
    spark = store.spark
    with store.begin() as tx:
        decisions, kept = restrict_delete(
            tx.read("climate_surrogate_table"), _day_in(months), tx.read("fact_table"),
            ["climate_surrogate_key"], ["climate_surrogate_key"], references="fact_rows",
        )
        rows = decisions.select("climate_surrogate_key", "year", "month", "day", "fact_rows", "blocked").collect()
        tx.write("climate_surrogate_table", kept)
    schema = "climate_surrogate_key bigint, year int, month int, day int, fact_rows bigint, blocked boolean"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def swap_without_columns(tx: Transaction, name: str, columns: Sequence[str]) -> DataFrame:
    """Replace table ``name`` by itself minus ``columns`` through a staging copy.

    Unknown column names are refused.  The staging copy is renamed over the table, so no
    staging table is left.
    """
    current = tx.read(name)
    unknown = [c for c in columns if c not in current.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns of {name}: {unknown}")
    staging = f"{name}__staging"
    tx.write(staging, current.drop(*columns))
    tx.rename(staging, name)
    return tx.read(name)
