"""Reports over cleaned incidents and hourly readings, against DuckDB or hand-worked rows (all rows are made up for the tests)."""

import duckdb
from pyspark.sql import functions as F

from stellate.operators import latest_known
from stellate.plans import jobs, reports, weather
from stellate.plans.incidents import clean_incidents
from tests.conftest import assert_same_rows
from tests.rows import incidents_df, weather_df

CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(hood_id) = 0 THEN 'hood_id' END, CASE WHEN grouping(crime_type) = 0 THEN 'crime_type' END,
                 CASE WHEN grouping(weather) = 0 THEN 'weather' END) AS kept_columns,
       year, month, hood_id, crime_type, weather, count(*) AS incidents, count(DISTINCT (y, m, day)) AS days
FROM (SELECT *, year AS y, month AS m FROM wide)
GROUP BY GROUPING SETS ((year, month), (year), ()), CUBE (hood_id, crime_type, weather)
"""


def test_the_cube_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wide = jobs.wide_incident_weather(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("wide", wide)
    cube = jobs.incident_cube(spark, folder)
    assert_same_rows(cube, con.execute(CUBE_SQL).df())
    assert cube.select("kept_columns").distinct().count() == 24


def test_latest_known_equals_a_scan(spark):
    known = [(1, "a"), (5, "b"), (6, "c"), (31, "d")]
    found = latest_known(spark.range(40).select((F.col("id") - 2).alias("at")), spark.createDataFrame(known, "at long, v string"), "at", block=10)
    expected = {at: max([k for k in known if k[0] <= at], default=None) for at in range(-2, 38)}
    assert {r["at"]: r.latest and tuple(r.latest) for r in found.collect()} == expected


def test_incidents_take_the_latest_measured_hour(spark):
    readings = weather.dedup_hourly_readings(weather_df(spark))
    clean = clean_incidents(incidents_df(spark).withColumn(
        "occurrence_hour", F.when(F.col("event_id") == "GO-1", 0).when(F.col("event_id") != "GO-5", 12)), carry=["occurrence_hour"])
    got = {r.event_id: (r.hour, r.temperature, r.weather, r.age_hours) for r in reports.incident_hour_weather(clean, readings).collect()}
    # The reading of 02:00 on the second day has no temperature, so that hour does not count as measured.
    assert got == {"go-1": (0, -3.5, "fog", 0), "go-3": (12, -1.5, "normal", 11),
                   "go-4": (12, 1.75, "snow", 11), "go-5": (None, None, None, None)}


def test_coverage_tells_why_a_climate_key_is_missing(spark):
    clean = clean_incidents(incidents_df(spark))
    readings = weather.dedup_hourly_readings(weather_df(spark).withColumn("temp_c", F.expr("if(day = 2, null, temp_c)")))
    got = {r.day: tuple(r)[3:] for r in reports.incident_weather_coverage(clean, readings).collect()}
    assert got == {1: (2, 0, ["6000001"], 1, None), 2: (1, 0, ["6000001"], 0, "no_temperature"), 3: (1, 1, [], 0, "no_reading")}


def test_the_event_preview_has_the_smallest_ids_with_their_keys(spark, data_root):
    folder = f"{data_root}/sf0.001"
    preview = jobs.event_key_preview(spark, folder).collect()
    keys = {r.event_id: r.event_surrogate_key for r in jobs.event_dimension(spark, folder).collect()}
    assert [r.position for r in preview] == list(range(1, 11))
    assert [r.event_id for r in preview] == sorted(r.event_id for r in jobs.cleaned_incidents(spark, folder).collect())[:10]
    assert all(keys[r.event_id] == r.event_surrogate_key and r.date_surrogate_key for r in preview)


def test_dimensions_store_the_wide_table_with_their_key(spark, data_root, monkeypatch):
    stores = []
    new_store = jobs.new_store
    monkeypatch.setattr(jobs, "new_store", lambda *a: stores.append(new_store(*a)) or stores[-1])
    for job, key in [(jobs.date_dimension, "date_surrogate_key"), (jobs.event_dimension, "event_surrogate_key"),
                     (jobs.climate_dimension, "climate_surrogate_key"), (jobs.neighbourhood_dimension, "neighbourhood_surrogate_key")]:
        assert key in job(spark, f"{data_root}/sf0.001").columns
        wide = stores[-1].read("crime_weather_source_table")
        assert wide.columns[-1] == key and (key.startswith("climate") or wide.where(F.col(key).isNull()).isEmpty())
        assert stores[-1].exists("key_checks") and not any(name.endswith("__staging") for name in stores[-1].names())
        assert stores[-1].unreferenced_folders() == []
