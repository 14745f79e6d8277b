"""The hand-worked warehouse: cleaning, daily weather, dimensions, fact and deletes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellate.operators import DeleteRestricted, cascade_delete
from stellate.plans import incidents, weather
from stellate.plans.warehouse import FOREIGN_KEYS, WarehouseFrames
from stellate.session import run_concurrently
from tests.rows import incidents_df, weather_df


@pytest.fixture(scope="module")
def frames(spark):
    return WarehouseFrames(incidents_df(spark), weather_df(spark))


def test_cleaning_keeps_first_lines_in_range(spark):
    clean = incidents.clean_incidents(incidents_df(spark))
    got = sorted((r.event_id, r.crime_type, r.hood_id, r.neighbourhood_name) for r in clean.collect())
    # GO-2's first line is out of range, so the incident disappears entirely.
    assert got == [("go-1", "assault", 2, "beta"), ("go-3", "robbery", 0, "random"),
                   ("go-4", "theft", 1, "alpha"), ("go-5", "assault", 2, "beta")]


def test_two_spellings_both_survive(spark):
    rows = [("GO-9", "Shop", 2018, "May", 3, 123, "Thursday", "Theft", "5", "Gamma"),
            ("go-9", "Shop", 2018, "May", 3, 123, "Thursday", "Assault", "5", "Gamma")]
    clean = incidents.clean_incidents(incidents_df(spark, rows))
    assert [r.event_id for r in clean.collect()] == ["go-9", "go-9"]
    collisions = incidents.event_id_case_collisions(incidents_df(spark, rows)).collect()
    assert [(r.event_id, r.spellings, r.same_attributes) for r in collisions] == [("go-9", 2, False)]


@pytest.mark.parametrize("bad", [
    ("GO-7", "Shop", 2018, "Jan", 3, 3, "Wednesday", "Theft", "5", "Gamma"),
    ("GO-7", "Shop", 2018, "January", None, 3, "Wednesday", "Theft", "5", "Gamma"),
    ("GO-7", "Shop", 2018, "January", 3, 3, "Wednesday", "Theft", "x", "Gamma"),
])
def test_uncastable_kept_row_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        incidents.clean_incidents(incidents_df(spark, [bad])).collect()


def test_daily_weather_labels_and_means(spark):
    daily = {(r.day): r for r in weather.daily_weather(weather_df(spark)).collect()}
    assert (daily[1].temperature_mean, daily[1].temperature_min, daily[1].temperature_max) == (-2.5, -3.5, -1.5)
    assert daily[1].weather == "normal"
    assert daily[2].temperature_mean == pytest.approx(1.625) and daily[2].weather == "snow"
    assert daily[4].weather == "normal"
    smoothed = {r.day: r.weather for r in weather.daily_weather_smoothed(weather_df(spark)).collect()}
    assert smoothed == {1: "fog", 2: "snow", 4: "snow"}


def test_daily_weather_rejects_missing_descriptive_column(spark):
    with pytest.raises(ValueError):
        weather.daily_weather(weather_df(spark).drop("hmdx_flag"))


def test_climate_dimension_rounding(frames):
    rows = {r.day: r for r in frames.climate_dimension_keyed.collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].temperature_mean, rows[1].temperature_min, rows[1].temperature_max) == (-2, -3, -1)
    assert (rows[2].temperature_mean, rows[2].temperature_min, rows[2].temperature_max) == (2, 1, 1)
    assert (rows[1]["climate_surrogate_key"], rows[1]["index"]) == (1, 0)


def test_fact_matches_hand_worked_rows(frames):
    got = sorted(tuple(r) for r in frames.fact.collect())
    assert got == [
        (1, 1, 1, 1, 2, -2.5, -3.5, -1.5),
        (1, 2, 1, 2, 2, -2.5, -3.5, -1.5),
        (2, 3, 2, 3, 1, 1.625, 1.5, 1.75),
        (3, 4, None, 1, 1, None, None, None),
    ]


def test_cascade_and_restrict(frames):
    tables = frames.tables()
    after = cascade_delete(tables, FOREIGN_KEYS, "date_dimension_table",
                           (F.col("year") == 2017) & (F.col("month") == 1) & (F.col("day") == 1))
    assert after["date_surrogate_table"].count() == 2
    assert after["fact_table"].count() == 2
    assert after["crime_event_surrogate_table"].count() == 4
    with pytest.raises(DeleteRestricted):
        cascade_delete(tables, FOREIGN_KEYS, "neighbourhood_dimension_table", F.col("hood_id") == 2)


class _Stop(RuntimeError):
    pass


def test_only_repeated_incidents_are_made_distinct(spark):
    shop = ("Shop", 2018, "May", 3, 123, "Thursday")
    rows = [("GO-7", *shop, "Theft", "5", "Gamma"), ("GO-8", *shop, "Theft", "5", "Gamma"), ("go-8", *shop, "Theft", "5", "Gamma"),
            ("GO-9", *shop, "Theft", "5", "Gamma"), ("go-9", *shop, "Assault", "5", "Gamma"), (None, *shop, "Theft", "5", "Gamma")]
    dimension = WarehouseFrames(incidents_df(spark, rows), weather_df(spark)).event_dimension
    got = sorted((r.event_id or "", r.crime_type) for r in dimension.collect())
    assert got == [("", "theft"), ("go-7", "theft"), ("go-8", "theft"), ("go-9", "assault"), ("go-9", "theft")]
    assert "LeftAnti" in dimension._jdf.queryExecution().executedPlan().toString()


def test_no_further_step_begins_after_one_has_failed():
    begun = []

    def fail():
        begun.append("failing")
        raise ValueError("a step failed")

    with pytest.raises(ValueError, match="a step failed"):
        run_concurrently([fail, lambda: begun.append("later")], max_workers=1)
    assert begun == ["failing"]
