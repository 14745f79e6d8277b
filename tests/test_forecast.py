"""The daily forecast: better than a constant, complete, and blind to the year it predicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellate.plans import forecast, jobs
from stellate.plans.incidents import clean_incidents
from stellate.plans.weather import daily_weather
from tests.rows import incidents_df, weather_df


@pytest.mark.parametrize(("scale", "most"), [("sf0.001", 1.1), ("sf0.1", 0.95)])
def test_forecast_beats_a_constant(spark, data_root, scale, most):
    folder = f"{data_root}/{scale}"
    rows = jobs.daily_incident_forecast(spark, folder).toPandas()
    assert len(rows) == 366 * rows.crime_type.nunique() and (rows.predicted >= 0).all()
    clean = jobs.cleaned_incidents(spark, folder)
    past = {r.crime_type: r.n / 1095 for r in clean.where("year < 2020").groupBy("crime_type").agg(F.count("*").alias("n")).collect()}
    assert rows.incidents.sum() == clean.where("year = 2020").count()
    constant = rows.crime_type.map(past).fillna(0)
    assert ((rows.predicted - rows.incidents) ** 2).mean() <= most * ((constant - rows.incidents) ** 2).mean()


def test_incidents_of_the_predicted_year_change_no_expectation(spark):
    # Made up for the test; one type is new in the predicted year, one has no name.
    past = [("GO-1", "Shop", 2018, "May", 3, 123, "Thursday", "Theft", "5", "Gamma"),
            ("GO-2", "Shop", 2019, "May", 3, 123, "Friday", None, "5", "Gamma")]
    new = [(f"GO-{n}", "Shop", 2020, "May", 3, 124, "Sunday", kind, "5", "Gamma") for n, kind in enumerate(("Theft", "Theft", "Fraud"), 3)]
    daily = daily_weather(weather_df(spark))

    def predict(rows):
        found = forecast.daily_incident_forecast(clean_incidents(incidents_df(spark, rows)), daily).collect()
        return {(r.crime_type, r.month, r.day): (r.incidents, r.predicted) for r in found}

    before, after = predict(past), predict(past + new)
    assert len(before) == 2 * 366 and len(after) == 3 * 366
    assert all(after[key][1] == pytest.approx(value[1]) for key, value in before.items())
    assert after["theft", 5, 3][0] == 2 and after["fraud", 5, 3] == (1, 0.0) and before[None, 5, 3][1] > 0
