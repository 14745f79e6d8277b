"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from stellate.plans import jobs
from stellate.plans.reference_sql import BY_QUERY
from tests.conftest import assert_same_rows, sql_result

# Query name -> job.
JOBS = {
    "rename_by_position": jobs.rename_calendar_columns,
    "drop_columns": jobs.drop_descriptive_columns,
    "select_columns": jobs.event_attributes,
    "filter_in": jobs.incidents_in_years,
    "dedup_keep_first": jobs.first_incident_lines,
    "dedup_hourly_readings": jobs.first_hourly_readings,
    "lowercase_values": jobs.lowercase_incident_text,
    "map_values": jobs.month_numbers,
    "replace_values": jobs.neighbourhood_sentinels,
    "distinct_first_seen": jobs.hood_first_seen,
    "table_shape": jobs.raw_table_shapes,
    "partition_count": jobs.daily_incident_count,
    "fill_gaps_nearest": jobs.filled_temperatures,
    "sort_rows": jobs.sorted_neighbourhoods,
    "top_k": jobs.date_key_preview,
    "head_rows": jobs.first_incident_lines_preview,
    "surrogate_keys": jobs.station_day_keys,
    "surrogate_keys_first_seen": jobs.location_type_keys,
    "row_index": jobs.daily_weather_index,
    "fill_null": jobs.hourly_label_filled,
    "cast_columns": jobs.in_range_integer_fields,
    "round_half_even": jobs.daily_mean_rounded,
    "truncate_to_int": jobs.daily_extremes_truncated,
    "lookup_surrogate_key": jobs.wide_with_climate_key,
    "inner_join_on": jobs.incidents_with_date_key,
    "inner_join_using": jobs.date_key_join,
    "rollup_daily": jobs.station_daily_weather,
    "group_min_non_null_keys": jobs.least_mean_per_group,
    "distinct_rows": jobs.hood_name_pairs,
    "table_scan": jobs.whole_weather_table,
    "write_replace": jobs.replace_crime_source,
    "write_append": jobs.append_weather_twice,
    "create_table_as": jobs.create_date_source,
    "insert_select": jobs.insert_date_surrogates,
    "swap_table": jobs.swap_wide_table,
    "jdbc_roundtrip": jobs.jdbc_daily_weather,
    "clean_incidents": jobs.cleaned_incidents,
    "daily_weather": jobs.city_daily_weather,
    "incident_weather": jobs.wide_incident_weather,
    "date_dimension": jobs.date_dimension,
    "event_dimension": jobs.event_dimension,
    "climate_dimension": jobs.climate_dimension,
    "neighbourhood_dimension": jobs.neighbourhood_dimension,
    "keyed_wide_table": jobs.keyed_wide_table,
    "fact_table": jobs.fact_table,
    "primary_key_violations": jobs.repeated_incident_numbers,
    "foreign_key_orphans": jobs.incidents_without_weather,
    "daily_incidents_weather": jobs.daily_incidents_weather,
    "incidents_by_weather_label": jobs.incidents_by_weather_label,
    "neighbourhood_yearly_counts": jobs.neighbourhood_yearly_counts,
    "temperature_band_incidents": jobs.temperature_band_incidents,
    "incident_quarantine": jobs.incident_quarantine,
    "weather_quarantine": jobs.weather_quarantine,
    "weather_coverage": jobs.weather_coverage,
    "event_id_case_collisions": jobs.event_id_case_collisions,
    "incident_reporting_delay": jobs.incident_reporting_delay,
    "neighbourhood_name_conflicts": jobs.neighbourhood_name_conflicts,
    "station_daily_weather_smoothed": jobs.station_daily_weather_smoothed,
    "neighbourhood_history": jobs.neighbourhood_history,
    "incident_weather_effect": jobs.incident_weather_effect,
}


def test_every_reference_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(JOBS[name](spark, folder), sql_result(folder, BY_QUERY[name]))


# Jobs over raw lines only; they must match on tables with nulls, repeated rows and keys.
RAW_LINE_JOBS = [
    "rename_by_position", "drop_columns", "select_columns", "filter_in", "dedup_keep_first",
    "dedup_hourly_readings", "lowercase_values", "map_values", "replace_values", "distinct_first_seen",
    "table_shape", "fill_gaps_nearest", "head_rows", "surrogate_keys", "surrogate_keys_first_seen",
    "row_index", "fill_null", "round_half_even", "truncate_to_int", "rollup_daily", "distinct_rows",
    "table_scan", "daily_weather", "primary_key_violations", "incident_quarantine",
    "weather_quarantine", "weather_coverage", "event_id_case_collisions",
]


@pytest.fixture(scope="module")
def odd_folder(data_root):
    import os

    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.mark.parametrize("name", RAW_LINE_JOBS)
def test_raw_line_jobs_on_odd_tables(spark, odd_folder, name):
    assert_same_rows(JOBS[name](spark, odd_folder), sql_result(odd_folder, BY_QUERY[name]))


def test_cleaning_fails_on_kept_line_without_month(spark, odd_folder):
    counts = sql_result(odd_folder, "WITH " + BY_QUERY["dedup_keep_first"][5:].split(" SELECT * FROM first_lines")[0]
                        + " SELECT count(*) AS n FROM first_lines WHERE occurrence_year BETWEEN 2017 AND 2020"
                        " AND occurrence_month IS NULL")
    assert int(counts.n[0]) > 0
    with pytest.raises(Exception, match="month"):
        JOBS["clean_incidents"](spark, odd_folder).collect()
