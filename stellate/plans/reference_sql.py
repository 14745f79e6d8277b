"""Reference SQL (DuckDB dialect) stating what the jobs compute, used to test them.

Each constant is one statement over the raw tables registered as views under their own
names (``incident_reports``, ``weather_hourly``, ``climate_export_lines``).  The shared
``WITH`` parts spell out the cleaning and the daily rollup once.  Means are computed from
exact decimal sums as the jobs do, so both sides give the same doubles.
"""

_MONTH_CASE = """CASE lower({c})
    WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
    WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
    WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
  END"""

FIRST_INCIDENT_LINES_CTE = """first_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file, line_number) AS rn
    FROM incident_reports) WHERE rn = 1
)"""

CLEAN_INCIDENTS_CTE = FIRST_INCIDENT_LINES_CTE + """,
clean_ordered AS (
  SELECT lower(event_id) AS event_id, lower(location_type) AS location_type,
         CAST(occurrence_year AS INTEGER) AS year,
         CAST(""" + _MONTH_CASE.format(c="occurrence_month") + """ AS INTEGER) AS month,
         CAST(occurrence_day AS INTEGER) AS day, CAST(day_of_year AS INTEGER) AS day_of_year,
         lower(day_of_week) AS day_of_week, lower(crime_type) AS crime_type,
         CAST(CASE WHEN hood_id = 'NSA' THEN '0' ELSE hood_id END AS INTEGER) AS hood_id,
         CASE WHEN lower(neighbourhood_name) = 'nsa' THEN 'random' ELSE lower(neighbourhood_name) END
           AS neighbourhood_name,
         source_file, line_number
  FROM first_lines WHERE occurrence_year IN (2017, 2018, 2019, 2020)
),
clean AS (SELECT * EXCLUDE (source_file, line_number) FROM clean_ordered)"""

FIRST_HOURS_CTE = """hours AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY climate_id, year, month, day, time
                                 ORDER BY source_file, line_number) AS rn
    FROM weather_hourly) WHERE rn = 1
)"""

_EXACT_MEAN = ("CASE WHEN count(temp_c) > 0 THEN CAST(sum(CAST(temp_c AS DECIMAL(24, 6))) AS DOUBLE)"
               " / CAST(count(temp_c) AS DOUBLE) END")

DAILY_WEATHER_CTE = FIRST_HOURS_CTE + """,
daily AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
         """ + _EXACT_MEAN + """ AS temperature_mean,
         min(temp_c) AS temperature_min, max(temp_c) AS temperature_max,
         max(coalesce(lower(weather), 'normal')) AS weather
  FROM hours GROUP BY year, month, day
)"""

WIDE_CTE = CLEAN_INCIDENTS_CTE + ",\n" + DAILY_WEATHER_CTE + """,
wide_ordered AS (
  SELECT c.event_id, c.location_type, c.year, c.month, c.day, c.day_of_year, c.day_of_week,
         c.crime_type, c.hood_id, c.neighbourhood_name,
         d.temperature_mean, d.temperature_min, d.temperature_max, d.weather,
         c.source_file, c.line_number
  FROM clean_ordered c LEFT JOIN daily d ON c.year = d.year AND c.month = d.month AND c.day = d.day
),
wide AS (SELECT * EXCLUDE (source_file, line_number) FROM wide_ordered)"""

DIMENSIONS_CTE = WIDE_CTE + """,
date_map AS (
  SELECT dense_rank() OVER (ORDER BY year, month, day) AS date_surrogate_key, year, month, day
  FROM (SELECT DISTINCT year, month, day FROM wide)
),
event_map AS (
  SELECT dense_rank() OVER (ORDER BY event_id) AS event_surrogate_key, event_id
  FROM (SELECT DISTINCT event_id FROM wide)
),
climate_numbered AS (
  SELECT row_number() OVER (ORDER BY year, month, day, temperature_min, temperature_max, weather)
           AS climate_surrogate_key, *
  FROM (SELECT year, month, day, temperature_min, temperature_max, weather,
               min(temperature_mean) AS temperature_mean
        FROM wide
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND temperature_min IS NOT NULL
          AND temperature_max IS NOT NULL AND weather IS NOT NULL
        GROUP BY ALL)
),
climate_map AS (SELECT climate_surrogate_key, year, month, day FROM climate_numbered),
hood_map AS (
  SELECT row_number() OVER (ORDER BY source_file, line_number, hood_id) AS neighbourhood_surrogate_key, hood_id
  FROM (SELECT hood_id, source_file, line_number,
               row_number() OVER (PARTITION BY hood_id ORDER BY source_file, line_number) AS rn
        FROM wide_ordered) WHERE rn = 1
),
fact AS (
  SELECT dm.date_surrogate_key, em.event_surrogate_key, cm.climate_surrogate_key, hm.neighbourhood_surrogate_key,
         count(dm.date_surrogate_key) OVER (PARTITION BY dm.date_surrogate_key) AS crime_number,
         w.temperature_mean, w.temperature_min, w.temperature_max
  FROM wide w
  LEFT JOIN date_map dm ON w.year = dm.year AND w.month = dm.month AND w.day = dm.day
  LEFT JOIN event_map em ON w.event_id = em.event_id
  LEFT JOIN climate_map cm ON w.year = cm.year AND w.month = cm.month AND w.day = cm.day
  LEFT JOIN hood_map hm ON w.hood_id = hm.hood_id
)"""

INCIDENT_COLUMNS = """event_id, location_type, occurrence_year, occurrence_month, occurrence_day, day_of_year,
  day_of_week, crime_type, hood_id, neighbourhood_name, offence, ucr_code, premises_type, occurrence_hour,
  reported_at, division, longitude, latitude, source_file, line_number"""

CALENDAR_RENAMED_SQL = """SELECT event_id, location_type, occurrence_year AS year, occurrence_month AS month,
  occurrence_day AS day, day_of_year, day_of_week, crime_type, hood_id, neighbourhood_name, offence, ucr_code,
  premises_type, occurrence_hour, reported_at, division, longitude, latitude, source_file, line_number
FROM incident_reports"""

READINGS_WITHOUT_DESCRIPTIVE_SQL = (
    "SELECT year, month, day, time, temp_c, weather, source_file, line_number FROM weather_hourly"
)

EVENT_ATTRIBUTES_SQL = """SELECT event_id, crime_type, occurrence_year, occurrence_month, occurrence_day,
  day_of_year, day_of_week, location_type FROM incident_reports"""

INCIDENTS_IN_YEARS_SQL = "SELECT * FROM incident_reports WHERE occurrence_year IN (2017, 2018, 2019, 2020)"

FIRST_INCIDENT_LINES_SQL = "WITH " + FIRST_INCIDENT_LINES_CTE + " SELECT * FROM first_lines"

FIRST_HOURLY_READINGS_SQL = "WITH " + FIRST_HOURS_CTE + " SELECT * FROM hours"

LOWERCASE_INCIDENT_TEXT_SQL = """SELECT lower(event_id) AS event_id, lower(location_type) AS location_type,
  occurrence_year, lower(occurrence_month) AS occurrence_month, occurrence_day, day_of_year,
  lower(day_of_week) AS day_of_week, lower(crime_type) AS crime_type, hood_id,
  lower(neighbourhood_name) AS neighbourhood_name, offence, ucr_code, premises_type, occurrence_hour,
  reported_at, division, longitude, latitude, source_file, line_number
FROM incident_reports"""

MONTH_NUMBERS_SQL = ("SELECT source_file, line_number, occurrence_month, CAST("
                     + _MONTH_CASE.format(c="occurrence_month") + " AS INTEGER) AS month FROM incident_reports")

NEIGHBOURHOOD_SENTINELS_SQL = """SELECT source_file, line_number,
  CASE WHEN hood_id = 'NSA' THEN '0' ELSE hood_id END AS hood_id,
  CASE WHEN lower(neighbourhood_name) = 'nsa' THEN 'random' ELSE lower(neighbourhood_name) END AS neighbourhood_name
FROM incident_reports"""

HOOD_FIRST_SEEN_SQL = """SELECT hood_id, source_file AS first_source_file, line_number AS first_line_number,
  row_number() OVER (ORDER BY source_file, line_number, hood_id) AS position
FROM (SELECT hood_id, source_file, line_number,
             row_number() OVER (PARTITION BY hood_id ORDER BY source_file, line_number) AS rn
      FROM incident_reports) WHERE rn = 1"""

RAW_TABLE_SHAPES_SQL = """SELECT 'incident_reports' AS table_name, count(*) AS row_count, 20 AS column_count
  FROM incident_reports
UNION ALL SELECT 'weather_hourly', count(*), 30 FROM weather_hourly
UNION ALL SELECT 'climate_export_lines', count(*), 3 FROM climate_export_lines"""

DAILY_INCIDENT_COUNT_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + """
SELECT event_id, year, month, day, count(*) OVER (PARTITION BY year, month, day) AS day_count FROM clean""")

_FILL_OFFSETS = ", ".join(
    f"lag(temp_c, {k}) OVER w, lead(temp_c, {k}) OVER w" for k in range(1, 9)
)
FILLED_TEMPERATURES_SQL = ("WITH " + FIRST_HOURS_CTE + """
SELECT climate_id, year, month, day, time, temp_c, coalesce(temp_c, """ + _FILL_OFFSETS + """) AS temp_filled
FROM hours WINDOW w AS (PARTITION BY climate_id ORDER BY year, month, day, time)""")

FIRST_INCIDENT_LINES_PREVIEW_SQL = ("SELECT row_number() OVER (ORDER BY source_file, line_number) AS position, * "
                                    "FROM (SELECT * FROM incident_reports ORDER BY source_file, line_number LIMIT 5)")

STATION_DAY_KEYS_SQL = ("WITH " + FIRST_HOURS_CTE + """
SELECT dense_rank() OVER (ORDER BY climate_id, year, month, day) AS station_day_key, climate_id, year, month, day
FROM (SELECT DISTINCT climate_id, year, month, day FROM hours)""")

LOCATION_TYPE_KEYS_SQL = """SELECT row_number() OVER (ORDER BY source_file, line_number, location_type) AS location_key,
  location_type
FROM (SELECT location_type, source_file, line_number,
             row_number() OVER (PARTITION BY location_type ORDER BY source_file, line_number) AS rn
      FROM incident_reports) WHERE rn = 1"""

DAILY_WEATHER_INDEX_SQL = ("WITH " + DAILY_WEATHER_CTE + """
SELECT row_number() OVER (ORDER BY year, month, day) - 1 AS index, * FROM daily""")

HOURLY_LABEL_FILLED_SQL = "SELECT source_file, line_number, coalesce(weather, 'normal') AS weather FROM weather_hourly"

IN_RANGE_INTEGER_FIELDS_SQL = """SELECT source_file, line_number, CAST(occurrence_year AS INTEGER) AS year,
  CAST(""" + _MONTH_CASE.format(c="occurrence_month") + """ AS INTEGER) AS month,
  CAST(occurrence_day AS INTEGER) AS day, CAST(day_of_year AS INTEGER) AS day_of_year,
  CAST(CASE WHEN hood_id = 'NSA' THEN '0' ELSE hood_id END AS INTEGER) AS hood_id
FROM incident_reports WHERE occurrence_year IN (2017, 2018, 2019, 2020)"""

DAILY_MEAN_ROUNDED_SQL = ("WITH " + DAILY_WEATHER_CTE + """
SELECT year, month, day, temperature_mean, CAST(round_even(temperature_mean, 0) AS INTEGER) AS rounded FROM daily""")

DAILY_EXTREMES_TRUNCATED_SQL = ("WITH " + DAILY_WEATHER_CTE + """
SELECT year, month, day, CAST(trunc(temperature_min) AS INTEGER) AS temperature_min_int,
  CAST(trunc(temperature_max) AS INTEGER) AS temperature_max_int FROM daily""")

WIDE_WITH_CLIMATE_KEY_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT w.*, cm.climate_surrogate_key FROM wide w
LEFT JOIN climate_map cm ON w.year = cm.year AND w.month = cm.month AND w.day = cm.day""")

INCIDENTS_WITH_DATE_KEY_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT c.event_id, c.year, c.month, c.day, dm.date_surrogate_key FROM clean c
JOIN date_map dm ON c.year = dm.year AND c.month = dm.month AND c.day = dm.day""")

DATE_KEY_JOIN_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT year, month, day, date_surrogate_key, day_of_year, day_of_week
FROM date_map JOIN (SELECT DISTINCT year, month, day, day_of_year, day_of_week FROM wide) USING (year, month, day)""")

DATE_KEY_PREVIEW_SQL = ("WITH " + DIMENSIONS_CTE + """,
j AS (SELECT year, month, day, date_surrogate_key, day_of_year, day_of_week
      FROM date_map JOIN (SELECT DISTINCT year, month, day, day_of_year, day_of_week FROM wide)
      USING (year, month, day))
SELECT row_number() OVER (ORDER BY year, month, day, date_surrogate_key, day_of_year, day_of_week) AS position, *
FROM (SELECT * FROM j ORDER BY year, month, day, date_surrogate_key, day_of_year, day_of_week LIMIT 10)""")

STATION_DAILY_WEATHER_SQL = ("WITH " + FIRST_HOURS_CTE + """
SELECT climate_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
  count(*) AS readings, """ + _EXACT_MEAN + """ AS temperature_mean,
  min(temp_c) AS temperature_min, max(temp_c) AS temperature_max,
  max(coalesce(lower(weather), 'normal')) AS weather
FROM hours GROUP BY climate_id, year, month, day""")

LEAST_MEAN_PER_GROUP_SQL = ("WITH " + WIDE_CTE + """
SELECT year, month, day, temperature_min, temperature_max, weather, min(temperature_mean) AS temperature_mean
FROM wide WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND temperature_min IS NOT NULL
  AND temperature_max IS NOT NULL AND weather IS NOT NULL
GROUP BY year, month, day, temperature_min, temperature_max, weather""")

HOOD_NAME_PAIRS_SQL = "SELECT DISTINCT hood_id, neighbourhood_name FROM incident_reports"

WHOLE_WEATHER_TABLE_SQL = "SELECT * FROM weather_hourly"

CLEANED_INCIDENTS_SQL = "WITH " + CLEAN_INCIDENTS_CTE + " SELECT * FROM clean"

DAILY_WEATHER_SQL = "WITH " + DAILY_WEATHER_CTE + " SELECT * FROM daily"

WIDE_INCIDENT_WEATHER_SQL = "WITH " + WIDE_CTE + " SELECT * FROM wide"

DAILY_WEATHER_TWICE_SQL = "WITH " + DAILY_WEATHER_CTE + " SELECT *, CAST(2 AS BIGINT) AS copies FROM daily"

DATE_SOURCE_SQL = ("WITH " + WIDE_CTE
                   + " SELECT year, month, day, day_of_year, day_of_week FROM wide")

DATE_SURROGATES_SQL = "WITH " + DIMENSIONS_CTE + " SELECT date_surrogate_key, year, month, day FROM date_map"

SWAPPED_WIDE_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT w.temperature_mean, w.temperature_min, w.temperature_max, dm.date_surrogate_key, em.event_surrogate_key
FROM wide w
LEFT JOIN date_map dm ON w.year = dm.year AND w.month = dm.month AND w.day = dm.day
LEFT JOIN event_map em ON w.event_id = em.event_id""")

DATE_DIMENSION_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT date_surrogate_key, year, month, day, day_of_year, day_of_week
FROM (SELECT DISTINCT year, month, day, day_of_year, day_of_week FROM wide) JOIN date_map USING (year, month, day)""")

EVENT_DIMENSION_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT event_surrogate_key, event_id, crime_type, year, month, day, day_of_year, day_of_week, location_type
FROM (SELECT DISTINCT event_id, crime_type, year, month, day, day_of_year, day_of_week, location_type FROM wide)
JOIN event_map USING (event_id)""")

CLIMATE_DIMENSION_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT climate_surrogate_key, climate_surrogate_key - 1 AS index, day, month, year,
  CAST(round_even(temperature_mean, 0) AS INTEGER) AS temperature_mean,
  CAST(trunc(temperature_min) AS INTEGER) AS temperature_min,
  CAST(trunc(temperature_max) AS INTEGER) AS temperature_max, weather
FROM climate_numbered""")

NEIGHBOURHOOD_DIMENSION_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT neighbourhood_surrogate_key, hood_id, neighbourhood_name
FROM (SELECT DISTINCT hood_id, neighbourhood_name FROM wide) JOIN hood_map USING (hood_id)""")

SORTED_NEIGHBOURHOODS_SQL = ("WITH " + DIMENSIONS_CTE + """,
d AS (SELECT neighbourhood_surrogate_key, hood_id, neighbourhood_name
      FROM (SELECT DISTINCT hood_id, neighbourhood_name FROM wide) JOIN hood_map USING (hood_id))
SELECT row_number() OVER (ORDER BY hood_id ASC NULLS LAST, neighbourhood_name ASC NULLS LAST) AS position, * FROM d""")

KEYED_WIDE_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT w.*, dm.date_surrogate_key, em.event_surrogate_key FROM wide w
LEFT JOIN date_map dm ON w.year = dm.year AND w.month = dm.month AND w.day = dm.day
LEFT JOIN event_map em ON w.event_id = em.event_id""")

FACT_SQL = "WITH " + DIMENSIONS_CTE + " SELECT * FROM fact"

REPEATED_INCIDENT_NUMBERS_SQL = """SELECT event_id, count(*) AS line_count FROM incident_reports
GROUP BY event_id HAVING count(*) > 1"""

INCIDENTS_WITHOUT_WEATHER_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + ",\n" + DAILY_WEATHER_CTE + """
SELECT * FROM clean c WHERE c.year IS NOT NULL AND c.month IS NOT NULL AND c.day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily d WHERE d.year = c.year AND d.month = c.month AND d.day = c.day)""")

DAILY_INCIDENTS_WEATHER_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + ",\n" + DAILY_WEATHER_CTE + """
SELECT c.year, c.month, c.day, c.incidents, d.temperature_mean, d.temperature_min, d.temperature_max, d.weather
FROM (SELECT year, month, day, count(*) AS incidents FROM clean GROUP BY year, month, day) c
LEFT JOIN daily d ON c.year = d.year AND c.month = d.month AND c.day = d.day""")

INCIDENTS_BY_WEATHER_LABEL_SQL = ("WITH " + WIDE_CTE + """
SELECT weather, crime_type, count(*) AS incidents, count(DISTINCT (year, month, day)) AS days
FROM wide GROUP BY weather, crime_type""")

NEIGHBOURHOOD_YEARLY_COUNTS_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT hm.hood_id, dm.year, count(*) AS incidents FROM fact f
LEFT JOIN hood_map hm ON f.neighbourhood_surrogate_key = hm.neighbourhood_surrogate_key
LEFT JOIN date_map dm ON f.date_surrogate_key = dm.date_surrogate_key
GROUP BY hm.hood_id, dm.year""")

TEMPERATURE_BAND_INCIDENTS_SQL = ("WITH " + DIMENSIONS_CTE + """
SELECT CAST(round_even(c.temperature_mean, 0) AS INTEGER) AS temperature_mean, count(*) AS incidents,
  count(DISTINCT c.climate_surrogate_key) AS days
FROM fact f LEFT JOIN climate_numbered c ON f.climate_surrogate_key = c.climate_surrogate_key
GROUP BY 1""")

INCIDENT_QUARANTINE_SQL = """SELECT source_file, line_number, event_id,
  CASE WHEN rn > 1 THEN 'duplicate_event_id' ELSE 'year_out_of_range' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file, line_number) AS rn
      FROM incident_reports)
WHERE rn > 1 OR occurrence_year IS NULL OR occurrence_year NOT IN (2017, 2018, 2019, 2020)"""

WEATHER_QUARANTINE_SQL = """SELECT source_file, line_number, climate_id, year, month, day, time,
  CASE WHEN rn > 1 THEN 'repeated_hour' ELSE 'missing_temperature' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY climate_id, year, month, day, time
                                   ORDER BY source_file, line_number) AS rn FROM weather_hourly)
WHERE rn > 1 OR temp_c IS NULL"""

WEATHER_COVERAGE_SQL = ("WITH " + FIRST_HOURS_CTE + """
SELECT climate_id, CAST(year AS INTEGER) AS year, count(*) AS hours_present,
  CAST(dayofyear(make_date(year, 12, 31)) * 24 - count(*) AS BIGINT) AS hours_missing,
  count(*) FILTER (WHERE temp_c IS NULL) AS hours_without_temperature,
  CAST(dayofyear(make_date(year, 12, 31)) - count(DISTINCT (month, day)) AS BIGINT) AS days_missing
FROM hours WHERE year IN (2017, 2018, 2019, 2020) GROUP BY climate_id, year""")

EVENT_ID_CASE_COLLISIONS_SQL = ("WITH " + FIRST_INCIDENT_LINES_CTE + """
SELECT lower(event_id) AS event_id, count(DISTINCT event_id) AS spellings,
  count(DISTINCT (lower(crime_type), lower(location_type), occurrence_year, lower(occurrence_month),
                  occurrence_day, day_of_year, lower(day_of_week))) = 1 AS same_attributes
FROM first_lines WHERE occurrence_year IN (2017, 2018, 2019, 2020)
GROUP BY lower(event_id) HAVING count(DISTINCT event_id) > 1""")

INCIDENT_REPORTING_DELAY_SQL = (
    "WITH " + FIRST_INCIDENT_LINES_CTE + """,
c AS (
  SELECT lower(crime_type) AS crime_type,
         TRY_CAST(printf('%04d-%02d-%02d', occurrence_year, """ + _MONTH_CASE.format(c="occurrence_month") + """,
                         occurrence_day) AS DATE) AS occurred,
         CAST(reported_at AS DATE) AS reported
  FROM first_lines WHERE occurrence_year IN (2017, 2018, 2019, 2020)
),
d AS (SELECT crime_type, occurred, CAST(reported - occurred AS INTEGER) AS delay FROM c)
SELECT crime_type,
  CASE WHEN occurred IS NULL THEN 'invalid_date' WHEN delay <= -1 THEN 'before_occurrence'
       WHEN delay <= 0 THEN 'same_day' WHEN delay <= 7 THEN 'within_week'
       WHEN delay <= 31 THEN 'within_month' WHEN delay <= 365 THEN 'within_year' ELSE 'later' END
    AS delay_band,
  count(*) AS incidents, CAST(min(delay) AS INTEGER) AS min_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY ALL""")

NEIGHBOURHOOD_NAME_CONFLICTS_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + """,
p AS (SELECT hood_id, neighbourhood_name, count(*) AS incidents, min(year) AS first_year, max(year) AS last_year
      FROM clean GROUP BY hood_id, neighbourhood_name)
SELECT hood_id, neighbourhood_name, names, incidents, first_year, last_year
FROM (SELECT *, count(*) OVER (PARTITION BY hood_id) AS names FROM p) WHERE names > 1""")

_LABEL_OFFSETS = ", ".join(
    f"lag(known, {k}) OVER w, lead(known, {k}) OVER w" for k in range(1, 9)
)
STATION_DAILY_WEATHER_SMOOTHED_SQL = ("WITH " + FIRST_HOURS_CTE + """,
d AS (
  SELECT climate_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
    count(*) AS readings, """ + _EXACT_MEAN + """ AS temperature_mean,
    min(temp_c) AS temperature_min, max(temp_c) AS temperature_max,
    max(coalesce(lower(weather), 'UNKNOWN')) AS label
  FROM hours GROUP BY climate_id, year, month, day
),
k AS (SELECT *, CASE WHEN label = 'UNKNOWN' THEN NULL ELSE label END AS known FROM d)
SELECT climate_id, year, month, day, readings, temperature_mean, temperature_min, temperature_max,
  coalesce(known, """ + _LABEL_OFFSETS + """, 'UNKNOWN') AS weather
FROM k WINDOW w AS (PARTITION BY climate_id ORDER BY year, month, day)""")

_DATE = "try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)"

NEIGHBOURHOOD_HISTORY_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + """,
names AS (SELECT hood_id, neighbourhood_name, """ + _DATE + """ AS d, count(*) AS n FROM clean GROUP BY ALL HAVING d IS NOT NULL),
days AS (
  SELECT hood_id, d, first(neighbourhood_name ORDER BY n DESC, neighbourhood_name) AS name, sum(n) AS n FROM names GROUP BY hood_id, d
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END AS starts
  FROM days WINDOW w AS (PARTITION BY hood_id ORDER BY d)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY hood_id ORDER BY d) AS period FROM marked),
periods AS (SELECT hood_id, min(name) AS name, min(d) AS valid_from, sum(n) AS n FROM numbered GROUP BY hood_id, period)
SELECT row_number() OVER (ORDER BY hood_id, valid_from) AS neighbourhood_history_key, hood_id, name AS neighbourhood_name,
  valid_from, CAST(lead(valid_from) OVER (PARTITION BY hood_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
  CAST(n AS BIGINT) AS incidents
FROM periods""")

INCIDENT_WEATHER_EFFECT_SQL = ("WITH " + CLEAN_INCIDENTS_CTE + ",\n" + DAILY_WEATHER_CTE + """,
days AS (
  SELECT weather, d, month(d) AS m, dayofweek(d) AS w FROM (SELECT weather, """ + _DATE + """ AS d FROM daily) WHERE d IS NOT NULL
),
grid AS (
  SELECT days.*, crime_type, coalesce(n, 0) AS n
  FROM days CROSS JOIN (SELECT DISTINCT crime_type FROM clean)
  LEFT JOIN (SELECT """ + _DATE + """ AS d, crime_type, count(*) AS n FROM clean GROUP BY ALL) USING (d, crime_type)
),
expecting AS (SELECT *, avg(n) OVER (PARTITION BY crime_type, m, w) AS e FROM grid)
SELECT weather, crime_type, count(*) AS days, CAST(sum(n) AS BIGINT) AS incidents, sum(e) AS expected,
  CASE WHEN sum(e) > 0 THEN sum(n) / sum(e) END AS ratio
FROM expecting GROUP BY weather, crime_type""")

# Query name -> reference SQL.
BY_QUERY = {
    "rename_by_position": CALENDAR_RENAMED_SQL,
    "drop_columns": READINGS_WITHOUT_DESCRIPTIVE_SQL,
    "select_columns": EVENT_ATTRIBUTES_SQL,
    "filter_in": INCIDENTS_IN_YEARS_SQL,
    "dedup_keep_first": FIRST_INCIDENT_LINES_SQL,
    "dedup_hourly_readings": FIRST_HOURLY_READINGS_SQL,
    "lowercase_values": LOWERCASE_INCIDENT_TEXT_SQL,
    "map_values": MONTH_NUMBERS_SQL,
    "replace_values": NEIGHBOURHOOD_SENTINELS_SQL,
    "distinct_first_seen": HOOD_FIRST_SEEN_SQL,
    "table_shape": RAW_TABLE_SHAPES_SQL,
    "partition_count": DAILY_INCIDENT_COUNT_SQL,
    "fill_gaps_nearest": FILLED_TEMPERATURES_SQL,
    "sort_rows": SORTED_NEIGHBOURHOODS_SQL,
    "top_k": DATE_KEY_PREVIEW_SQL,
    "head_rows": FIRST_INCIDENT_LINES_PREVIEW_SQL,
    "surrogate_keys": STATION_DAY_KEYS_SQL,
    "surrogate_keys_first_seen": LOCATION_TYPE_KEYS_SQL,
    "row_index": DAILY_WEATHER_INDEX_SQL,
    "fill_null": HOURLY_LABEL_FILLED_SQL,
    "cast_columns": IN_RANGE_INTEGER_FIELDS_SQL,
    "round_half_even": DAILY_MEAN_ROUNDED_SQL,
    "truncate_to_int": DAILY_EXTREMES_TRUNCATED_SQL,
    "lookup_surrogate_key": WIDE_WITH_CLIMATE_KEY_SQL,
    "inner_join_on": INCIDENTS_WITH_DATE_KEY_SQL,
    "inner_join_using": DATE_KEY_JOIN_SQL,
    "rollup_daily": STATION_DAILY_WEATHER_SQL,
    "group_min_non_null_keys": LEAST_MEAN_PER_GROUP_SQL,
    "distinct_rows": HOOD_NAME_PAIRS_SQL,
    "table_scan": WHOLE_WEATHER_TABLE_SQL,
    "write_replace": CLEANED_INCIDENTS_SQL,
    "write_append": DAILY_WEATHER_TWICE_SQL,
    "create_table_as": DATE_SOURCE_SQL,
    "insert_select": DATE_SURROGATES_SQL,
    "swap_table": SWAPPED_WIDE_SQL,
    "jdbc_roundtrip": DAILY_WEATHER_SQL,
    "clean_incidents": CLEANED_INCIDENTS_SQL,
    "daily_weather": DAILY_WEATHER_SQL,
    "incident_weather": WIDE_INCIDENT_WEATHER_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
    "event_dimension": EVENT_DIMENSION_SQL,
    "climate_dimension": CLIMATE_DIMENSION_SQL,
    "neighbourhood_dimension": NEIGHBOURHOOD_DIMENSION_SQL,
    "keyed_wide_table": KEYED_WIDE_SQL,
    "fact_table": FACT_SQL,
    "primary_key_violations": REPEATED_INCIDENT_NUMBERS_SQL,
    "foreign_key_orphans": INCIDENTS_WITHOUT_WEATHER_SQL,
    "daily_incidents_weather": DAILY_INCIDENTS_WEATHER_SQL,
    "incidents_by_weather_label": INCIDENTS_BY_WEATHER_LABEL_SQL,
    "neighbourhood_yearly_counts": NEIGHBOURHOOD_YEARLY_COUNTS_SQL,
    "temperature_band_incidents": TEMPERATURE_BAND_INCIDENTS_SQL,
    "incident_quarantine": INCIDENT_QUARANTINE_SQL,
    "weather_quarantine": WEATHER_QUARANTINE_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
    "event_id_case_collisions": EVENT_ID_CASE_COLLISIONS_SQL,
    "incident_reporting_delay": INCIDENT_REPORTING_DELAY_SQL,
    "neighbourhood_name_conflicts": NEIGHBOURHOOD_NAME_CONFLICTS_SQL,
    "station_daily_weather_smoothed": STATION_DAILY_WEATHER_SMOOTHED_SQL,
    "neighbourhood_history": NEIGHBOURHOOD_HISTORY_SQL,
    "incident_weather_effect": INCIDENT_WEATHER_EFFECT_SQL,
}
