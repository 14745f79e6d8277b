"""Jobs without reference SQL, checked against brute-force versions and properties."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stellate.plans import build, jobs, weather
from stellate.plans.warehouse import FOREIGN_KEYS, STORED_TABLES
from stellate.sources import read_table
from tests.conftest import sql_result
from stellate.plans.reference_sql import CLEANED_INCIDENTS_SQL, DAILY_WEATHER_SQL


def _brute_force_bulk_load(rows):
    """Parse each file with Python's csv module; a file with any bad line loads nothing."""
    by_file = defaultdict(list)
    for file_name, line_number, line in rows:
        by_file[file_name].append((line_number, line))
    loaded = []
    for file_name, lines in by_file.items():
        out, ok = [], True
        for line_number, line in sorted(lines):
            if line_number == 1:
                continue
            fields = next(csv.reader(io.StringIO(line)))
            raw = [None if _unquoted(line, i) == ".." else v for i, v in enumerate(fields)]
            if len(fields) != 7:
                ok = False
                break
            try:
                typed = [None if v is None else int(v) for v in raw[:3]]
                typed += [None if v is None else float(v) for v in raw[3:6]]
                if any(v is not None and v.strip() != v for v in raw[:6]):
                    raise ValueError
            except ValueError:
                ok = False
                break
            out.append((file_name, line_number, *typed, raw[6]))
        if ok:
            loaded.extend(out)
    return loaded


def _unquoted(line: str, index: int) -> str | None:
    """The raw text of field ``index`` when it is unquoted (None for a quoted field)."""
    fields, cur, quoted, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and line[i + 1:i + 2] == '"':
                cur += '""'
                i += 1
            elif ch == '"':
                quoted = False
                cur += ch
            else:
                cur += ch
        elif ch == '"':
            quoted = True
            cur += ch
        elif ch == ",":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    if index >= len(fields) or fields[index].startswith('"'):
        return None
    return fields[index]


def test_bulk_load_matches_python_csv(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = [tuple(r) for r in read_table(spark, folder, "climate_export_lines").collect()]
    expected = sorted(_brute_force_bulk_load(lines), key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in jobs.bulk_load_climate_lines(spark, folder).collect()), key=lambda r: (r[0], r[1]))
    assert got == expected


def _iterative_fill(labels, unknown="UNKNOWN", passes=8):
    """Fill by passes over a snapshot: an unknown row takes its previous neighbour, else its next."""
    cur = list(labels)
    for _ in range(passes):
        snap = list(cur)
        for i, v in enumerate(snap):
            if v != unknown:
                continue
            prev = snap[i - 1] if i > 0 else unknown
            nxt = snap[i + 1] if i + 1 < len(snap) else unknown
            if prev != unknown:
                cur[i] = prev
            elif nxt != unknown:
                cur[i] = nxt
    return cur


def test_smoothed_labels_match_iterative_fill(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "weather_hourly")
    unfilled = weather.daily_weather(raw, null_label=weather.UNKNOWN_LABEL).orderBy("year", "month", "day").collect()
    expected = _iterative_fill([r.weather for r in unfilled])
    got = {(r.year, r.month, r.day): r.weather for r in weather.daily_weather_smoothed(raw).collect()}
    assert [got[(r.year, r.month, r.day)] for r in unfilled] == expected


def test_approximate_distinct_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = sql_result(folder, "WITH " + CLEANED_INCIDENTS_SQL[5:].split(" SELECT * FROM clean")[0]
                       + " SELECT year, month, day, count(DISTINCT event_id) AS n FROM clean GROUP BY ALL")
    exact_n = {(int(r.year), int(r.month), int(r.day)): int(r.n) for r in exact.itertuples()}
    got = {(r.year, r.month, r.day): r.events for r in jobs.approx_distinct_events_daily(spark, folder).collect()}
    assert set(got) == set(exact_n)
    close = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact_n.items())
    assert close >= 0.95 * len(exact_n)


def test_approximate_quantiles_rank_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    hours = weather.dedup_hourly_readings(read_table(spark, folder, "weather_hourly")).where(F.col("temp_c").isNotNull())
    values = defaultdict(list)
    for r in hours.select("climate_id", "year", "month", "temp_c").collect():
        values[(r.climate_id, r.year, r.month)].append(r.temp_c)
    got = jobs.approx_temperature_quantiles(spark, folder).collect()
    assert {(r.climate_id, r.year, r.month) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.climate_id, r.year, r.month)])
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.fixture(scope="module")
def built(spark, data_root):
    store = jobs.new_store(spark, "test-built")
    folder = f"{data_root}/sf0.01"
    report = build.build_warehouse(read_table(spark, folder, "incident_reports"),
                                   read_table(spark, folder, "weather_hourly"), store, strict=False)
    return store, {r.table_name: r for r in report.collect()}, folder


def test_build_report_matches_tables(spark, built):
    store, report, folder = built
    assert sorted(report) == sorted(STORED_TABLES)
    clean = sql_result(folder, CLEANED_INCIDENTS_SQL)
    daily = sql_result(folder, DAILY_WEATHER_SQL)
    assert report["crime_source_table"].row_count == len(clean)
    assert report["fact_table"].row_count == len(clean)
    assert report["weather_source_table"].row_count == len(daily)
    for name, row in report.items():
        assert store.read(name).count() == row.row_count
    checks = {(r.table_name, r.constraint_type, r.referenced_table): r.violations
              for r in build.validate_warehouse(store).collect()}
    assert len(checks) == 17
    for name, row in report.items():
        assert row.pk_violations == sum(v for (t, c, _), v in checks.items() if t == name and c == "PRIMARY KEY")
        assert row.fk_violations == sum(v for (t, c, _), v in checks.items() if t == name and c == "FOREIGN KEY")


def test_cascade_then_restrict(spark, built):
    store, _, _ = built
    before_dates = store.read("date_dimension_table").where("year = 2018 AND month = 1").count()
    result = {r.table_name: r for r in build.delete_dates(store).collect()}
    assert before_dates > 0
    assert result["date_dimension_table"].rows_before - result["date_dimension_table"].rows_after == before_dates
    assert result["crime_event_surrogate_table"].rows_before == result["crime_event_surrogate_table"].rows_after
    fact = store.read("fact_table")
    dates = store.read("date_surrogate_table")
    assert fact.join(dates, "date_surrogate_key", "left_anti").where("date_surrogate_key IS NOT NULL").count() == 0
    decisions = build.delete_climate_days(store).collect()
    referenced = {r.climate_surrogate_key for r in fact.select("climate_surrogate_key").distinct().collect()}
    for r in decisions:
        assert r.blocked == (r.climate_surrogate_key in referenced)
        assert (r.fact_rows > 0) == r.blocked
    january_2018 = [r for r in decisions if r.year == 2018]
    assert january_2018 and not any(r.blocked for r in january_2018)
    kept = {r.climate_surrogate_key for r in store.read("climate_surrogate_table").collect()}
    assert all((r.climate_surrogate_key in kept) == r.blocked for r in decisions)


def test_cascading_keys_declared():
    cascading = {(fk.table, fk.parent) for fk in FOREIGN_KEYS if fk.on_delete == "cascade"}
    assert ("fact_table", "date_surrogate_table") in cascading
    assert ("fact_table", "climate_surrogate_table") not in cascading


def test_load_sources_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = {r.table_name: r.row_count for r in jobs.load_sources(spark, folder).collect()}
    clean = len(sql_result(folder, CLEANED_INCIDENTS_SQL))
    assert counts == {"crime_source_table": clean, "weather_source_table": len(sql_result(folder, DAILY_WEATHER_SQL)),
                      "crime_weather_source_table": clean}
