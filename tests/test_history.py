"""Periods of neighbourhood names, and keys found in a stored warehouse."""

from __future__ import annotations

import datetime as dt

from stellate.plans import jobs
from stellate.plans.history import attach_history, neighbourhood_history


def _clean(spark, rows):
    return spark.createDataFrame(rows, "event_id string, hood_id int, neighbourhood_name string, year int, month int, day int")


def test_a_name_that_returns_begins_a_new_period(spark):
    clean = _clean(spark, [
        ("a", 1, "old", 2017, 1, 1), ("b", 1, "old", 2017, 1, 5), ("c", 1, "new", 2017, 1, 5), ("d", 1, "new", 2017, 1, 5),
        ("e", 1, "old", 2017, 2, 1), ("f", 1, "new", 2017, 2, 1), ("g", 1, "old", 2017, 3, 1),
        ("h", 2, None, 2017, 1, 1), ("i", 2, None, 2017, 1, 2), ("j", 2, "named", 2017, 2, 30),
    ])
    history = neighbourhood_history(clean)
    day = dt.date
    assert sorted(tuple(r) for r in history.collect()) == [
        (1, 1, "old", day(2017, 1, 1), day(2017, 1, 4), 1),
        (2, 1, "new", day(2017, 1, 5), day(2017, 2, 28), 5),
        (3, 1, "old", day(2017, 3, 1), None, 1),
        (4, 2, None, day(2017, 1, 1), None, 2),
    ]
    keys = {r.event_id: r.neighbourhood_history_key for r in attach_history(clean, history).collect()}
    assert keys == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 2, "f": 2, "g": 3, "h": 4, "i": 4}


def test_the_keys_of_a_stored_warehouse_are_found(spark, data_root):
    found = {(r.kind, r.table_name, r.key_columns, r.referenced_table) for r in jobs.warehouse_keys_from_rows(spark, f"{data_root}/sf0.01").collect()}
    assert {
        ("primary", "date_dimension", "date_surrogate_key", None), ("primary", "date_dimension", "day,month,year", None),
        ("primary", "event_dimension", "event_surrogate_key", None), ("primary", "event_dimension", "event_id", None),
        ("primary", "climate_dimension", "climate_surrogate_key", None), ("primary", "fact_table", "event_surrogate_key", None),
        ("foreign", "fact_table", "event_surrogate_key", "event_dimension"),
        ("foreign", "fact_table", "date_surrogate_key", "date_dimension"),
    } <= found
