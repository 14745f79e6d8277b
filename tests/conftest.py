"""Shared fixtures: one local Spark session, the test-data folders, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stellate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def sql_result(folder: str, sql: str):
    """Run DuckDB SQL with the raw tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in ("incident_reports", "weather_hourly", "climate_export_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _norm(v):
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if type(v) is dt.date:  # DuckDB hands dates to pandas as midnights
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and v == int(v) and abs(v) < 1e15:
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 9) if isinstance(x, float) else str(x))) for x in row)


def rows_of_pandas(pdf):
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, expected_pdf, float_tol: float = 1e-9):
    """Same column names and the same multiset of rows (floats within a relative tolerance)."""
    got_cols = list(spark_df.columns)
    exp_cols = list(expected_pdf.columns)
    assert got_cols == exp_cols, f"columns differ: {got_cols} != {exp_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted(rows_of_pandas(expected_pdf), key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, (g, e)
