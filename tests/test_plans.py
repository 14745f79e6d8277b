"""Physical plans stay on the JVM and keep the intended shape."""

from __future__ import annotations

from stellate.plans import incidents, jobs, weather
from stellate.plans.warehouse import WarehouseFrames
from tests.rows import incidents_df, weather_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_warehouse_plans(spark):
    f = WarehouseFrames(incidents_df(spark), weather_df(spark))
    for name, df in f.tables().items():
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES), name


def test_keep_first_limits_before_the_shuffle(spark):
    plan = _plan(incidents.clean_incidents(incidents_df(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_prune_columns(spark, data_root):
    df = jobs.daily_mean_rounded(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema" in plan or "FileScan" in plan
    assert "wind_chill_flag" not in plan


def test_daily_rollup_aggregates_partially(spark):
    plan = _plan(weather.daily_weather(weather_df(spark)))
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2


def test_fact_plan_has_no_single_partition_exchange(spark):
    f = WarehouseFrames(incidents_df(spark), weather_df(spark))
    plan = _plan(f.fact)
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in jobs.fact_table(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_lookups_shuffle_when_broadcast_is_off(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        f = WarehouseFrames(incidents_df(spark), weather_df(spark))
        fact = f.fact
        plan = _plan(fact)
        rows = sorted(tuple(r) for r in fact.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert len(rows) == 4 and rows[0][:5] == (1, 1, 1, 1, 2)
