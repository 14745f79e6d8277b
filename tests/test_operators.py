"""Operators on small invented rows: gap filling, numbering, dedup, keys, partition counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellate.operators import (
    dense_number,
    fill_gaps_nearest,
    keep_first,
    orphans,
    partition_count,
    primary_key_groups,
    surrogate_keys,
    surrogate_keys_first_seen,
    top_k,
)


def _fill(spark, pattern: str, block_rows=None) -> str:
    """Fill a series written as letters with dots for unknown rows; returns the same notation."""
    rows = [(i, None if ch == "." else ch) for i, ch in enumerate(pattern)]
    df = spark.createDataFrame(rows, "pos int, v string")
    out = fill_gaps_nearest(df, "v", ["pos"], block_rows=block_rows).orderBy("pos").collect()
    return "".join(r.v or "." for r in out)


@pytest.mark.parametrize("given, expected", [
    ("a.b", "aab"),
    ("a..b", "aabb"),
    ("a...b", "aaabb"),
    ("..a..", "aaaaa"),
    ("...", "..."),
    ("." * 9 + "a", "." + "a" * 9),
    ("a" + "." * 16 + "b", "a" * 9 + "b" * 9),
    ("a" + "." * 17 + "b", "a" * 9 + "." + "b" * 9),
    ("a", "a"),
    (".", "."),
])
def test_gap_filling_cases(spark, given, expected):
    assert _fill(spark, given) == expected


@pytest.mark.parametrize("block_rows", [8, 9, 13])
def test_blocked_gap_filling_equals_single_window(spark, block_rows):
    import random

    rng = random.Random(block_rows)
    pattern = "".join(rng.choice("ab" + "." * 6) for _ in range(120))
    assert _fill(spark, pattern, block_rows) == _fill(spark, pattern)


def test_gap_filling_with_sentinel_and_partitions(spark):
    rows = [("s1", 1, "x"), ("s1", 2, "UNKNOWN"), ("s2", 1, "UNKNOWN"), ("s2", 2, "y")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    out = fill_gaps_nearest(df, "v", ["pos"], partition_by=["k"], missing="UNKNOWN")
    assert sorted(tuple(r) for r in out.collect()) == [("s1", 1, "x"), ("s1", 2, "x"), ("s2", 1, "y"), ("s2", 2, "y")]


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_dense_number_ignores_partitioning(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k")).repartition(partitions)
    numbered = dense_number(df, ["k"], "n", partitions=partitions)
    got = sorted((r.k, r.n) for r in numbered.collect())
    expected = [(k, i + 1) for i, k in enumerate(sorted(r.k for r in df.collect()))]
    assert got == expected


def test_surrogate_keys_are_dense_and_one_to_one(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), (None,)], "k string")
    keys = {r.k: r.key for r in surrogate_keys(df, ["k"], "key").collect()}
    assert keys == {None: 1, "a": 2, "b": 3, "c": 4}


def test_first_seen_keys_follow_file_order(spark):
    rows = [("f2", 1, "z"), ("f1", 3, "y"), ("f1", 2, "x"), ("f1", 4, "x")]
    df = spark.createDataFrame(rows, "source_file string, line_number int, k string")
    keys = {r.k: r.key for r in surrogate_keys_first_seen(df, ["k"], ["source_file", "line_number"], "key").collect()}
    assert keys == {"x": 1, "y": 2, "z": 3}


def test_keep_first_uses_order_not_storage(spark):
    rows = [("a", "f", 3, "late"), ("a", "f", 2, "early"), ("b", "f", 9, "only")]
    df = spark.createDataFrame(rows, "k string, source_file string, line_number int, v string").repartition(3)
    got = sorted((r.k, r.v) for r in keep_first(df, ["k"], ["source_file", "line_number"]).collect())
    assert got == [("a", "early"), ("b", "only")]


def test_partition_count_matches_window_count(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = sorted((r.v, r.n) for r in partition_count(df, ["k"], "n", count_column="k").collect())
    assert got == [("a", 2), ("b", 2), ("c", 1), ("d", 0), ("e", 0)]


def test_primary_key_groups_and_orphans(spark):
    child = spark.createDataFrame([(1, 1), (2, None), (3, 9), (None, 1)], "id int, fk int")
    parent = spark.createDataFrame([(1,)], "pk int")
    assert [r.id for r in orphans(child, parent, ["fk"], ["pk"]).collect()] == [3]
    groups = primary_key_groups(spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int"), ["k"])
    assert sorted((r.k is None, r.rows) for r in groups.collect()) == [(False, 2), (True, 1)]


def test_top_k_positions(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7]], "v int")
    assert [(r.position, r.v) for r in top_k(df, ["v"], 3).orderBy("position").collect()] == [(1, 1), (2, 3), (3, 5)]


def test_flag_first_marks_one_copy(spark):
    from stellate.operators import flag_first

    rows = [("a", "f", 2), ("a", "f", 2), ("a", "f", 1), ("b", "f", 3), (None, "f", 4), (None, "f", 5)]
    df = spark.createDataFrame(rows, "k string, source_file string, line_number int")
    got = sorted((r.k or "", r.line_number, r.is_first) for r in
                 flag_first(df, ["k"], ["source_file", "line_number"]).collect())
    assert got == [("", 4, True), ("", 5, False), ("a", 1, True), ("a", 2, False), ("a", 2, False), ("b", 3, True)]


def test_cast_columns_by_type_map(spark):
    from stellate.functions import cast_columns

    df = spark.createDataFrame([("1", "2.5", "2017-01-02")], "a string, b string, c string")
    out = cast_columns(df, {"a": "int", "b": "double", "c": "date"}).collect()[0]
    assert (out.a, out.b, str(out.c)) == (1, 2.5, "2017-01-02")
    for bad in [("x", "2.5", "2017-01-02"), (None, "2.5", "2017-01-02"), ("1", "2.5", "not a date")]:
        with pytest.raises(Exception, match="cannot convert"):
            cast_columns(spark.createDataFrame([bad], "a string, b string, c string"),
                         {"a": "int", "b": "double", "c": "date"}).collect()


def test_hot_key_holding_a_third_of_rows(spark):
    from stellate.operators import flag_first

    rows = [("hot" if i % 3 == 0 else f"k{i}", "f", 3000 - i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, source_file string, line_number int").repartition(7)
    firsts = {r.k: r.line_number for r in keep_first(df, ["k"], ["source_file", "line_number"]).collect()}
    assert firsts["hot"] == min(ln for k, _, ln in rows if k == "hot") and len(firsts) == 2001
    flagged = flag_first(df, ["k"], ["source_file", "line_number"]).where("is_first").groupBy("k").count()
    assert flagged.count() == 2001 and flagged.where("count <> 1").count() == 0
    counts = {r.k: r.n for r in partition_count(df, ["k"], "n").where("k = 'hot'").collect()}
    assert counts == {"hot": 1000}
