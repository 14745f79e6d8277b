"""Keys found from rows equal those of a plain search over all sets of columns."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from stellate.operators import FoundKey, candidate_keys, discover_keys


def _plain_keys(rows, names, per_cent):
    keys = {}
    for size in range(1, len(names) + 1):
        for columns in combinations(sorted(names), size):
            if any(set(k) <= set(columns) for k in keys):
                continue
            values = [tuple(r[names.index(c)] for c in columns) for r in rows]
            times = Counter(values)
            bad = sum(None in v or times[v] > 1 for v in values)
            if 100 * bad <= per_cent * len(rows):
                keys[columns] = bad
    return keys


@pytest.mark.parametrize("seed", range(6))
def test_keys_equal_a_plain_search(spark, seed):
    rng, names = random.Random(seed), ["d", "a", "c", "b", "e"]
    sizes = [rng.choice([2, 5, 12, 60]) for _ in names]
    rows = [tuple(None if rng.random() < 0.004 else rng.randrange(s) for s in sizes) for _ in range(150)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    for per_cent in (0, 2, 20):
        assert candidate_keys(df, per_cent) == _plain_keys(rows, names, per_cent)


def test_references_survive_a_few_dirty_rows(spark):
    days = spark.createDataFrame([(i, i % 10, i // 10) for i in range(100)], "day_key int, day int, month int")
    sales = [(n, n % 50, "shop") for n in range(197)] + [(197, 500, "shop"), (198, None, "shop"), (198, 3, "shop")]
    found = discover_keys({"days": days, "sales": spark.createDataFrame(sales, "sale int, day_key int, place string")})
    assert set(found) == {
        FoundKey("days", ("day_key",), 0), FoundKey("days", ("day", "month"), 0),
        FoundKey("sales", ("sale",), 2), FoundKey("sales", ("day_key",), 1, "days"),
    }


def test_a_table_without_rows_or_without_keys(spark):
    assert candidate_keys(spark.createDataFrame([], "a int, b string")) == {("a",): 0, ("b",): 0}
    assert candidate_keys(spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")) == {}
