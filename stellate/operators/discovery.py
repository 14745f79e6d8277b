"""Finding the keys of tables that nobody declared, from their rows.

A set of columns is a key if almost no row has a null in it or shares its values with another
row, and no smaller part of it is a key.  Sets are tried by size.  All sets of one size are
counted in one pass with grouping sets, and two exact bounds spare most of them:

* a set has at most as many values as its parts have values multiplied, so a set whose parts have
  few values cannot tell many rows apart;
* rows that agree in all columns agree in every set of them.

The number of sets can double with each column, so pass the columns that may form a key.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.constraints import _all_set
from stellate.session import run_concurrently

# Rows in a hundred that may violate a key.
DIRTY_PER_CENT = 2


@dataclass(frozen=True)
class FoundKey:
    """A key of ``table``, or with ``parent`` a reference to the key of that table, and the rows that violate it."""

    table: str
    columns: tuple[str, ...]
    violations: int
    parent: str | None = None


@dataclass(frozen=True)
class _Counts:
    """What the rows of a table say about a set of columns."""

    violations: int = 0
    shared: int = 0
    nulls: int = 0
    values: int = 0


def _count_sets(df: DataFrame, sets: Collection[frozenset[str]]) -> dict[frozenset[str], _Counts]:
    """Violating rows, rows with shared values, rows with nulls and distinct values of each set, in one pass."""
    names = sorted(set().union(*sets))
    short = {name: f"_{i}" for i, name in enumerate(names)}
    bit = {name: 1 << (len(names) - 1 - i) for i, name in enumerate(names)}
    ids = {sum(bit[n] for n in names if n not in s): s for s in sets}
    groups = (df.select(*[F.col(f"`{n}`").alias(short[n]) for n in names])
              .groupingSets([[F.col(short[n]) for n in sorted(s)] for s in sets], *short.values())
              .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_rows")))
    null = F.lit(False)
    for name in names:
        null = null | (F.col(short[name]).isNull() & (F.col("_set").bitwiseAND(F.lit(bit[name])) == 0))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    counts = groups.groupBy("_set").agg(
        rows_where(null | (F.col("_rows") > 1)), rows_where(F.col("_rows") > 1), rows_where(null), F.count(F.lit(1)))
    found = {ids[row[0]]: _Counts(*row[1:]) for row in counts.collect()}
    return {s: found.get(s, _Counts()) for s in sets}


def candidate_keys(df: DataFrame, per_cent: int = DIRTY_PER_CENT) -> dict[tuple[str, ...], int]:
    """The keys of ``df`` with the number of rows that violate each; names in a key are in ascending order.

    Of a table without rows, every single column is a key.
    """
    rows = df.count()

    def few(n: int) -> bool:
        return 100 * n <= per_cent * rows

    keys: dict[tuple[str, ...], int] = {}
    values: dict[frozenset[str], int] = {}  # an upper bound for each set that is no key but may be part of one
    level = {frozenset([c]) for c in df.columns}
    while level:
        for columns, counts in _count_sets(df, level).items():
            if few(counts.violations):
                keys[tuple(sorted(columns))] = counts.violations
            elif few(counts.nulls):
                values[columns] = counts.values
        size = len(next(iter(level)))
        if size == 1:
            left = frozenset().union(*values)
            if len(left) < 2 or not few(_count_sets(df, [left])[left].shared):
                break
        level = set()
        while not level and size < len(left):
            size += 1
            for part in [s for s in values if len(s) == size - 1]:
                for column in left - part:
                    whole = part | {column}
                    if whole in level or whole in values or any(whole - {c} not in values for c in whole):
                        continue
                    most = min(values[whole - {c}] * values[frozenset([c])] for c in whole)
                    if few(rows - min(most, rows)):
                        level.add(whole)
                    else:
                        values[whole] = most
    return keys


def _misses(child: DataFrame, parent: DataFrame, columns: Sequence[str]) -> tuple[int, int]:
    """Rows of ``child`` without nulls in ``columns``, and those of them whose values ``parent`` lacks."""
    known = parent.select(*columns).distinct().withColumn("_known", F.lit(True))
    values = child.where(_all_set(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    total = values.join(known, list(columns), "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)))
    return tuple(total.collect()[0])


def discover_keys(tables: Mapping[str, DataFrame], per_cent: int = DIRTY_PER_CENT) -> list[FoundKey]:
    """The keys of every table, and the tables that refer to them by columns of the same names.

    A table refers to a key if it has rows without nulls in these columns and at most ``per_cent`` in
    a hundred of them hold values that the key's table lacks.  Tables are read several times: pass stored ones.
    """
    names = list(tables)
    by_table = run_concurrently([lambda df=tables[n]: candidate_keys(df, per_cent) for n in names])
    keys = [FoundKey(n, columns, violations) for n, found in zip(names, by_table) for columns, violations in found.items()]
    pairs = [(key, n) for key in keys for n in names if n != key.table and set(key.columns) <= set(tables[n].columns)]
    counted = run_concurrently([lambda k=key, n=n: _misses(tables[n], tables[k.table], k.columns) for key, n in pairs])
    return keys + [FoundKey(n, key.columns, missing, key.table)
                   for (key, n), (rows, missing) in zip(pairs, counted) if rows and 100 * missing <= per_cent * rows]
