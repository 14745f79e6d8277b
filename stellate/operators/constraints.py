"""Primary and foreign keys as Spark jobs: violation counts, orphans and deletes.

Parquet tables cannot enforce keys, so the warehouse declares them and checks what it is
about to publish.  Every check is an aggregate or an anti/semi join, never a collect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "restrict"  # or "cascade"


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _all_set(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def primary_key_groups(df: DataFrame, key: Sequence[str], name: str = "rows") -> DataFrame:
    """Key values that break a primary key: a null part, or more than one row."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    return counts.where(_any_null(key) | (F.col(name) > 1))


def primary_key_violation_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, ``violations``: rows whose key has a null part or is shared."""
    groups = primary_key_groups(df, key, "_rows")
    return groups.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"))


def orphans(child: DataFrame, parent: DataFrame, columns: Sequence[str], parent_columns: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key is fully set and matches no parent row; null parts exempt."""
    parent_columns = list(parent_columns or columns)
    keys = parent.select(*[F.col(p).alias(f"_parent_{i}") for i, p in enumerate(parent_columns)])
    cond = None
    for i, c in enumerate(columns):
        e = child[c] == keys[f"_parent_{i}"]
        cond = e if cond is None else cond & e
    return child.where(_all_set(columns)).join(keys, cond, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, columns: Sequence[str], parent_columns: Sequence[str] | None = None) -> DataFrame:
    """One row, ``violations``: the number of orphan child rows."""
    return orphans(child, parent, columns, parent_columns).agg(F.count(F.lit(1)).cast("long").alias("violations"))


def orphan_counts(child: DataFrame, parents: Sequence[tuple[Sequence[str], DataFrame, Sequence[str]]]) -> DataFrame:
    """One row with the number of orphans of each ``(columns, parent, parent columns)``, as ``_0``, ``_1`` and so on.

    The child is read once, whatever the number of its foreign keys.
    """
    marked, counts = child.select(*sorted({c for columns, _, _ in parents for c in columns})), []
    for n, (columns, parent, parent_columns) in enumerate(parents):
        keys = parent.select(*[F.col(p).alias(f"_parent_{n}_{i}") for i, p in enumerate(parent_columns)]).distinct().withColumn(f"_found_{n}", F.lit(True))
        marked = marked.join(keys, reduce(and_, [F.col(c) == F.col(f"_parent_{n}_{i}") for i, c in enumerate(columns)]), "left")
        counts.append(F.count(F.when(_all_set(columns) & F.col(f"_found_{n}").isNull(), 1)).alias(f"_{n}"))
    return marked.agg(*counts)


def _matching(child: DataFrame, doomed_parent: DataFrame, fk: ForeignKey, how: str) -> DataFrame:
    keys = doomed_parent.select(*[F.col(p).alias(f"_parent_{i}") for i, p in enumerate(fk.parent_columns)]).distinct()
    cond = None
    for i, c in enumerate(fk.columns):
        e = child[c] == keys[f"_parent_{i}"]
        cond = e if cond is None else cond & e
    return child.join(keys, cond, how)


class DeleteRestricted(RuntimeError):
    """Raised when a delete reaches rows that a restricting foreign key still references."""


def cascade_delete(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    table: str,
    condition: Column,
    check_restrict: bool = True,
) -> dict[str, DataFrame]:
    """Delete rows of ``table`` matching ``condition`` and follow the foreign keys.

    Children on a cascading key lose the rows that refer to deleted parents, level by
    level, also where several keys lead to one table or a table refers to itself.  A restricting key with any referencing child row stops the delete with
    ``DeleteRestricted`` before anything changes (one small job per restricting edge).
    Returns the new version of every table; unaffected tables are passed through.
    """
    doomed: dict[str, DataFrame] = {table: tables[table].where(condition)}
    remaining: dict[str, DataFrame] = dict(tables)
    remaining[table] = tables[table].where(~F.coalesce(condition, F.lit(False)))
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for fk in foreign_keys:
            if fk.parent != parent:
                continue
            child = tables[fk.table]
            if fk.on_delete == "cascade":
                found = _matching(remaining[fk.table], doomed[parent], fk, "left_semi")
                if fk.table in doomed:
                    if found.isEmpty():
                        continue
                    found = doomed[fk.table].unionByName(found)
                doomed[fk.table] = found
                remaining[fk.table] = _matching(remaining[fk.table], doomed[parent], fk, "left_anti")
                frontier.append(fk.table)
            elif check_restrict:
                blockers = _matching(child, doomed[parent], fk, "left_semi")
                if blockers.limit(1).count() > 0:
                    raise DeleteRestricted(
                        f"{fk.table}({', '.join(fk.columns)}) still references rows of {parent}"
                    )
    return remaining


def restrict_delete(
    parent: DataFrame,
    requested: Column,
    child: DataFrame,
    columns: Sequence[str],
    parent_columns: Sequence[str],
    references: str = "references",
) -> tuple[DataFrame, DataFrame]:
    """Decide a per-row delete of ``parent`` under a restricting foreign key.

    Returns ``(decisions, kept_parent)``: one row per requested parent row with the number
    of child rows still referring to it and ``blocked`` when that is positive; and the
    parent table after deleting only the unblocked requested rows.
    """
    counts = (
        child.where(_all_set(columns))
        .groupBy(*[F.col(c).alias(f"_ref_{i}") for i, c in enumerate(columns)])
        .agg(F.count(F.lit(1)).alias(references))
    )
    req = parent.where(F.coalesce(requested, F.lit(False)))
    cond = None
    for i, p in enumerate(parent_columns):
        e = req[p] == counts[f"_ref_{i}"]
        cond = e if cond is None else cond & e
    decisions = (
        req.join(counts, cond, "left")
        .select(*[req[c] for c in req.columns], F.coalesce(counts[references], F.lit(0)).cast("long").alias(references))
        .withColumn("blocked", F.col(references) > 0)
    )
    deletable = decisions.where(~F.col("blocked")).select(*parent.columns)
    cond2 = None
    for c in parent.columns:
        e = parent[c].eqNullSafe(deletable[c])
        cond2 = e if cond2 is None else cond2 & e
    kept = parent.join(deletable, cond2, "left_anti")
    return decisions, kept
