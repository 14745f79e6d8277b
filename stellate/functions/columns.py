"""Column-name operations: lower-casing, positional renames, checked drops, stacking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        seen, dup = set(), []
        for c in lowered:
            if c in seen:
                dup.append(c)
            seen.add(c)
        raise ValueError(f"column names collide after lower-casing: {sorted(set(dup))}")
    return df.toDF(*lowered)


def rename_by_position(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Rename columns by zero-based position, e.g. ``{2: "year", 3: "month"}``."""
    cols = list(df.columns)
    for pos, new in names.items():
        if not 0 <= pos < len(cols):
            raise IndexError(f"no column at position {pos}; the table has {len(cols)}")
        cols[pos] = new
    return df.toDF(*cols)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by exact name; an unknown name is an error (Spark would ignore it)."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*names)


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail unless every name is a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become null.

    The column order is that of the first frame, followed by columns first seen later.
    """
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project and reorder by exact names."""
    require_columns(df, names)
    return df.select(*[F.col(n) for n in names])
