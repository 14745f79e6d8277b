"""Keep-first deduplication in an explicit order.

``dropDuplicates`` keeps an arbitrary row per key, which is wrong when "first" means the
order the lines had in their export.  These helpers take that order as columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order, with all columns.

    Planned as ``row_number() = 1``, which Spark runs as a window group limit: every map
    task keeps only its own first row per key before the shuffle, so a key that holds a
    large share of the rows still moves at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")


def first_of_each(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "first") -> DataFrame:
    """One row per key with ``name``, the struct of the least ``order_by`` values.

    A plain grouped aggregate: partial aggregation before the shuffle makes it safe for
    keys that hold many rows.
    """
    return df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias(name))


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    name: str = "is_first",
) -> DataFrame:
    """Every row as ``(*order_by, *keys, *carry, name)``, true on exactly one first row per key.

    ``order_by`` must identify a line (such as file and line number); rows equal in it are
    copies of one line, and only one copy can be first.  Skew-safe: copies are counted by
    a grouped aggregate and re-emitted, the first line per key is a grouped minimum
    (partially aggregated before the shuffle), and lines meet it in an equi-join that
    adaptive execution can split, so no key is gathered whole into one task.
    """
    fields = [c for c in (*keys, *carry) if c not in order_by]
    lines = df.groupBy(*order_by).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.any_value(c).alias(c) for c in fields]
    )
    firsts = first_of_each(lines, list(keys), list(order_by), "_first")
    firsts = firsts.select(*[F.col(k).alias(f"_first_key_{i}") for i, k in enumerate(keys)], "_first")
    cond = None
    for i, k in enumerate(keys):
        e = F.col(k).eqNullSafe(F.col(f"_first_key_{i}"))
        cond = e if cond is None else cond & e
    joined = lines.join(firsts, cond, "left")
    is_first = F.struct(*[F.col(c) for c in order_by]) == F.col("_first")
    out_cols = [*order_by, *fields]
    copies = joined.select(*out_cols, is_first.alias("_line_is_first"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return copies.select(*out_cols, (F.col("_line_is_first") & (F.col("_copy") == 1)).alias(name))
