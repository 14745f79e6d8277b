"""Joins, counts, ordered previews and table shapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators.keys import dense_number
from stellate.session import materialize as _materialize

# Bytes per value assumed when sizing a lookup side for broadcast, by type name.
_VALUE_BYTES = {"int": 4, "bigint": 8, "double": 8, "float": 4, "smallint": 2, "tinyint": 1,
                "boolean": 1, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 20}


def broadcast_row_limit(df: DataFrame) -> int:
    """How many rows of ``df`` fit Spark's broadcast budget.

    The budget is the session's ``spark.sql.autoBroadcastJoinThreshold`` (bytes; -1 turns
    broadcasting off) divided by an estimate of the row width from the schema, so the
    bound follows the same setting Spark uses for its own joins.
    """
    spark = df.sparkSession
    try:
        budget = int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
    except Exception:
        budget = 10 * 1024 * 1024
    if budget <= 0:
        return 0
    width = 8 + sum(_VALUE_BYTES.get(f.dataType.simpleString(), 16) for f in df.schema.fields)
    return budget // width


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, materialize: bool = True) -> DataFrame:
    """Mark a lookup side for broadcast only if it is proven small enough.

    The side is written once to the shared checkpoint folder (so it is computed once and
    survives executor loss; skip with ``materialize=False`` for a side that is already
    stored) and counted; above
    ``max_rows`` (default: ``broadcast_row_limit``) it is returned unmarked and Spark falls
    back to a shuffle join.  Size estimates of aggregated plans are unreliable, so the
    count is the check.
    """
    side = _materialize(df, "lookup") if materialize else df
    limit = broadcast_row_limit(side) if max_rows is None else max_rows
    if side.count() <= limit:
        return F.broadcast(side)
    return side


def partition_count(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    count_column: str | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Put the size of each key group on every row of that group.

    Equivalent to ``count(*) OVER (PARTITION BY keys)``, or ``count(c)`` when
    ``count_column`` is given (a null there is not counted), but computed as a grouped
    count joined back: a busy group is counted by partial aggregation instead of landing
    whole in one window task.
    """
    counted = F.count(F.col(count_column)) if count_column else F.count(F.lit(1))
    renamed = [F.col(k).alias(f"_count_key_{i}") for i, k in enumerate(keys)]
    counts = df.groupBy(*renamed).agg(counted.alias(name))
    counts = bounded_broadcast(counts, max_broadcast_rows)
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_count_key_{i}"))
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "left").select(*df.columns, name)


def top_k(df: DataFrame, order_by: Sequence[str | Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with their 1-based ``position``.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge of at most
    ``k`` rows per task.
    """
    order = _cols(order_by)
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("long").alias(position), *df.columns)


def sort_with_position(df: DataFrame, order_by: Sequence[str | Column], position: str = "position") -> DataFrame:
    """All rows with their 1-based place in ``order_by`` order, numbered without a single-task sort."""
    return dense_number(df, order_by, position).select(position, *df.columns)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` and ``column_count`` (one Spark job)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_first_seen(df: DataFrame, column: str, order_by: Sequence[str], position: str = "position") -> DataFrame:
    """Distinct values of ``column`` with the order columns of their first row, ranked by them."""
    firsts = df.groupBy(column).agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first"))
    flat = firsts.select(column, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order_by])
    return dense_number(flat, [f"first_{c}" for c in order_by] + [column], position)


def fingerprint(df: DataFrame) -> str:
    """A text that changes with any changed, added, removed or repeated row, but not with the order of rows.

    Sums of two 64-bit hashes per row, which Spark adds up in any order.
    """
    cells = [c for name in df.columns for c in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return "/".join(map(str, df.agg(F.count(F.lit(1)), *sums).first()))
