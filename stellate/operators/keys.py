"""Dense surrogate keys numbered in a defined order, without a single-task sort.

A global ``row_number()`` window moves all rows into one task.  ``dense_number`` instead
range-partitions the rows by the order columns, sorts each partition, and tags each row
with ``monotonically_increasing_id`` (partition id in the high bits, position in the low
bits).  That result is written once to the shared checkpoint folder, so the sampled range
boundaries and the positions are fixed; then the per-partition row counts (one number per
partition, a bounded list) give each partition its offset.  Keys are therefore 1..N without gaps, in order,
and independent of how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.session import materialize

_POSITION_BITS = 33


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


class Numbered:
    """A numbered DataFrame and its exact row count (known from the numbering itself)."""

    def __init__(self, df: DataFrame, rows: int):
        self.df = df
        self.rows = rows


def dense_number_counted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> Numbered:
    """``dense_number`` that also returns how many rows were numbered.

    The per-partition row counts (one number per range partition, a bounded list) are
    the only thing brought to the driver; each partition's offset is then a literal, so
    numbering needs no join.
    """
    order = _cols(order_by)
    # Without an explicit count, adaptive execution sizes the range partitions to the
    # data (at most spark.sql.shuffle.partitions), so a small key set is not spread over
    # hundreds of near-empty tasks.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = materialize(
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_dense_tag", F.monotonically_increasing_id()),
        "dense-keys",
    )
    part = F.shiftright(F.col("_dense_tag"), _POSITION_BITS)
    pos = F.col("_dense_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = dict(tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(F.lit(total).cast("long"))
        total += counts.get(p, 0)
    offset = F.get(F.array(*offsets), part.cast("int")) if offsets else F.lit(0)
    numbered = tagged.withColumn(name, (offset + pos + F.lit(start)).cast("long")).drop("_dense_tag")
    return Numbered(numbered, total)


def dense_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` over all rows of ``df``.

    ``order_by`` should order the rows totally; rows that tie get consecutive numbers in
    an unspecified order.  The output keeps every input column.
    """
    return dense_number_counted(df, order_by, name, start, partitions).df


def surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """``(name, *natural_key)``: one dense key per distinct natural key, in key order.

    ``order_by`` may give another total order over the natural key columns (for example
    ``asc_nulls_last``); by default the key columns ascending.
    """
    return surrogate_keys_counted(df, natural_key, name, order_by).df


def surrogate_keys_counted(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    order_by: Sequence[str | Column] | None = None,
) -> Numbered:
    """``surrogate_keys`` with the number of keys."""
    distinct = df.select(*natural_key).distinct()
    numbered = dense_number_counted(distinct, order_by or list(natural_key), name)
    return Numbered(numbered.df.select(name, *natural_key), numbered.rows)


def surrogate_keys_first_seen(
    df: DataFrame, natural_key: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """``(name, *natural_key)`` numbered by each key's first appearance in ``order_by``.

    The first appearance is a grouped minimum (partially aggregated before the shuffle);
    the natural key breaks ties between keys first seen on the same position.
    """
    return surrogate_keys_first_seen_counted(df, natural_key, order_by, name).df


def surrogate_keys_first_seen_counted(
    df: DataFrame, natural_key: Sequence[str], order_by: Sequence[str], name: str
) -> Numbered:
    """``surrogate_keys_first_seen`` with the number of keys."""
    firsts = df.groupBy(*natural_key).agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first_seen"))
    order = [F.col(f"_first_seen.{c}") for c in order_by] + [F.col(c) for c in natural_key]
    numbered = dense_number_counted(firsts, order, name)
    return Numbered(numbered.df.select(name, *natural_key), numbered.rows)


def row_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "index") -> DataFrame:
    """Zero-based position in ``order_by`` order as the first column."""
    numbered = dense_number(df, order_by, name, start=0)
    return numbered.select(name, *df.columns)
