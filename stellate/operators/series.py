"""Gap filling in ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators.keys import dense_number


def fill_gaps_nearest(
    df: DataFrame,
    column: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    max_distance: int = 8,
    missing: object | None = None,
    output: str | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Fill a missing value from the nearest known row at most ``max_distance`` rows away.

    Distance counts rows of the series (within ``partition_by``), not time.  On equal
    distance the earlier row wins; only values known before filling are copied, so a gap
    of ``2 * max_distance`` rows closes completely and a longer one keeps its middle.
    ``missing`` names a sentinel that also counts as unknown and is restored where
    nothing is near enough.  The result goes to ``output`` (default: ``column``).

    This is the closed form of filling one row per pass from both sides for
    ``max_distance`` passes: one window with ``2 * max_distance`` offsets, so each series
    is read once.  A series lands in one task, so ``partition_by`` should split the data
    into series that are bounded, such as one station's hours.  For one long series
    without a partition key, ``block_rows`` cuts it into blocks of that many rows that are
    filled in parallel (see ``_fill_in_blocks``).
    """
    if block_rows is not None and not partition_by:
        return _fill_in_blocks(df, column, order_by, max_distance, missing, output, block_rows)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    known = F.col(column)
    if missing is not None:
        known = F.when(known == F.lit(missing), F.lit(None)).otherwise(known)
    df = df.withColumn("_known", known)
    candidates = [F.col("_known")]
    for k in range(1, max_distance + 1):
        candidates.append(F.lag("_known", k).over(w))
        candidates.append(F.lead("_known", k).over(w))
    filled = F.coalesce(*candidates)
    if missing is not None:
        filled = F.coalesce(filled, F.lit(missing))
    return df.withColumn(output or column, filled).drop("_known")


def _fill_in_blocks(
    df: DataFrame,
    column: str,
    order_by: Sequence[str | Column],
    max_distance: int,
    missing: object | None,
    output: str | None,
    block_rows: int,
) -> DataFrame:
    """Gap filling of one long series, block by block.

    Rows are numbered in series order (distributed), cut into blocks of ``block_rows``,
    and each block also receives copies of the ``max_distance`` rows on either side of
    its borders.  Filling needs nothing further away, so every block is filled exactly
    on its own; the copies are dropped afterwards.
    """
    if block_rows < max_distance:
        raise ValueError("block_rows must be at least max_distance")
    numbered = dense_number(df, order_by, "_series_row", start=0)
    block = F.floor(F.col("_series_row") / F.lit(block_rows)).cast("long")
    offset = F.col("_series_row") - block * F.lit(block_rows)
    own = numbered.withColumn("_block", block).withColumn("_own", F.lit(True))
    before = (numbered.where(offset >= F.lit(block_rows - max_distance))
              .withColumn("_block", block + 1).withColumn("_own", F.lit(False)))
    after = (numbered.where((offset < F.lit(max_distance)) & (block > 0))
             .withColumn("_block", block - 1).withColumn("_own", F.lit(False)))
    stacked = own.unionByName(before).unionByName(after)
    filled = fill_gaps_nearest(stacked, column, ["_series_row"], partition_by=["_block"],
                               max_distance=max_distance, missing=missing, output=output)
    return filled.where(F.col("_own")).drop("_series_row", "_block", "_own")


def latest_known(wanted: DataFrame, known: DataFrame, position: str, block: int, output: str = "latest") -> DataFrame:
    """For each distinct position of ``wanted``, the row of ``known`` at or before it.

    ``position`` is an integer, unique in ``known``.  The result has one row per position, with the
    row found as a struct in ``output`` (null if there is none).  Positions are searched in blocks
    of ``block`` side by side; a block without an earlier row takes the last one of the blocks
    before it, so only one row per block is put in order in a single task.
    """
    row = F.struct(position, *[c for c in known.columns if c != position])
    marks = known.select(position, row.alias("_row"), F.lit(False).alias("_wanted")).unionByName(
        wanted.where(F.col(position).isNotNull()).select(position, F.lit(True).alias("_wanted")).distinct(),
        allowMissingColumns=True,
    )
    marks = marks.groupBy(position).agg(F.max("_row").alias("_row"), F.max("_wanted").alias("_wanted"))
    marks = marks.withColumn("_block", F.floor(F.col(position) / F.lit(block)))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("_block").agg(F.max("_row").alias("_last")).select(
        "_block", F.last("_last", ignorenulls=True).over(earlier_blocks).alias("_carried"))
    in_block = Window.partitionBy("_block").orderBy(position)
    found = marks.withColumn("_row", F.last("_row", ignorenulls=True).over(in_block)).where("_wanted")
    return found.join(carried, "_block").select(position, F.coalesce("_row", "_carried").alias(output))
