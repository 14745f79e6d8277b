"""Choosing how often each document enters a training mix, so that sources get their target sizes.

Documents of a source are lined up by size and each adds the same expected number of copies to a
running sum that starts at one random offset.  A document enters the mix once for every whole number
that the sum passes at it.  Neighbours in this line are of nearly equal size, so what one lacks
another has, and a source misses its target by about its largest document at most.

A null source is a source of its own, after all others; a null text has no words; rows that repeat
an id are documents of their own.  All steps are built-in functions of Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.rows import id_key, id_value
from stellate.operators import bounded_broadcast, dense_number
from stellate.session import materialize
from stellate.sources import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 11
# The running sum counts in steps of 2**-24 copies, so that it is exact for up to 2**38 documents.
_STEP_BITS = 24


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space, found without building a list of them."""
    blank = "\\x20\\x09-\\x0D"
    marks = F.regexp_replace(text, f"[{blank}]*+[^{blank}]++[{blank}]*+", "x")
    return F.length(F.translate(marks, " \t\n\u000b\f\r", "")).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``.

    All sources together get ``share`` times their whole size, split by weight; ``weights`` repeat along
    the sources in code-point order.  No target exceeds ``most`` times its source; what is left over is
    split again among the others.  Each pass over the sources brings two sums to the driver.
    """
    ranked = dense_number(sources, [F.col("source").asc_nulls_last()], "_rank")
    weighed = materialize(ranked.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights)).cast("int"))), "source-weights")
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, full = most * F.col("source_size"), 0.0, None
    while True:
        is_full = limit <= F.lit(level) * F.col("_weight")
        count, taken, weight = weighed.agg(F.count(F.when(is_full, 1)), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("_weight")))).first()
        if count == full or not weight:
            break
        full, level = count, (budget - (taken or 0)) / weight
    return weighed.withColumn("target", F.least(limit, F.lit(level) * F.col("_weight")).cast("double")).drop("_rank", "_weight")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` of every document."""
    sized = materialize(docs.select(id_key("doc_id").alias("doc_key"), F.col("source").cast("string").alias("source"),
                                    F.coalesce(word_count(F.col("text")), F.lit(0)).cast("long").alias("size")), "document-sizes")
    line = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64("doc_key", F.lit(seed)), F.col("doc_key")]
    lined = dense_number(sized, line, "_place")
    sources = lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_place").alias("_first"))
    targets = bounded_broadcast(source_targets(sources, weights, share, most).withColumnRenamed("source", "_source"))
    rows = lined.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    one = 1 << _STEP_BITS
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * one)).otherwise(0).cast("long")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(one))
    place = F.col("_place") - F.col("_first")

    def passed(count: Column) -> Column:
        return F.shiftright(count * rate + offset, _STEP_BITS)

    return rows.select(id_value(F.col("doc_key")).alias("doc_id"), "source", "size", "source_size", "target",
                       (passed(place + 1) - passed(place)).alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
