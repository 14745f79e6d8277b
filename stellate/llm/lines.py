"""Removal of lines that repeat across documents.

Lines are reduced to 128-bit hashes and range-partitioned by hash, document and position, so a
line that a third of all documents share is spread over many tasks.  Each sorted partition is
streamed once to find lines whose first holder is another document; a run that crosses a
partition boundary is settled by one summary row per partition.  The result is a compressed
bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from stellate.llm.rows import ascii_lower, id_key, keyed_texts
from stellate.session import materialize
from stellate.sources import read_table

MIN_KEY_LENGTH = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

_STREAMED = "part int, edge string, h1 long, h2 long, holder long, doc_key long, text_hash long, line int"


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose line belongs to an earlier document, from rows sorted by hash and document.

    Rows of the partition's first run are all passed on as ``first``, since an earlier
    partition may hold the run's start; one ``last`` row tells later partitions how it ended.
    """
    key, holder, first_run, part = None, 0, True, 0
    schema = pa.schema([("part", pa.int32()), ("edge", pa.string()), *[(c, pa.int64()) for c in ("h1", "h2", "holder", "doc_key", "text_hash")],
                        ("line", pa.int32())])
    for batch in batches:
        if not batch.num_rows:
            continue
        part, h1, h2, doc, text, line = (batch.column(c).to_numpy() for c in ("part", "h1", "h2", "doc_key", "text_hash", "line"))
        part = int(part[0])
        starts = np.ones(len(h1), bool)
        starts[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        starts[0] = key != (h1[0], h2[0])
        first_run = first_run and (key is None or not starts[0])
        run = np.maximum.accumulate(np.where(starts, np.arange(len(h1)), -1))
        holders = np.where(run < 0, holder, doc[np.maximum(run, 0)])
        later = np.flatnonzero(starts[1:]) + 1
        edge = np.arange(len(h1)) < (later[0] if len(later) else len(h1)) if first_run else np.zeros(len(h1), bool)
        out = np.flatnonzero(edge | (doc != holders))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(out), part, np.int32)), pa.array(np.where(edge[out], "first", "inner")),
             *[pa.array(x[out]) for x in (h1, h2, holders, doc, text, line)]], schema=schema)
        first_run = first_run and not len(later)
        key, holder = (h1[-1], h2[-1]), int(holders[-1])
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip((part, "last", *key, holder, None, None, None), schema.types)], schema=schema)


def _run_starts(spark: SparkSession, streamed: DataFrame) -> DataFrame:
    """For each partition, the first holder of its first line: one row per partition."""
    edges = streamed.where("edge = 'last' or (edge = 'first' and doc_key = holder)").groupBy("part", "edge").agg(
        F.first(F.struct("h1", "h2", "holder")).alias("e")).collect()
    last = {r.part: r.e for r in edges if r.edge == "last"}
    rows, key, holder = [], None, None
    for part, first in sorted((r.part, r.e) for r in edges if r.edge == "first"):
        start = holder if key == first[:2] else first.holder
        rows.append((part, start))
        end = last[part]
        key, holder = end[:2], start if end[:2] == first[:2] else end.holder
    return spark.createDataFrame(rows, "part int, start long")


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines):
        keep = np.ones((int(max(lines)) // 8 + 1) * 8, np.uint8)
        keep[np.asarray(lines)] = 0
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())
    return dropped.map(pack)


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(text, keep):
        if keep is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:len(lines)]
        return "\n".join([x for x, k in zip(lines, bits) if k] + lines[len(bits):])
    return pd.Series([cut(t, k) for t, k in zip(text, keep)], dtype=object)


def line_keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Bitmaps of the lines each document keeps, for documents that lose any.

    A line's key is the line without white space at its ends and with A-Z in lower case.  A key
    of at least ``min_length`` code points that occurs in several documents stays only in the one
    with the smallest id, there with all its repeats.  Null and empty texts are one empty line
    and lose nothing; rows that repeat an id count as one document.

    Returns ``doc_key``, ``text_hash``, ``n_dropped`` and ``keep``: a deflated bitmap, lowest bit
    first, 1 for a kept line; lines past its end are kept.
    """
    lines = keyed_texts(docs).select("doc_key", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line", "value"))
    key = ascii_lower(F.btrim("value", F.lit(WHITE_SPACE)))
    hashed = (lines.where(F.length("value") >= min_length)
              .select("doc_key", "text_hash", "line", key.alias("key")).where(F.length("key") >= min_length)
              .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_key", "text_hash", "line"))
    order = ["h1", "h2", "doc_key", "line"]
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    streamed = materialize(ranged.mapInArrow(_stream_repeats, _STREAMED), "repeated-lines")
    starts = _run_starts(docs.sparkSession, streamed)
    first = streamed.where("edge = 'first'").join(F.broadcast(starts), "part").where("doc_key <> start")
    dropped = streamed.where("edge = 'inner'").select("doc_key", "text_hash", "line").union(first.select("doc_key", "text_hash", "line"))
    found = dropped.groupBy("doc_key", "text_hash").agg(F.collect_set("line").alias("lines"))
    return found.select("doc_key", "text_hash", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``row``, the input row with its ``text`` cut to the lines it keeps, ``n_lines`` before and ``n_dropped``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), id_key("doc_id").alias("doc_key"), F.xxhash64(text).alias("text_hash"))
    found = rows.join(line_keep_bitmaps(docs), ["doc_key", "text_hash"], "left")
    kept = _kept_text(F.coalesce("row.text", F.lit("")), "keep")
    return found.select(F.struct(*[kept.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]).alias("row"),
                        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document of ``documents`` loses, and the digest of what is left."""
    out = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("row.text").cast("binary"), 256).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents),
keyed AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
holders AS (SELECT key, min(doc_id) AS holder FROM keyed WHERE length(key) >= 10 GROUP BY key),
judged AS (SELECT k.*, coalesce(doc_id <> holder, false) AS dropped FROM keyed k LEFT JOIN holders h ON k.key = h.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
