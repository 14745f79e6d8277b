"""What each of five document filters removes, keeps and loses in every order of applying them.

One pass over the texts notes which filters each document fails.  What follows works on counts: for
each part of the corpus, the number of documents per set of failed filters.  The orders are ranked
lexicographically, so all orders that begin alike stand next to each other.  A document is removed at
the first filter of an order that it fails, which makes each set of failed filters cover whole runs
of ranks.  Counts are added where a run begins and taken off behind its end; running sums over the
ranks then give the count of every order at once.

A null or empty text has no words, so it fails the filter on length.  A null source belongs to the
part named by the empty string.  A null id is smaller than all others and has no labels; equal texts
under one id do not count as copies of each other.  If an id has several labels, one that calls it
good, or toxic, is enough.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.rows import id_key
from stellate.sources import read_table

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_CAPITALS = bytes(range(65, 91))
_BLANK = re.compile(rb"\s")
_PORTION = 1 << 20


def word_counts(text: bytes) -> tuple[int, int]:
    """Words and distinct words.  Long texts are read in portions that end at a blank, as 8-byte hashes."""
    if len(text) <= _PORTION:
        words = text.split()
        return len(words), len(set(words))
    count, distinct, start = 0, np.zeros(0, np.int64), 0
    while start < len(text):
        end = _BLANK.search(text, start + _PORTION)
        end = end.start() if end else len(text)
        words = text[start:end].split()
        count += len(words)
        distinct = np.union1d(distinct, np.fromiter(map(hash, words), np.int64, len(words)))
        start = end
    return count, len(distinct)


def failed_filters(text: bytes, characters: int) -> int:
    """The filters that a text fails by itself, as a sum of their bits."""
    words, distinct = word_counts(text)
    return (SHORT * (words < LEAST_WORDS) + REPETITIVE * (100 * distinct < LEAST_DISTINCT_PERCENT * words)
            + SHOUTING * (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * characters)
            + SYMBOLS * (len(text.translate(None, MARKS)) < len(text)))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        lengths = pc.utf8_length(text).to_pylist()
        texts = text.cast(pa.large_binary() if pa.types.is_large_string(text.type) else pa.binary())
        digests, failed = [], []
        for value, length in zip(texts, lengths):
            value = value.as_py()
            digests.append(hashlib.blake2b(value, digest_size=16).digest())
            failed.append(failed_filters(value, length))
        yield pa.RecordBatch.from_arrays([batch.column("doc_key"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                                         ["doc_key", "part", "text_key", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed``, ``good``, ``toxic`` and the number ``n`` of such documents.

    Copies of one text are counted before they are brought together, so a text that a third of all
    documents share reaches no task as more than a few rows per part.
    """
    texts = docs.select(id_key("doc_id").alias("doc_key"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    marks = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy(id_key("doc_id").alias("doc_key")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = texts.mapInArrow(_judge, "doc_key long, part string, text_key binary, failed int").join(marks, "doc_key", "left")
    kind = ["text_key", "part", "failed", "good", "toxic"]
    groups = (judged.fillna(False, ["good", "toxic"]).groupBy("doc_key", *kind).agg(F.count("*").alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_key", "n")).alias("first")))
    least = F.min("first.doc_key").over(Window.partitionBy("text_key"))
    counted = groups.withColumn("originals", F.when(F.col("first.doc_key") == least, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                              F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return (counted.select("part", "good", "toxic", split.alias("split")).where("split.n > 0")
            .groupBy("part", F.col("split.failed").alias("failed"), "good", "toxic").agg(F.sum("split.n").alias("n")))


def _runs() -> np.ndarray:
    """For each way an order can begin: step, first rank, rank behind the last, bits of the earlier filters, bit of the last."""
    size, rows = len(FILTERS), []
    for step in range(size):
        for i, begin in enumerate(permutations(range(size), step + 1)):
            width = factorial(size - step - 1)
            rows.append((step, i * width, (i + 1) * width, sum(1 << f for f in begin[:-1]), 1 << begin[-1]))
    return np.array(rows)


def removed_counts(counts: np.ndarray) -> np.ndarray:
    """Documents removed per rank of an order, step and kind, from their numbers per set of failed filters and kind."""
    step, start, end, earlier, last = _runs().T
    sets = np.arange(len(counts))
    removes = ((sets & earlier[:, None]) == 0) & ((sets & last[:, None]) != 0)
    amount = removes.astype(np.int64) @ counts
    change = np.zeros((factorial(len(FILTERS)) + 1, len(FILTERS), counts.shape[1]), np.int64)
    np.add.at(change, (start, step), amount)
    np.subtract.at(change, (end, step), amount)
    return change.cumsum(0)[:-1]


def _report(rows: pd.DataFrame) -> pd.DataFrame:
    """The report of one part from its few dozen counts."""
    counts = np.zeros((1 << len(FILTERS), 3), np.int64)
    for i, chosen in enumerate((slice(None), rows.good, rows.toxic)):
        np.add.at(counts[:, i], rows.failed[chosen].to_numpy(), rows.n[chosen].to_numpy())
    removed = removed_counts(counts)
    orders = np.array(list(permutations(range(len(FILTERS)))))
    sets = np.arange(len(counts))
    fails = np.array([counts[(sets >> f) & 1 == 1, 0].sum() for f in range(len(FILTERS))])
    everywhere = np.bincount(orders.ravel(), removed[:, :, 0].ravel(), len(FILTERS)).astype(np.int64)
    columns = (counts[:, 0].sum() - removed[:, :, 0].cumsum(1), removed[:, :, 0], fails[orders] - removed[:, :, 0], counts[1 << orders, 0],
               removed[:, :, 1], removed[:, :, 2], everywhere[orders])
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    head = {"part": rows.part.iloc[0], "filter_order": np.repeat(names, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(names))}
    return pd.DataFrame(head | {name: column.ravel() for name, column in zip(COUNTS, columns)})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the columns ``COUNTS``; none for an empty table."""
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_report, schema)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all ``documents``."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
