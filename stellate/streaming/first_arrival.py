"""Streams in which the first arrival of each key wins, however late a repeat comes.

Structured Streaming's own ``dropDuplicates`` keeps an arbitrary row when a key repeats
inside one micro-batch, but here the first line in file order must win.  So the stream is
grouped by key, and Spark's state store keeps each key's first row.  Every row is marked with
the time of its micro-batch, which the stream's checkpoint stores and a restart repeats.  A
key whose first row came in the present batch is new; other keys that the batch holds are
repeats.  A batch thus costs lookups of its own keys, whatever the length of the history, and
runs on the JVM alone.  The state grows with the number of keys; for more than fit in
memory, set Spark's RocksDB state store provider.

Every batch opens and commits every partition of the state, however few rows it brings.  A new
stream therefore gets one state partition per core and not ``spark.sql.shuffle.partitions``.

What is derived from a batch's first arrivals is written under a fresh attempt folder and
committed by creating ``_commits/<batch id>``.  A batch replayed after a restart finds
its marker and writes nothing; an attempt that stopped before committing is ignored by
every reader.  Readers merge what all batches derived, so the result is the same for any
split of the stream into batches.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellate.session import HadoopFS

Partial = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_setting = threading.Lock()


class FirstArrivalState:
    """What the committed batches of one stream derived from their first arrivals, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    def _commits(self) -> dict[int, str]:
        out = {}
        for name in self.fs.list_names(f"{self.root}/_commits"):
            if name.isdigit():
                out[int(name)] = self.fs.read_text(f"{self.root}/_commits/{name}").strip()
        return out

    def committed(self, batch_id: int) -> bool:
        return self.fs.exists(f"{self.root}/_commits/{batch_id}")

    def partials(self) -> DataFrame | None:
        """What all committed batches derived; nothing before the first commit."""
        paths = [f"{self.root}/partials/batch={b}/attempt={a}" for b, a in sorted(self._commits().items())]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, batch_id: int, attempt: str) -> None:
        self.fs.write_text(f"{self.root}/_commits/{batch_id}", attempt, overwrite=False)


def write_partial_batch(state: FirstArrivalState, arrivals: DataFrame, batch_id: int, partial: Partial) -> None:
    """Store and commit what ``partial`` derives from one batch of first arrivals; replays do nothing."""
    if state.committed(batch_id):
        return
    attempt = uuid.uuid4().hex[:12]
    partial(arrivals).write.mode("errorifexists").parquet(f"{state.root}/partials/batch={batch_id}/attempt={attempt}")
    state.commit(batch_id, attempt)


def first_arrivals(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The streaming rows that are the first arrival of their key over the whole stream.

    Within one micro-batch the earliest row by ``order_by`` wins; a key seen in an earlier
    batch emits nothing.  Null key parts equal each other.  Write the result in update mode.
    """
    marked = stream.select(F.struct(*stream.columns).alias("_row"), *keys, F.current_timestamp().alias("_batch"),
                           *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(order_by)])
    arrival = F.struct("_batch", *[f"_order_{i}" for i in range(len(order_by))])
    first = marked.groupBy(*keys).agg(
        F.min_by("_row", arrival).alias("_first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_latest"))
    return first.where(F.col("_since") == F.col("_latest")).select("_first.*")


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Streams started inside take ``count`` as their number of partitions; the session's setting returns afterwards."""
    with _setting:
        before = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, before)


def start_first_arrival_stream(
    stream: DataFrame,
    state_root: str,
    checkpoint_location: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partial: Partial,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that stores what ``partial`` derives from the first arrivals of each batch.

    ``state_partitions`` (default: one per core) counts at the first start; a restart keeps that number.
    """
    store = FirstArrivalState(stream.sparkSession, state_root)
    writer = (first_arrivals(stream, keys, order_by).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_partial_batch(store, batch, batch_id, partial))
              .option("checkpointLocation", checkpoint_location))
    if trigger:
        writer = writer.trigger(**trigger)
    spark = stream.sparkSession
    with _shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        return writer.start()


def merged_partials(
    spark: SparkSession, state_root: str, keys: Sequence[str], merges: dict[str, Callable], empty_schema: str
) -> DataFrame:
    """Merge the committed partial aggregates by ``keys`` with one merge function per column."""
    parts = FirstArrivalState(spark, state_root).partials()
    if parts is None:
        return spark.createDataFrame([], empty_schema)
    return parts.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in merges.items()])
