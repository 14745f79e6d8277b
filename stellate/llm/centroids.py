"""Clusters of vectors around centroids, by repeated assignment and averaging in whole numbers.

Vectors are laid out along a Hilbert curve and packed into blocks of neighbours, each with the least
and the greatest value of every component.  The distance from a centroid to that box bounds its
distance to every vector inside, so most centroids are ruled out for a block as a whole; the
vectors are compared with the rest exactly.  If one centroid is left, the stored sum of the block
stands for its vectors.  The blocks are written once and read in every round; a round brings one
sum per centroid to the driver.

All values are whole numbers, so results do not depend on how the rows are spread.  Left out are
vectors of another length, with a null or non-finite component, or with one that reaches 2**26 when
scaled, for which squared distances would not fit a long.  A null id counts as the text ``null`` when
the first centroids are drawn; rows that repeat an id are vectors of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.rows import id_key, id_value
from stellate.session import materialize
from stellate.sources import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
CURVE_BITS = 2
BLOCK_ROWS = 1024
_LIMIT = 2**26
_MOST = 2**63 - 1
OUTPUT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (numbers of ``bits`` bits), as bytes that sort alike.

    Reflections and exchanges of axes are undone from the highest bit down (Skilling's transform),
    for all rows at once.
    """
    axes = np.ascontiguousarray(cells.T).astype(np.uint8)
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        low = np.uint8(high - 1)
        for axis in axes:
            is_set = (axis & high) != 0
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low).astype(np.uint8)
            axes[0] ^= np.where(is_set, low, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros(axes.shape[1], np.uint8)
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(axes[-1] & high, high - 1, 0).astype(np.uint8)
    axes ^= flip
    planes = [(axes >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def whole_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_key`` and ``point`` (whole numbers) of the vectors that can be clustered."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < _LIMIT))
    return rows.where((F.size(vector) == dimensions) & fits).select(
        id_key(vec_id).alias("vec_key"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point"))


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def curve_blocks(points: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Blocks of vectors that are close on the curve: their keys and values, box and sum; written once.

    Equal vectors share a place on the curve, so their keys spread them over partitions.
    """
    ends = points.agg(*[f(F.col("point")[i]) for f in (F.min, F.max) for i in range(dimensions)]).first()
    if ends is None or ends[0] is None:
        low = high = np.zeros(dimensions)
    else:
        low, high = np.array(ends, np.float64).reshape(2, -1)
    step = (high - low + 1) / (1 << CURVE_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = hilbert_keys(((_points(batch.column("point")) - low) // step).astype(np.uint8), CURVE_BITS)
                curve = pa.array([k.tobytes() for k in keys], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_key"), curve, batch.column("point")], ["vec_key", "curve", "point"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = _points(part.column("point")).astype(np.int32)
                yield pa.RecordBatch.from_pylist([{
                    "keys": part.column("vec_key").to_numpy().tobytes(), "points": values.tobytes(), "low": values.min(0).tolist(),
                    "high": values.max(0).tolist(), "total": values.sum(0, dtype=np.int64).tolist()}], block_schema)

    block_schema = pa.schema([("keys", pa.binary()), ("points", pa.binary()), ("low", pa.list_(pa.int64())),
                              ("high", pa.list_(pa.int64())), ("total", pa.list_(pa.int64()))])
    placed = points.mapInArrow(place, "vec_key long, curve binary, point array<int>")
    ordered = placed.repartitionByRange("curve", F.xxhash64("vec_key")).sortWithinPartitions("curve").select("vec_key", "point")
    return materialize(ordered.mapInArrow(pack, "keys binary, points binary, low array<long>, high array<long>, total array<long>"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a vector inside the box, in ascending order."""
    near = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    far = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((near * near).sum(1) <= (far * far).sum(1).min())


def nearest(points: np.ndarray, among: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number wins a tie."""
    distances = np.stack([np.einsum("ij,ij->i", gap, gap) for gap in (points - centroids[c] for c in among)])
    best = distances.argmin(0)
    return among[best], distances[best, np.arange(len(points))]


def _boxes(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for i, (low, high) in enumerate(zip(_points(batch.column("low")), _points(batch.column("high")))):
        yield i, candidates(low, high, centroids)


def _block_points(batch: pa.RecordBatch, i: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(batch.column("points")[i].as_py(), np.int32).reshape(-1, dimensions).astype(np.int64)


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            for i, among in _boxes(batch, centroids):
                if len(among) == 1:
                    total[among[0]] += batch.column("total")[i].values.to_numpy()
                    count[among[0]] += len(batch.column("keys")[i].as_py()) // 8
                    continue
                points = _block_points(batch, i, dimensions)
                cluster, _ = nearest(points, among, centroids)
                for c in among:
                    total[c] += points[cluster == c].sum(0)
                count += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "count", "total"])

    found = blocks.mapInArrow(sums, "cluster int, count long, total array<long>").groupBy("cluster").agg(
        F.sum("count").alias("n"), *[F.sum(F.col("total")[i]) for i in range(dimensions)])
    moved = centroids.copy()
    for cluster, n, *total in found.where("n > 0").collect():
        moved[cluster] = np.array(total, np.int64) // n
    return moved


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS) -> DataFrame:
    """The cluster of every vector and the squared distance to its centroid, with sums and a digest per cluster.

    The first centroids are the vectors whose ids, prefixed by ``seed``, have the least SHA-256 digests.
    With fewer vectors than ``clusters`` each vector starts one; without any the result is empty.
    Sums of distances that a long cannot hold are given as the greatest long.
    """
    spark, points = rows.sparkSession, whole_vectors(rows, dimensions=dimensions)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_value(F.col("vec_key")).cast("string"), F.lit("null")))
    first = points.orderBy(F.sha2(name, 256), "point").limit(clusters).select("point").collect()
    if not first:
        return spark.createDataFrame([], OUTPUT)
    centroids = np.array([r.point for r in first], np.int64)
    blocks = curve_blocks(points, dimensions)
    for _ in range(rounds):
        centroids = next_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, among in _boxes(batch, centroids):
                cluster, distance = nearest(_block_points(batch, i, dimensions), among, centroids)
                keys = np.frombuffer(batch.column("keys")[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_key", "cluster", "distance"])

    assigned = materialize(blocks.mapInArrow(assign, "vec_key long, cluster int, distance long"), "assigned-vectors")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list) -> F.Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select(
        id_value(F.col("vec_key")).alias("vec_id"), "cluster", "distance",
        of_cluster([min(sums.get(c, 0), _MOST) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(min(sum(sums.values()), _MOST)).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of all ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
