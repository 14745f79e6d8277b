"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learnt on a sample turn vectors into balanced 64-bit codes, one for each rotation.  Codes are
cut into parts, one table each; vectors that differ in at most one bit of some part are candidates,
each pair taken from the first table that has it.  One code finds about three in four of the pairs at
cosine 0.9, all of them together nearly every one.  Candidates with close codes are compared by the cosine
of the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.components import connected_components
from stellate.llm.rows import id_key, id_value
from stellate.session import materialize
from stellate.sources import read_table

MIN_COSINE = 0.9
SAMPLE_ROWS = 10_000
CODE_BITS = 64
MOST_CODES = 12
RECALL = 0.98
LEAST_PART = 16
MAX_DISTANCE = 22
ROUNDS = 30


def learn_rotation(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = ROUNDS, seed: int = 0) -> np.ndarray:
    """A projection of centred vectors whose signs lose as little as possible (iterative quantisation).

    Each ``seed`` starts from another turn and ends in another projection.
    """
    size = sample.shape[1]
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    if size < bits:
        axes = np.concatenate([axes, np.random.default_rng(2 + 2 * seed).normal(size=(size, bits - size)) / np.sqrt(size)], axis=1)
    spun = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(1 + 2 * seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(spun @ turn >= 0, 1.0, -1.0).T @ spun)
        turn = (left @ right).T
    return axes @ turn


def codes_needed(cosine: float, part: int, tables: int) -> int:
    """How many codes let a pair of this cosine meet in some part, off by a bit at most, with the probability ``RECALL``.

    A bit differs as often as the angle between the vectors is a part of half a turn.
    """
    differs = np.arccos(np.clip(cosine, 0, 1)) / np.pi
    meets = (1 - differs) ** part + part * differs * (1 - differs) ** (part - 1)
    return 1 + int(np.log(1 - RECALL) / np.log1p(-min(meets, RECALL)) / tables)


def _usable(column: str) -> Column:
    """Not null, finite in all components and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _unit(vector: list[float]) -> np.ndarray:
    """The vector at length one; very large and very small components do not overflow."""
    scaled = np.asarray(vector) / np.abs(vector).max()
    return scaled / np.sqrt(scaled @ scaled)


def _coder(models: dict[int, tuple[np.ndarray, np.ndarray]]):
    def code(vector: list[float]) -> np.ndarray:
        mean, rotation = models[len(vector)]
        return np.packbits((_unit(vector) - mean) @ rotation >= 0).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [code(v) for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names, "codes"])
    return run


def _close(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c) for c in ("x", "y"))
            at = x.offsets.to_numpy()[:-1] - x.offsets[0].as_py()
            x, y = x.flatten().to_numpy(), y.flatten().to_numpy()
            if len(at):
                x, y = (v / np.repeat(np.maximum.reduceat(np.abs(v), at), np.diff(np.r_[at, len(v)])) for v in (x, y))
                dot, xx, yy = (np.add.reduceat(v, at) for v in (x * y, x * x, y * y))
                near = dot / np.sqrt(xx * yy) >= least
                yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("a", "b")], ["a", "b"])
    return run


def near_embeddings(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more.

    Returns ``vec_key``, ``n_links`` (other vectors linked to this one) and ``component_key`` (the
    smallest id that links reach) for every row.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, and only vectors of one length are compared.  Equal
    vectors are compared once and counted as often as they occur.

    The rotations are learnt from at most ``SAMPLE_ROWS`` vectors; all are indexed.  No pair below
    ``least`` is returned.  The parts of a code by which vectors meet have about as many bits as the number
    of vectors, so that few meet by chance, and the number of codes follows from the recall wanted.
    """
    rows = vectors.select(id_key("vec_id").alias("vec_key"), F.when(_usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector"))
    hashed = rows.select("vec_key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"), "vector")
    classes = hashed.where("vector is not null").groupBy("h1", "h2").agg(
        F.min("vec_key").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = materialize(classes, "vectors")
    sample = classes.orderBy("h1", "h2").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    own = {size: np.stack([_unit(v) for v in sample if len(v) == size] or [np.zeros(size)])
           for size in [r.size for r in classes.select(F.size("vector").alias("size")).distinct().collect()]}
    part = max(LEAST_PART, (classes.count() - 1).bit_length())
    tables, means, n_codes = max(1, CODE_BITS // part), {}, 1
    for size, unit in own.items():
        # Without what all vectors share, a pair at the threshold is further apart.  Where they share so
        # much that no number of codes would do, most pairs are linked anyway, and nothing is taken off.
        mean = unit.mean(axis=0)
        needed = codes_needed((least - mean @ mean) / max(1 - mean @ mean, 1e-9), part, tables)
        means[size] = mean if needed <= MOST_CODES else np.zeros(size)
        n_codes = max(n_codes, needed if needed <= MOST_CODES else codes_needed(least, part, tables))
    models = {size: (means[size], np.concatenate([learn_rotation(vectors - means[size], seed=seed) for seed in range(n_codes)], axis=1))
              for size, vectors in own.items()}
    coded = materialize(classes.select("node", "vector").mapInArrow(_coder(models), "node long, vector array<double>, codes array<long>"), "codes")

    def piece(code: Column, table: int) -> Column:
        return F.shiftrightunsigned(code, table * part).bitwiseAND((1 << part) - 1)

    codes = coded.select("node", "codes", F.size("vector").alias("size"))
    slots = [(code, table) for code in range(n_codes) for table in range(tables)]
    parts = F.posexplode(F.array(*[piece(F.col("codes")[code], table) for code, table in slots]))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(part)])
    index = codes.select(F.col("node").alias("b"), F.col("codes").alias("others"), "size", parts.alias("slot", "key"))
    probes = codes.select(F.col("node").alias("a"), "codes", "size", parts.alias("slot", "own"))
    probes = probes.select("a", "codes", "size", "slot", F.explode(F.transform(flips, lambda f: F.col("own").bitwiseXOR(f))).alias("key"))
    differ = [F.col("codes")[code].bitwiseXOR(F.col("others")[code]) for code in range(n_codes)]
    first = F.coalesce(*[F.when(F.bit_count(piece(differ[code], table)) <= 1, F.lit(slot)) for slot, (code, table) in enumerate(slots)])
    distance = sum((F.bit_count(d) for d in differ), F.lit(0))
    pairs = (probes.join(index, ["size", "slot", "key"]).where("a < b").where(F.col("slot") == first)
             .where(distance <= n_codes * MAX_DISTANCE).select("a", "b"))
    compared = (pairs.join(coded.select(F.col("node").alias("a"), F.col("vector").alias("x")), "a")
                .join(coded.select(F.col("node").alias("b"), F.col("vector").alias("y")), "b"))
    links = materialize(compared.select("a", "b", "x", "y").mapInArrow(_close(least), "a long, b long"), "vector-links")

    sizes = classes.select("node", "copies")
    both = links.union(links.select("b", "a"))
    degree = (both.join(sizes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others")))
    placed = (classes.select("h1", "h2", "node", "copies").join(degree, "node", "left").join(connected_components(links), "node", "left")
              .select("h1", "h2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_key")))
    return hashed.select("vec_key", "h1", "h2").join(placed, ["h1", "h2"], "left").select(
        "vec_key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_key", "vec_key").alias("component_key"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all rows of ``embeddings``, and which vector of each component to keep."""
    found = near_embeddings(read_table(spark, folder, "embeddings"))
    return found.select(id_value(F.col("vec_key")).alias("vec_id"), "n_links", id_value(F.col("component_key")).alias("component_id"),
                        (F.col("vec_key") == F.col("component_key")).alias("kept"))
