"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Signatures come from BagMinHash: each shingle owns a Poisson process over the levels of its
weight (how often it occurs), and a signature component is the earliest point dealt to it, so two
documents agree in a component with the probability of their multiset similarity.  Signatures are
cut into bands; documents that share a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.components import connected_components
from stellate.llm.rows import id_value, keyed_texts
from stellate.llm.words import mix, shingle_hashes
from stellate.session import materialize
from stellate.sources import read_table

MIN_SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 5
STAR_PASSES = 2
# Words of 64 bits in the sketch that tells how far two shingle sets are apart at least.
SKETCH_WORDS = 16
# Words of 64 bits in the broadcast filter that tells which texts need no comparison: 2 MB.
FILTER_WORDS = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_signature(items: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The times of the first points in ``size`` components, for a bag of weighted 64-bit items.

    Weight levels are split at powers of two.  Each part an item reaches runs one process, whose
    points fall evenly on the part's levels and count if they lie below the item's weight.
    Points later than ``limit`` cannot be first once all components are filled, so
    nearly all items end after one comparison; a limit that proves too early is doubled.
    """
    reach = [(0, 1), *((1 << j, 1 << j) for j in range(int(weights.max()).bit_length()))]
    parts = [(items[weights > low], weights[weights > low], low, width) for low, width in reach]
    seed = np.concatenate([mix(x + np.array([low], np.uint64) * _STEP) for x, _, low, _ in parts])
    room = np.concatenate([(w - low) / width for _, w, low, width in parts])
    rate = np.concatenate([np.full(len(x), float(size * width)) for x, _, _, width in parts])
    limit = (np.log(size) + 5) / weights.sum()
    while True:
        first = np.full(size, np.inf)
        at, left, share, speed = np.zeros(len(seed)), seed, room, rate
        while len(left):
            left = left + _STEP
            bits = mix(left)
            at = at - np.log(_uniform(bits)) / speed
            early = at <= limit
            at, left, share, speed = at[early], left[early], share[early], speed[early]
            dealt = mix(bits[early] ^ _STEP)
            counts = _uniform(mix(dealt + _STEP)) < share
            np.minimum.at(first, (dealt[counts] % np.uint64(size)).astype(np.int64), at[counts])
        if np.isfinite(first).all():
            return first
        limit *= 2


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit fingerprint of each text's shingle bag, and the hashes of its signature's bands."""
    salt = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        bag, twin, bands = [], [], []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("text_hash").to_pylist()):
            shingles, counts = np.unique(shingle_hashes(text), return_counts=True)
            if not len(shingles):
                bag.append(own), twin.append(0), bands.append([])
                continue
            each = mix(shingles + counts.astype(np.uint64) * _STEP)
            bag.append(int(each.sum().astype(np.int64))), twin.append(int(mix(each).sum().astype(np.int64)))
            points = bag_signature(shingles, counts, BANDS * BAND_SIZE).view(np.uint64).reshape(BANDS, BAND_SIZE)
            key = salt
            for i in range(BAND_SIZE):
                key = mix(key * _STEP + points[:, i])
            bands.append(key.astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_key"), batch.column("text_hash"), pa.array(bag, pa.int64()), pa.array(twin, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_key", "text_hash", "bag", "twin", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as a set: the second, third ... occurrence of a shingle is an element of its own.

    With it comes a sketch: one bit per residue of the elements, set if an odd number of them has it.
    """
    for batch in batches:
        sets, sketches = [], []
        for text in batch.column("text").to_pylist():
            shingles = np.sort(shingle_hashes(text))
            starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
            repeat = np.arange(len(shingles)) - np.repeat(starts, np.diff(np.r_[starts, len(shingles)]))
            elements = np.unique((mix(shingles + repeat.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32))
            odd = np.bincount(elements % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
            sets.append(elements.view(np.int32)), sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(sets, pa.list_(pa.int32())), pa.array(sketches, pa.list_(pa.int64()))],
            ["node", "shingles", "sketch"])


def _may_be_similar(least: float) -> Column:
    """False only for pairs whose sets cannot overlap by ``least``.

    Every bit in which two sketches differ stands for at least one element that only one set has.
    """
    apart = sum((F.bit_count(F.col("x_sketch")[i].bitwiseXOR(F.col("y_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return apart * F.lit(1 + least) <= (F.col("x_size") + F.col("y_size")) * F.lit(1 - least) + F.lit(1e-6)


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose multisets of shingles overlap by at least ``least``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").where(F.size("x") > 0).join(right, "b")
            .where(shared >= F.lit(least) * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and some others.

    Each wanted key sets one bit of a filter of fixed size, so what is broadcast does not grow with
    the data.  The fuller the filter, the more other rows pass; a wanted row always does.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def near_duplicate_groups(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """The group of each row: ``doc_key``, ``text_hash``, ``group_key`` (the group's smallest id) and ``kept``.

    Two documents are linked if the multisets of their five-word shingles have a Jaccard
    similarity of ``least`` or more; groups are what links connect.  Texts with equal bags are
    compared once.  Texts without any word, empty and null ones among them, are grouped only with
    equal texts.  Different texts under one id are documents of their own.  Of each group the text with
    the smallest id is kept, and of several under that id the one with the smallest hash.  Of rows that
    repeat both id and text one is kept.

    Large groups are joined by comparing each band's members with one of them: first with the one
    that shares bands with most others, which tends to be the text that the others are variants of,
    then with another.  Only members still in different groups are then compared with each other,
    so no link is lost and a group of near copies does not meet itself; short sketches first rule
    out the pairs that are too far apart to be linked.
    """
    signed = keyed_texts(docs).mapInArrow(_bands, "doc_key long, text_hash long, bag long, twin long, bands array<long>")
    # The row numbers are stored with the signatures, so they stay as they are.
    signed = materialize(signed.withColumn("row_number", F.monotonically_increasing_id()), "signatures")
    copies = materialize(signed.groupBy("bag", "twin").agg(
        F.min(F.struct("doc_key", "text_hash", "row_number")).alias("first"), F.any_value("bands").alias("bands")), "copies")
    copies = copies.select("bag", "twin", "first", F.xxhash64("first.doc_key", "first.text_hash").alias("node"), "bands")
    banded = copies.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(shared, "band"), "bands")
    company = members.groupBy("node").agg((-F.sum("n")).alias("order"))
    members = materialize(members.join(company, "node").select("band", "node", "order"), "bands")
    wanted = members.select("node").distinct()
    texts = keyed_texts(docs).select(F.xxhash64("doc_key", "text_hash").alias("node"), "text")
    sets = materialize(_likely_among(texts, wanted, "node").join(wanted, "node").mapInArrow(_shingle_sets, "node long, shingles array<int>, sketch array<long>"), "shingles")

    links, groups = None, wanted.select("node", F.col("node").alias("component"))
    for turn in range(STAR_PASSES + 1):
        placed = materialize(members.join(groups, "node", "left")
                             .select("band", "node", "order", F.coalesce("component", "node").alias("component")), "placed")
        open_bands = placed.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct((F.xxhash64("node") if turn else F.col("order")).alias("order"), F.col("node").alias("a"), F.col("component").alias("own"))).alias("lead"))
        open_bands = open_bands.where("low < high")
        if turn < STAR_PASSES:
            pairs = placed.join(open_bands, "band").where("component <> lead.own").select(
                F.least("lead.a", "node").alias("a"), F.greatest("lead.a", "node").alias("b"))
        else:
            sketches = sets.select("node", F.size("shingles").alias("size"), "sketch")
            apart = placed.join(open_bands.select("band"), "band").join(sketches, "node")
            pairs = (apart.select("band", F.col("node").alias("a"), F.col("component").alias("own"), F.col("size").alias("x_size"), F.col("sketch").alias("x_sketch"))
                     .join(apart.select("band", F.col("node").alias("b"), "component", F.col("size").alias("y_size"), F.col("sketch").alias("y_sketch")), "band")
                     .where("own < component").where(_may_be_similar(least)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        found = materialize(_similar(pairs.distinct(), sets, least), "similar")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    firsts = groups.join(copies.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("least"))
    placed = (copies.select("bag", "twin", "node", "first").join(groups.join(firsts, "component").select("node", "least"), "node", "left")
              .select("bag", "twin", F.coalesce("least", "first").alias("least")))
    return signed.select("doc_key", "text_hash", "row_number", "bag", "twin").join(placed, ["bag", "twin"]).select(
        "doc_key", "text_hash", F.col("least.doc_key").alias("group_key"), (F.struct("doc_key", "text_hash", "row_number") == F.col("least")).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(id_value(F.col("doc_key")).alias("doc_id"), id_value(F.col("group_key")).alias("group_id"), "kept")
