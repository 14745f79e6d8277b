"""Removal of byte strings that occur earlier in the corpus, by a distributed suffix sort.

A string of ``LENGTH`` bytes repeats only where its suffix starting at the least 16-gram hash does.
Each text is therefore cut into segments: the strings that share one such anchor, about one per
40 bytes.  Whole segments are first compared by hash, which settles copied passages.  What is
left, segments that share an anchor but differ around it, is range-partitioned by the leading bytes
of the suffix at the anchor and by document (Spark samples the splitters), and each partition sorts
its strings by multikey quicksort, in portions of bounded size, to find those that occur earlier.
Strings around an anchor too frequent for one portion are then settled one by one: each portion passes
on the first of every kind.

Texts only travel compressed, for the two steps that read them again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stellate.llm.rows import id_value, keyed_texts
from stellate.llm.words import mix
from stellate.session import materialize
from stellate.sources import read_table

LENGTH = 100
GRAM = 16
_WINDOW = LENGTH - GRAM + 1
_PARTS, _PART = 4, -(-_WINDOW // 4)
_BLOCK = 1 << 18
_TOGETHER = 20_000

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_RISING = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK + LENGTH, _BASE, np.uint64)])
_FALLING = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64)])


def _block_segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    spelled = _BYTE[data]
    sums = np.cumsum(np.r_[np.uint64(0), spelled * _RISING[:len(data)]], dtype=np.uint64)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * _FALLING[:len(data) - GRAM + 1])
    least = (grams & ~np.uint64(_BLOCK * 2 - 1)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= _WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (_WINDOW - width)], least[_WINDOW - width:])
    anchor = (least & np.uint64(_BLOCK * 2 - 1)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(np.r_[start, len(anchor)])
    anchor = anchor[start]
    whole = mix((sums[start + count + LENGTH - 1] - sums[start]) * _FALLING[start] + count.astype(np.uint64))
    return grams[anchor].astype(np.int64), whole.astype(np.int64), start, count, anchor


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per segment of a text: hash at the anchor, hash of the segment, first string's start, number of strings, anchor."""
    found = []
    for at in range(0, max(len(data) - LENGTH + 1, 0), _BLOCK):
        lead, whole, start, count, anchor = _block_segments(data[at:at + _BLOCK + LENGTH - 1])
        found.append((lead, whole, start + at, count, anchor + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments as ``lead``, ``whole``, ``doc_key``, ``text_hash`` and ``place``.

    A place packs the first start, 7 bits of the way to the anchor and 7 of the number of strings.
    """
    for batch in batches:
        out = [[np.zeros(0, np.int64)] * 5]
        for text, doc, own in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_key", "text_hash"))):
            lead, whole, start, count, anchor = segments(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
            out.append([lead, whole, np.full(len(lead), doc), np.full(len(lead), own), (start << 14) | ((anchor - start) << 7) | count])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["lead", "whole", "doc_key", "text_hash", "place"])


def _changes(last: tuple | None, *columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first is compared with ``last``."""
    return np.r_[last != tuple(c[0] for c in columns), np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted segments, those that an earlier one equals (``copy``) and those to compare string by string.

    The latter are the first of their kind whose anchor also stands in other segments, or may do so in
    the partitions before and after this one.  Equal rows come from rows of one document and count once.
    """
    def rows(copy: bool, doc: np.ndarray, own: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), copy)), pa.array(doc), pa.array(own), pa.array(place)],
                                          ["copy", "doc_key", "text_hash", "place"])

    row, last, edge, waiting = None, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        lead, whole, doc, own, place = (batch.column(c).to_numpy() for c in ("lead", "whole", "doc_key", "text_hash", "place"))
        edge = lead[0] if edge is None else edge
        single = _changes(row, lead, whole, doc, own, place)
        row = lead[-1], whole[-1], doc[-1], own[-1], place[-1]
        if not single.any():
            continue
        lead, whole, doc, own, place = (c[single] for c in (lead, whole, doc, own, place))
        fresh = _changes(last, lead, whole)
        last = lead[-1], whole[-1]
        yield rows(True, doc[~fresh], own[~fresh], place[~fresh])
        lead, doc, own, place, sent = lead[fresh], doc[fresh], own[fresh], place[fresh], np.zeros(fresh.sum(), bool)
        if waiting is not None:
            lead, doc, own, place, sent = (np.r_[a, b] for a, b in zip(waiting, (lead, doc, own, place, sent)))
        if len(lead):
            same = np.diff(lead) == 0
            shared = np.r_[False, same] | np.r_[same, False] | (lead == edge)
            now = shared & ~sent
            yield rows(False, doc[now], own[now], place[now])
            waiting = lead[-1:], doc[-1:], own[-1:], place[-1:], (sent | now)[-1:]
    if waiting is not None and not waiting[4][0]:
        yield rows(False, *waiting[1:4])


@F.pandas_udf(BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: zlib.compress(t.encode("utf-8", "replace"), 1))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open segments, cut by how far before the anchor strings start.

    The key ``lead`` has all bytes that the strings of one part share: the suffix at the anchor, then what is before it.
    """
    names = ["lead", "part", "doc_key", "text_hash", "start", "before", "count", "bytes"]
    types = [pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        out = []
        for packed, doc, own, places in zip(*(batch.column(c).to_pylist() for c in ("packed", "doc_key", "text_hash", "places"))):
            text = zlib.decompress(packed)
            for place in places:
                low, count = place >> 14, place & 127
                anchor = low + ((place >> 7) & 127)
                for part in range((anchor - low - count + 1) // _PART, (anchor - low) // _PART + 1):
                    first = max(low, anchor - part * _PART - _PART + 1)
                    end = min(low + count, anchor - part * _PART + 1)
                    lead = text[anchor:anchor + LENGTH - min(part * _PART + _PART, _WINDOW) + 1] + text[anchor - part * _PART:anchor]
                    out.append((lead, part, doc, own, first, anchor - first, end - first, text[first:end + LENGTH - 1]))
        for at in range(0, len(out), _TOGETHER):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at:at + _TOGETHER]), types)], names)


def later_equals(strings: np.ndarray) -> np.ndarray:
    """Rows of a byte matrix that equal an earlier row, by multikey quicksort on eight bytes at a time.

    Each pass sorts only rows that still tie with others on all bytes so far.
    """
    words = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view(">u8")
    rows, group = np.arange(len(words)), np.zeros(len(words), np.int64)
    for column in range(words.shape[1]):
        key = words[rows, column].astype(np.uint64)
        order = np.lexsort((key, group))
        rows, key, group = rows[order], key[order], group[order]
        starts = np.r_[True, (np.diff(group) != 0) | (key[1:] != key[:-1])][:len(rows)]
        group = np.cumsum(starts)
        tied = ~(starts & np.r_[starts[1:], True][:len(rows)])
        rows, group = rows[tied], group[tied]
        if not len(rows):
            return rows
    return rows[np.r_[False, np.diff(group) == 0]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur earlier, as byte ranges of their documents, from rows sorted by suffix, part and place.

    Equal rows come from rows of one document and count once.  Rows with one suffix and part may be
    spread over portions and partitions.  Where that may be so, strings without an earlier equal in
    their portion also come out, with their bytes as ``string``.
    """
    names = ["doc_key", "text_hash", "start", "end", "string"]

    def judge(table: pa.Table, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
        table = table.append_column("spread", pa.array(spread)).combine_chunks().sort_by([(c, "ascending") for c in ("doc_key", "text_hash", "start")])
        doc, own_hash, start, before, count, spread = (table[c].to_numpy() for c in ("doc_key", "text_hash", "start", "before", "count", "spread"))
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        at = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
        row, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for back in range(_WINDOW):
            step = before - back
            own = np.flatnonzero((step >= 0) & (step < count))
            if not len(own):
                continue
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[own] + step[own]]
            later = np.zeros(len(own), bool)
            later[later_equals(strings)] = True
            row.append(own[later]), place.append((start + step)[own[later]])
            first = ~later & spread[own]
            if first.any():
                at_first = own[first]
                begin = (start + step)[at_first]
                held = pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(begin), [None, pa.py_buffer(strings[first].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[at_first]), pa.array(own_hash[at_first]), pa.array(begin), pa.array(begin + LENGTH), held.cast(pa.binary())], names)
        row, place = np.concatenate(row), np.concatenate(place)
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        breaks = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(place) != 1)][:len(row)])
        ends = np.r_[breaks[1:], len(row)][:len(breaks)] - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[row[breaks]]) for c in (doc, own_hash)]
            + [pa.array(place[breaks]), pa.array(place[ends] + LENGTH), pa.nulls(len(breaks), pa.binary())], names)

    def judged(table: pa.Table, open_end: bool) -> Iterator[pa.RecordBatch]:
        """Judge a portion that starts within the group ``edge`` or, with ``open_end``, may stop within its last one."""
        lead, part = table["lead"].to_pylist(), table["part"].to_pylist()
        ends = {edge, (lead[-1], part[-1])} if open_end else {edge}
        yield from judge(table, np.array([group in ends for group in zip(lead, part)]))

    last, waiting, edge = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        place = [batch.column(c).to_numpy() for c in ("doc_key", "text_hash", "start")]
        table = pa.Table.from_batches([batch]).filter(pa.array(_changes(last, *place)))
        last = tuple(c[-1] for c in place)
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        if edge is None:
            edge = waiting["lead"][0].as_py(), waiting["part"][0].as_py()
        if len(waiting) >= _TOGETHER:
            lead, part = waiting["lead"], waiting["part"].to_numpy()
            group, end = (lead[-1].as_py(), part[-1]), len(waiting) - 1
            while end and part[end - 1] == part[-1] and lead[end - 1].as_py() == group[0]:
                end -= 1
            if end:
                yield from judged(waiting.slice(0, end), False)
                waiting = waiting.slice(end)
            else:
                yield from judged(waiting, True)
                waiting, edge = None, group
    if waiting is not None and len(waiting):
        yield from judged(waiting, True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the given ranges."""
    for batch in batches:
        sizes, spans, kept = [], [], []
        for packed, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("packed", "starts", "ends"))):
            data = np.frombuffer(zlib.decompress(packed), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, np.array(starts or (), np.int64), 1)
            np.add.at(change, np.array(ends or (), np.int64), -1)
            gone = np.cumsum(change)[:-1] > 0
            sizes.append(len(data))
            spans.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
            ["doc_key", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of any ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one; strings may
    overlap, are judged on the input and never reach from one document into another.  Null texts are
    empty; shorter texts stay whole.  Texts of rows that repeat an id are ordered by a hash of the text, and
    equal rows are one document.

    Returns ``doc_key``, ``n_bytes``, ``spans`` (the removed ranges: start, end, start, end ...) and
    ``kept``, the remaining bytes, which need not be valid UTF-8.
    """
    texts = keyed_texts(docs)
    order = ["lead", "whole", "doc_key", "text_hash", "place"]
    sketch = texts.mapInArrow(_sketch, "lead long, whole long, doc_key long, text_hash long, place long")
    sifted = materialize(sketch.repartitionByRange(*order).sortWithinPartitions(*order)
                         .mapInArrow(_sift, "copy boolean, doc_key long, text_hash long, place long"), "segments")
    packed = texts.select("doc_key", "text_hash", _packed("text").alias("packed"))

    open_places = sifted.where("not copy").groupBy("doc_key", "text_hash").agg(F.collect_set("place").alias("places"))
    suffixes = packed.join(open_places, ["doc_key", "text_hash"]).mapInArrow(
        _suffixes, "lead binary, part int, doc_key long, text_hash long, start long, before int, count int, bytes binary")
    order = ["lead", "part", "doc_key", "text_hash", "start"]
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(compared.mapInArrow(_compare, "doc_key long, text_hash long, start long, end long, string binary"), "repeats")
    nth = F.row_number().over(Window.partitionBy("string").orderBy("doc_key", "text_hash", "start"))
    settled = found.where("string is not null").withColumn("nth", nth).where("nth > 1")
    found = found.where("string is null").union(settled.drop("nth")).drop("string")

    start = F.shiftright("place", 14)
    copies = sifted.where("copy").select("doc_key", "text_hash", start.alias("start"), (start + F.col("place").bitwiseAND(127) + LENGTH - 1).alias("end"))
    ranges = copies.union(found).groupBy("doc_key", "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return packed.join(ranges, ["doc_key", "text_hash"], "left").mapInArrow(_cut, "doc_key long, n_bytes long, spans array<long>, kept binary")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occur earlier in the corpus, and the digest of the rest."""
    out = without_repeats(read_table(spark, folder, "documents"))
    return out.select(id_value(F.col("doc_key")).alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
