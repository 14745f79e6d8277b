"""Benchmark passages inside training documents, found by a prefix-filtered join.

Every item is cut into windows of ten words.  A window can only occur where its rarest word
does, so only that word is joined with the corpus; the match gives the place where the window
would have to start, length and position bounds discard impossible places, and the rest is compared
word by word.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.rows import ascii_lower, id_key, id_value
from stellate.session import materialize
from stellate.sources import read_table

WINDOW_WORDS = 10
BROADCAST_ROWS = 200_000


def text_words(text: Column) -> Column:
    """Words in order: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", -1)
    return F.filter(parts, lambda w: w != "")


def _small(df: DataFrame) -> DataFrame:
    """A written table, broadcast if it has few enough rows; Spark shuffles a larger one."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All runs of ``size`` words of each item (``item_id``, ``window``); shorter items are one run."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    each = words.where(F.size("words") > 0).select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return each.select("item_id", F.slice("words", F.col("at") + 1, size).alias("window")).distinct()


def _prefix_words(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word (``word``) and that word's place (``offset``)."""
    each = windows.select("window", F.posexplode("window").alias("offset", "word")).distinct()
    counted = each.join(occurrences, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    found = counted.groupBy("window").agg(rarest).where("rarest.n > 0")
    return found.select("rarest.word", "rarest.offset", "window")


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats benchmark items.

    A document word is hit if it lies in a run of ``size`` words that some item also has; an item
    of fewer words, but not none, must occur whole.  Null texts have no words.  Items without an
    id count as one item with an empty id.  Rows that repeat a document id are judged one by one.

    Returns ``doc_key``, ``text_hash``, ``n_words``, ``n_hit`` and ``item_ids`` (sorted) for each row.
    """
    words = docs.select(id_key("doc_id").alias("doc_key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                        text_words(F.col("text")).alias("words"))
    windows = materialize(item_windows(items, size), "item-windows")
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    spoken = words.select(F.explode("words").alias("word"))
    occurrences = materialize(spoken.join(_small(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    prefixes = materialize(_prefix_words(windows, occurrences), "prefix-words")

    places = words.select("doc_key", "text_hash", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    possible = (places.join(_small(prefixes), "word")
                .where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
                .select("doc_key", "text_hash", F.struct(start.alias("start"), "window").alias("place")))
    possible = possible.groupBy("doc_key", "text_hash").agg(F.collect_set("place").alias("places"))
    judged = words.join(possible, ["doc_key", "text_hash"], "left")
    found = F.filter("places", lambda p: F.slice("words", p.start + 1, F.size(p.window)) == p.window)
    judged = materialize(judged.select("doc_key", "text_hash", F.size("words").cast("long").alias("n_words"), found.alias("found")), "found-windows")

    hit = F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p.start, p.start + F.size(p.window) - 1))))
    sources = (judged.select("doc_key", "text_hash", F.explode("found.window").alias("window")).distinct()
               .join(_small(windows), "window").groupBy("doc_key", "text_hash")
               .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    counted = judged.select("doc_key", "text_hash", "n_words", F.coalesce(F.size(hit), F.lit(0)).alias("n_hit"))
    return counted.join(sources, ["doc_key", "text_hash"], "left").select(
        "doc_key", "text_hash", "n_words", F.greatest("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat items of ``benchmark``, and which items those are."""
    found = contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        id_value(F.col("doc_key")).alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


BENCHMARK_CONTAMINATION_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
b AS (SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
bw AS (SELECT DISTINCT item_id, w[i:i + 9] AS run, least(len(w), 10) AS n
       FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 9, 1))) AS i FROM b WHERE len(w) > 0)),
sizes AS (SELECT DISTINCT n FROM bw),
dw AS (SELECT doc_id, i, n, w[i:i + n - 1] AS run
       FROM (SELECT doc_id, w, n, unnest(generate_series(1, len(w) - n + 1)) AS i FROM d, sizes WHERE len(w) >= n)),
hits AS (SELECT doc_id, i, dw.n, item_id FROM dw JOIN bw ON dw.run = bw.run AND dw.n = bw.n),
places AS (SELECT doc_id, count(DISTINCT p) AS n_hit FROM (SELECT doc_id, unnest(generate_series(i, i + n - 1)) AS p FROM hits) GROUP BY doc_id),
named AS (SELECT doc_id, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS ids
          FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS item_id FROM hits) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM d LEFT JOIN places USING (doc_id) LEFT JOIN named USING (doc_id)"""
