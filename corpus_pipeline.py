"""From raw documents to training tokens, as stages that each read what the one before has kept.

Every stage takes the session, its input rows and the folder of the labelled and benchmark tables,
and returns a DataFrame.  All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.contamination import contaminated_words
from stellate.llm.lines import drop_repeated_lines
from stellate.llm.near_duplicates import near_duplicate_groups
from stellate.llm.pieces import encode_and_decode
from stellate.llm.quality import KEEP_SCORE, quality_score, train_quality
from stellate.llm.rows import id_key
from stellate.session import materialize
from stellate.sources import read_table


def _by_key(docs: DataFrame, keys: DataFrame, how: str, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose id and text are (``left_semi``) or are not (``left_anti``) among ``keys``."""
    rows = docs.select(F.struct("*").alias("row"), id_key("doc_id").alias("doc_key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = rows.join(keys, ["doc_key", "text_hash"], how)
    return (found.dropDuplicates(["doc_key", "text_hash"]) if once else found).select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_score(train_quality(docs, read_table(spark, folder, "labels")))
    return docs.where(score("text") >= KEEP_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier document has; ``n_chars`` follows the text."""
    rows = drop_repeated_lines(docs).select("row.*")
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated."""
    first = near_duplicate_groups(docs).where("kept").select("doc_key", "text_hash")
    return _by_key(docs, first, "left_semi", once=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contaminated_words(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_key", "text_hash")
    return _by_key(docs, found, "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their piece ids, and whether these decode to the same text."""
    out = encode_and_decode(docs)
    return out.withColumn("lossless", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
