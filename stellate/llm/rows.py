"""Row keys and small table helpers that the corpus operators share.

Operators read only the columns they name; any others, whatever they are called, are ignored.
A null id counts as one id smaller than all others.  Rows that repeat an id are told apart by
their text, so every input row gets its own answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = -(2**63) + 1
HELD_OUT_FOLD = 2


def id_key(column: str) -> Column:
    """The id as a long that is never null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_value(key: Column) -> Column:
    """The id that ``id_key`` stood for."""
    return F.when(key != NO_ID, key)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_key``, ``text_hash`` and ``text`` (null becomes empty) of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(id_key("doc_id").alias("doc_key"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def held_out(column: str) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == HELD_OUT_FOLD, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts that are all ASCII take the faster ``lower``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, upper, upper.lower())).otherwise(F.lower(text))
