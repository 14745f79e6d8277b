"""Secrets in texts, found through an inverted index of trigrams.

Each rule's expression is read for strings that every match must contain.  Their trigrams form
a Boolean query (all trigrams of one of the strings); postings of just these trigrams are
intersected, and only the texts left are searched with the expression.  A rule without such
strings searches all texts.  Every step is a DataFrame expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.rows import ascii_lower, id_value, keyed_texts
from stellate.sources import read_table


@dataclass(frozen=True)
class SecretRule:
    """An expression, the group that holds the secret, and how long that must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"ghp_[A-Za-z0-9]{36}"),
)


def required_strings(pattern: str) -> set[str]:
    """Lower-case strings of which each match contains at least one; empty if none has three characters."""
    def walk(parts) -> tuple[list[set[str]], set[str]]:
        done, run = [], {""}
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                run = {r + chr(value).lower() for r in run}
            elif name == "SUBPATTERN" and value[0] is not None:
                more, tail = walk(value[3])
                done, run = (done + [*more, run], tail) if more else (done, {r + t for r in run for t in tail})
            elif name == "BRANCH":
                each = [walk(branch) for branch in value[1]]
                done, run = (done + [run], {""}) if any(more for more, _ in each) else (done, {r + t for r in run for _, tail in each for t in tail})
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and [str(k) for k, _ in value[2]] == ["LITERAL"]:
                run |= {r + chr(value[2][0][1]).lower() for r in run}
            else:
                done, run = done + [run], {""}
        return done, run

    runs, last = walk(re._parser.parse(pattern))
    return max((r for r in [*runs, last] if min(map(len, r)) >= 3), key=lambda r: min(map(len, r)), default=set())


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def _candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """For each text, the rules whose trigram query it fulfils: ``doc_key``, ``text_hash``, ``kinds``."""
    queries = [(rule.kind, string, sorted(trigrams(string))) for rule in rules for string in sorted(required_strings(rule.pattern))]
    needed = sorted({t for _, _, grams in queries for t in grams})
    lowered = texts.select("doc_key", "text_hash", ascii_lower(F.col("text")).alias("lowered"))
    postings = lowered.select("doc_key", "text_hash", F.explode(F.array_compact(
        F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in needed]))).alias("trigram"))
    wanted = texts.sparkSession.createDataFrame(
        [(kind, string, len(grams), t) for kind, string, grams in queries for t in grams], "kind string, string string, size int, trigram string")
    met = (postings.distinct().join(F.broadcast(wanted), "trigram").groupBy("doc_key", "text_hash", "kind", "string", "size")
           .agg(F.count("*").alias("n")).where("n = size"))
    return met.groupBy("doc_key", "text_hash").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """All matches of one rule: their number, how far each is from the one before, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    return F.transform(found, lambda match, at: F.struct(
        F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), at.alias("at"), F.length(match["gap"]).alias("gap"),
        F.length(match["whole"]).alias("length"), (F.length(match["secret"]) >= rule.least).alias("counts")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every row's ``doc_key``, ``text_hash`` and ``spans``: matches of all rules by start, then order of rules.

    A span has ``start``, ``order``, ``kind`` and ``end`` (exclusive), in code points.  Matches of
    one rule do not overlap; null texts are empty and have none.  Places are running sums over the
    matches of a text, so time grows in proportion to their number.
    """
    texts, key = keyed_texts(docs), ["doc_key", "text_hash"]
    joined = texts.join(_candidates(texts, rules), key, "left")
    none = F.array().cast("array<struct<order: int, kind: string, at: int, gap: int, length: int, counts: boolean>>")
    each = []
    for order, rule in enumerate(rules):
        asked = F.array_contains("kinds", rule.kind) if required_strings(rule.pattern) else F.lit(True)
        each.append(F.when(asked & F.col("text").rlike(rule.pattern), _matches(F.col("text"), rule, order)).otherwise(none))
    # Rows that repeat a text under one id find the same matches, which count once.
    matches = joined.select(*key, F.inline(F.concat(*each))).where("length is not null").repartition(*key).distinct()
    so_far = Window.partitionBy(*key, "order").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")).where("counts")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "order", "kind", "end")
    spans = placed.groupBy(*key).agg(F.array_sort(F.collect_list(span)).alias("spans"))
    empty = F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>")
    return texts.select(*key).join(spans, key, "left").select(*key, F.coalesce("spans", empty).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(id_value(F.col("doc_key")).alias("doc_id"), *map(count, BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
