"""The mix of sources and the report on filters, against plain versions over small made-up rows."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stellate.llm import filter_audit, mixing

SCHEMA = "doc_id long, text string, source string, target double, n long, part string, copies string"
BLANK = " \t\n\x0b\f\r"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 0.0, 1, "x", "y") for i, t, s in rows], SCHEMA)


def plain_targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if target[s] < 2 * sizes[s]]
        if rest < 1e-6 or not free:
            return target
        total, left = sum(weight[s] for s in free), 0.0
        for s in free:
            wanted = target[s] + rest * weight[s] / total
            target[s] = min(wanted, 2.0 * sizes[s])
            left += wanted - target[s]
        rest = left


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join("w" * rng.randint(1, 9) for _ in range(rng.randint(1, 60))), rng.choice(["b", "a", "a", "a", "é", None, "Z"])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, BLANK * 3, None), (None, "x y z", "empty"), (1003, "", "nothing"), (5, "one two", "a"), (5, "one two", "a")]
    got = mixing.mix_documents(table(spark, rows).repartition(7)).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    assert len(got) == len(rows) and all(r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source], rel=1e-6) for r in got)
    for source, target in targets.items():
        taken = sum(r.copies * r.size for r in got if r.source == source)
        assert abs(taken - target) <= max(60, 0.02 * target), source
    assert all(0 <= r.copies <= 2 for r in got)
    again = mixing.mix_documents(table(spark, rows[::-1]).repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a b", "s")]])
def test_mix_of_hardly_any_rows(spark, rows):
    got = mixing.mix_documents(table(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.size == r.source_size and r.copies <= 2 for r in got)


def test_words_of_a_long_text(spark):
    row = spark.range(1).select(F.repeat(F.lit("word   \n"), 1_000_000).alias("t"), F.repeat(F.lit("x"), 3_000_000).alias("u"))
    assert tuple(row.select(mixing.word_count(F.col("t")), mixing.word_count(F.col("u"))).first()) == (1_000_000, 1)


def plain_audit(rows, labels):
    """Every order applied to every document in turn."""
    failed = []
    for i, text, source in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = set()
        fails |= {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or "") else set()
        fails |= {"D"} if re.search("[#$%&*|]", text or "") else set()
        fails |= {"E"} if any((u or "") == (text or "") and (-1 if j is None else j) < (-1 if i is None else i) for j, u, _ in rows) else set()
        good, toxic = ({v for k, *values in labels if k == i and k is not None for v in [values[at]]} for at in (0, 1))
        failed.append((source or "", fails, 1 in good, 1 in toxic))
    shapley, out = {}, {}
    for part in {p for p, *_ in failed}:
        own = [r for r in failed if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[1]]
                before = [r for r in own if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), len(before) - len(gone), sum(r[1] == {name} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)]
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(6)
    words = ["w%d" % i for i in range(300)]
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(words[:rng.choice([40, 300])], k=rng.choice([150, 199, 200, 260])))
        rows.append((i, rng.choice([text, text.upper(), text + " #", rows[i // 2][1] if rows else text]), rng.choice(["s", "s", "t", None, ""])))
    rows += [(200, None, "s"), (201, "", "u"), (202, BLANK, "s"), (None, rows[3][1], "t"), (3, rows[3][1], "s"), (3, rows[3][1], "t"), (3, rows[3][1], "t")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 0), (None, 1, 1)]
    got = filter_audit.audit_filters(table(spark, rows).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == plain_audit(rows, labels)


def test_audit_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(table(spark, []), none).count() == 0


def test_word_counts_of_a_long_text():
    text = b"".join(b"w%d " % (i % 50_000) for i in range(400_000)) + b"x" * 3_000_000
    assert filter_audit.word_counts(text) == (400_001, 50_001)
