"""A text quality classifier: support vectors on n-grams scaled by naive Bayes ratios.

N-grams are taken over the words and the characters of the text, over its shape, in which runs of
letters, digits and blanks shrink to one sign, and over the pattern of repeated words.  Each n-gram that a text has is scaled by
the logarithm of how much likelier good texts have it, and a linear model with hinge loss is
fitted by dual coordinate descent.  Fitting reads a bounded sample of labelled rows; scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stellate.llm.rows import held_out, id_key
from stellate.llm.words import mix, word_hashes
from stellate.session import materialize
from stellate.sources import read_table

SAMPLE_ROWS = 6_000
KEEP_SCORE = 0.7
SHAPE_SIZES = (1, 2, 3, 4, 5)
WORD_SIZES = (1, 2)
LETTER_SIZES = (3,)
BLOCK = 4_096
SPAN = 64
LEAST_TEXTS = 3
ROUNDS = 12

_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[97:123] = _SIGN[128:] = 97
_SIGN[65:91] = 65
_SIGN[48:58] = 48


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and the share of its blocks of about 4 KB that have each.

    An n-gram belongs to the block in which it begins.  Blocks are counted ``SPAN`` at a time, which
    bounds the memory that a very long text takes.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0)
    signs = _SIGN[data]
    turn = np.flatnonzero(np.diff(signs, prepend=np.uint8(0)) != 0)
    shape, block = signs[turn], turn // BLOCK
    words = word_hashes(text)
    same = np.zeros(len(words), np.uint8)
    same[1:] += words[1:] == words[:-1]
    same[2:] += np.uint8(2) * (words[2:] == words[:-2])
    word_block = np.arange(len(same)) * (block[-1] + 1 if len(block) else 1) // max(len(same), 1)
    series = ((shape, block, SHAPE_SIZES), (same, word_block, SHAPE_SIZES), (words, word_block, WORD_SIZES),
              (data, np.arange(len(data)) // BLOCK, LETTER_SIZES))
    found, blocks = [], 1 + (len(data) - 1) // BLOCK
    for start in range(0, blocks, SPAN):
        grams, places = [], []
        for kind, (items, at, sizes) in enumerate(series):
            low, high = np.searchsorted(at, (start, start + SPAN))
            part = items[low:high + max(sizes) - 1].astype(np.uint64)
            code = np.full(len(part), kind + 1, np.uint64)
            for size in range(1, min(max(sizes), len(part)) + 1):
                code = code[:len(part) - size + 1] * np.uint64(257) + part[size - 1:]
                if size in sizes:
                    grams.append(code[:high - low])
                    places.append(at[low:low + len(grams[-1])])
        if grams:
            place = (np.concatenate(places) - start).astype(np.uint64)
            once = np.unique((mix(np.concatenate(grams)) >> np.uint64(24) << np.uint64(24)) | place)
            found.append(np.unique(once >> np.uint64(24), return_counts=True))
    if len(found) == 1:
        return found[0][0].astype(np.int64), found[0][1] / blocks
    gram, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return gram.astype(np.int64), np.bincount(where, np.concatenate([c for _, c in found])) / blocks


@dataclass(frozen=True)
class QualityModel:
    """Known n-grams in ascending order, their scales and weights, and the calibration of the margin."""

    grams: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good; texts without known n-grams get the bias alone."""
        margins = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            if text and len(self.grams):
                at, share = known_places(self.grams, *text_features(text))
                x = self.scale[at] * share
                margins[i] += x @ self.weight[at] / max(np.sqrt(x @ x), 1e-9)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _descend(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, size: int, cost: float = 1.0) -> np.ndarray:
    """Hinge-loss weights (the last one is the bias) by dual coordinate descent over unit rows."""
    weight, alpha, order = np.zeros(size + 1), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            gap = y[i] * (weight[at] @ x + weight[-1]) - 1
            new = min(max(alpha[i] - gap / 2, 0.0), cost)
            if new != alpha[i]:
                weight[at] += (new - alpha[i]) * y[i] * x
                weight[-1] += (new - alpha[i]) * y[i]
                alpha[i] = new
    return weight


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-back margins (Newton steps, lightly damped)."""
    x, w = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-1 * np.eye(2)
        w = w - np.linalg.solve(hessian, x.T @ (p - good) + 1e-1 * (w - [1.0, 0.0]))
    return float(w[0]), float(w[1])


def fit_quality(grams: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> QualityModel:
    """A model from labelled texts, each given by the places of its n-grams in ``grams`` and their shares.

    With one label only, the score is constant.
    """
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), 0.0, 1.0, float(np.log(share / (1 - share))))
    sums = np.ones((2, len(grams)))
    for (at, share), label in zip(rows, good):
        sums[int(label), at] += share
    ratio = np.log((sums[1] / sums[1].sum()) / (sums[0] / sums[0].sum()))
    scaled = []
    for at, share in rows:
        x = ratio[at] * share
        scaled.append((at, (x / max(np.sqrt(x @ x), 1e-9)).astype(np.float32)))
    y, fold = np.where(good, 1.0, -1.0), np.arange(len(good)) % 3 == 0
    half = _descend([r for r, out in zip(scaled, fold) if not out], y[~fold], len(grams))
    margins = np.array([half[at] @ x + half[-1] for (at, x), out in zip(scaled, fold) if out])
    slope, shift = _calibrate(margins, good[fold])
    weight = _descend(scaled, y, len(grams))
    return QualityModel(grams, ratio, weight[:-1], float(weight[-1]), slope, shift)


def known_places(grams: np.ndarray, found: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where those of the ``found`` n-grams that are in ``grams`` stand there, with their shares."""
    if not len(grams):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    known = grams[at] == found
    return at[known].astype(np.int32), share[known].astype(np.float32)


def _found_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each text, one per row."""
    for batch in batches:
        for text in batch.column("text"):
            yield pa.RecordBatch.from_arrays([pa.array(text_features(text.as_py() or "")[0])], ["gram"])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> QualityModel:
    """A model learnt from at most ``sample`` labelled documents outside the held-out fold.

    The sample takes the ids that hash lowest.  Labels other than 0 and 1 are ignored, and of
    several labels for one id the lowest counts.  N-grams found in fewer than ``LEAST_TEXTS`` texts
    of the sample are left out before anything reaches the driver.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy(id_key("doc_id").alias("doc_key")).agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_key"), "doc_key").limit(sample))
    texts = materialize(docs.select(id_key("doc_id").alias("doc_key"), "text").join(F.broadcast(known), "doc_key"), "labelled-texts")
    counts = texts.select("text").mapInArrow(_found_grams, "gram long").groupBy("gram").count()
    grams = np.sort(counts.where(F.col("count") >= LEAST_TEXTS).select("gram").toArrow()["gram"].to_numpy())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known_places(grams, *text_features(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), batch.column("quality"), pa.array([at for at, _ in found], pa.list_(pa.int32())),
                 pa.array([share for _, share in found], pa.list_(pa.float32()))], ["doc_key", "quality", "at", "share"])

    rows = texts.mapInArrow(places, "doc_key long, quality int, at array<int>, share array<float>").toArrow()
    features = [(at.values.to_numpy(), share.values.to_numpy())
                for batch in rows.to_batches() for at, share in zip(batch["at"], batch["share"])]
    order = np.argsort(rows["doc_key"].to_numpy(), kind="stable")
    return fit_quality(grams, [features[i] for i in order], rows["quality"].to_numpy()[order] == 1)


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """A column function that scores a text column (0 to 1); a null text scores like an empty one."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the rows of ``labels``."""
    docs = read_table(spark, folder, "documents")
    score = quality_score(train_quality(docs, read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
