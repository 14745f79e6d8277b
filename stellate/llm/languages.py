"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads texts in pieces of ``SPAN`` bytes, forwards and backwards at once, and gives each
byte a distribution over languages; a document gets the mean over its letters.  It is trained
here, in numpy, by backpropagation through time on pieces from a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.rows import held_out, id_key
from stellate.sources import read_table

SPAN, UNITS = 48, 8
DOCS_PER_LANGUAGE, MOST_DOCS, PIECES_PER_DOC = 500, 10_000, 6
STEPS, BATCH, RATE = 500, 384, 0.02
TOGETHER = 2_048
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_IN_LETTER = np.zeros(256, np.float32)
_IN_LETTER[65:91] = _IN_LETTER[97:123] = _IN_LETTER[128:] = 1


@dataclass
class LanguageModel:
    """Weights per direction: bytes to gates, state to gates, states to languages, and the languages' bias."""

    languages: list[str]
    bytes: np.ndarray
    state: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def run(self, pieces: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Distributions for each byte of ``pieces`` (rows of ``SPAN`` bytes), and each step's values if kept."""
        n, units = len(pieces), self.state.shape[1]
        both = np.stack([pieces.T, pieces.T[::-1]])
        now = np.zeros((2, n, units), np.float32)
        states, steps = np.empty((SPAN, 2, n, units), np.float32), []
        for t in range(SPAN):
            seen = np.stack([self.bytes[0][both[0, t]], self.bytes[1][both[1, t]]])
            back = now @ self.state
            gates = 0.5 * np.tanh(0.5 * (seen[..., :2 * units] + back[..., :2 * units])) + 0.5
            stay, use = gates[..., :units], gates[..., units:]
            new = np.tanh(seen[..., 2 * units:] + use * back[..., 2 * units:])
            if keep:
                steps.append((now, stay, use, new, back[..., 2 * units:]))
            now = new + stay * (now - new)
            states[t] = now
        scores = states[:, 0] @ self.out[0] + states[::-1, 1] @ self.out[1] + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True), [both, states, steps]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its mean probability over letters; ``und`` and 0 without letters."""
        names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
        read = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if self.languages else []
        total, weight = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        waiting, owners, count = [], [], 0

        def flush() -> None:
            pieces, owner = np.concatenate(waiting), np.concatenate(owners)
            for at in range(0, len(pieces), TOGETHER):
                part, own = pieces[at:at + TOGETHER], owner[at:at + TOGETHER]
                letters = _IN_LETTER[part].T
                np.add.at(total, own, np.einsum("tn,tnk->nk", letters, self.run(part)[0]))
                np.add.at(weight, own, letters.sum(axis=0))

        for i in read:
            data = np.frombuffer(texts[i].encode("utf-8", "replace"), np.uint8)
            for at in range(0, len(data), SPAN * TOGETHER):
                block = data[at:at + SPAN * TOGETHER]
                waiting.append(np.pad(block, (0, -len(block) % SPAN)).reshape(-1, SPAN))
                owners.append(np.full(len(waiting[-1]), i))
                count += len(waiting[-1])
                if count >= 4 * TOGETHER:
                    flush()
                    waiting, owners, count = [], [], 0
        if waiting:
            flush()
        for i in read:
            share = total[i] / max(weight[i], 1)
            names[i], best[i] = self.languages[int(share.argmax())], min(1.0, float(share.max()))
        return names, best


def fit_languages(pieces: np.ndarray, labels: list[str]) -> LanguageModel:
    """A network that labels each letter of the pieces with their language (Adam, fixed seed)."""
    languages = sorted(set(labels))
    target, rng = np.array([languages.index(x) for x in labels], np.int64), np.random.default_rng(3)
    model = LanguageModel(languages, *(rng.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.3, (2, 256, 3 * UNITS)), (0.3, (2, UNITS, 3 * UNITS)), (0.3, (2, UNITS, len(languages))), (0.0, (len(languages),)))))
    if len(languages) < 2:
        return model
    weights = [model.bytes, model.state, model.out, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(pieces), BATCH)
        slopes = _slopes(model, pieces[pick], target[pick])
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(model: LanguageModel, pieces: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over letters, back through time in both directions."""
    shares, (both, states, steps) = model.run(pieces, keep=True)
    letters = _IN_LETTER[pieces].T
    error = shares.copy()
    error[:, np.arange(len(target)), target] -= 1
    error *= (letters / max(letters.sum(), 1))[..., None]
    facing = np.stack([error, error[::-1]], axis=1)
    g_bytes, g_state = np.zeros_like(model.bytes), np.zeros_like(model.state)
    g_out = np.einsum("tdnu,tdnk->duk", states, facing, optimize=True)
    later = np.zeros_like(states[0])
    for t in range(SPAN - 1, -1, -1):
        now, stay, use, new, back = steps[t]
        g = later + facing[t] @ model.out.transpose(0, 2, 1)
        g_new = g * (1 - stay) * (1 - new * new)
        seen = np.concatenate([g * (now - new) * stay * (1 - stay), g_new * back * use * (1 - use), g_new], axis=-1)
        past = np.concatenate([seen[..., :2 * UNITS], g_new * use], axis=-1)
        g_state += now.transpose(0, 2, 1) @ past
        later = g * stay + past @ model.state.transpose(0, 2, 1)
        for way in (0, 1):
            np.add.at(g_bytes[way], both[way, t], seen[way])
    return [g_bytes, g_state, g_out, error.sum(axis=(0, 1))]


def _sample_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spread pieces of each text."""
    for batch in batches:
        key, lang, out = [], [], []
        for doc, name, text in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "lang", "text"))):
            data = (text or "").encode("utf-8", "replace")
            for start in sorted({int(x) for x in np.linspace(0, max(0, len(data) - SPAN), PIECES_PER_DOC)}):
                key.append(doc), lang.append(name), out.append(data[start:start + SPAN].ljust(SPAN, b"\0"))
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(lang, pa.string()), pa.array(out, pa.binary())], ["doc_key", "lang", "piece"])


def train_languages(docs: DataFrame) -> LanguageModel:
    """A model from documents with a language outside the held-out fold.

    Of each language it takes the ``DOCS_PER_LANGUAGE`` ids that hash lowest, at most ``MOST_DOCS`` in
    all, and up to ``PIECES_PER_DOC`` pieces of each.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id")).select(id_key("doc_id").alias("doc_key"), "lang")
    order = F.xxhash64("doc_key")
    known = (known.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_key")))
             .where(F.col("place") <= DOCS_PER_LANGUAGE).orderBy("place", "lang").limit(MOST_DOCS).select("doc_key", "lang").distinct())
    texts = docs.select(id_key("doc_id").alias("doc_key"), "text").join(F.broadcast(known), "doc_key")
    rows = texts.mapInArrow(_sample_pieces, "doc_key long, lang string, piece binary").toPandas().sort_values(["doc_key", "piece"])
    pieces = np.frombuffer(b"".join(rows["piece"]), np.uint8).reshape(-1, SPAN)
    return fit_languages(pieces, rows["lang"].tolist())


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A column function: the language (``lang``) of a text column and its ``score`` from 0 to 1."""
    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return label


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the given languages of the others."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", language_of(train_languages(docs))("text").alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
