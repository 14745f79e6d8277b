"""SentencePiece encoding and decoding with a byte-pair model, by shared-prefix Viterbi.

The text is marked as the model expects it (blanks become ``▁``, one goes in front) and cut into
words.  The distinct words of a batch are sorted, which lays out their trie in depth-first
order, and each word continues the forward pass of the one before from their common prefix.  The
forward state of a prefix is its last piece: a segmentation is the one that merging yields
exactly if each two neighbours are, so at every place one candidate piece fits.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.sources import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_MOST_PAIRS = 1_000_000
_MOST_WORDS = 300_000
_TOGETHER = 1_000_000
NEVER = float("-inf")


def default_model() -> str:
    """The path of the byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCoder:
    """Encodes and decodes with the pieces and scores of one SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        proc = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(proc.get_piece_size())
        self.bytes = {int(proc.id_to_piece(i)[1:-1], 16): i for i in ids if proc.is_byte(i)}
        plain = [i for i in ids if not (proc.is_byte(i) or proc.is_control(i) or proc.is_unknown(i) or proc.is_unused(i))]
        self.ids = {proc.id_to_piece(i): i for i in plain}
        self.scores = {p: proc.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.tails = dict.fromkeys((p[k:] for p in self.ids for k in range(1, len(p))), b"")
        self.tails.update((p, self._code(p)) for p in self.ids)
        self.spelled = np.full(len(ids), b"", object)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.cut = self._cutter()
        self.edges: tuple[dict[str, list], dict[str, list]] = ({}, {})
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _cutter(self) -> Callable[[str], list[str]]:
        """Cuts a marked text where no piece can reach across.

        That is before marks, and between letters and the characters that follow no letter in any piece.
        """
        ends = {c for p in self.ids for c in p if not c.isalpha()} - {MARK}
        near = {(a, b) for p in self.ids for a, b in zip(p, p[1:]) if a != MARK}
        while bound := {b for a, b in near if b in ends and a not in ends}:
            ends -= bound
        other = re.escape("".join(sorted(ends)))
        return re.compile(f"{MARK}+(?:[^{MARK}{other}]+|[^{MARK}]*)|[^{MARK}]+").findall

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is merged: each part with the score of the merge that uses it up."""
        found = self.edges[side].get(piece)
        if found is None:
            parts = list(piece)
            while len(parts) > 2:
                joined = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = joined.index(max(joined))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            inner = self._edge(parts[side], side)[:-1] + [(parts[side], self.scores[piece])] if len(piece) > 1 else []
            found = self.edges[side][piece] = [*inner, (piece, NEVER)]
        return found

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text ends with exactly these two pieces.

        It does unless, at some time, merging across the seam comes before the next merge on
        either side; of equal merges the left one comes first.  An empty left piece, which stands
        for the start or for a character that is no piece, fits all.
        """
        found = self.pairs.get((left, right))
        if found is None:
            found, i, j = True, 0, 0
            a, b = self._edge(left, 1), self._edge(right, 0)
            while left:
                across = self.scores.get(a[i][0] + b[j][0], NEVER)
                if across > a[i][1] and across >= b[j][1]:
                    found = False
                    break
                if a[i][1] == b[j][1] == NEVER:
                    break
                if a[i][1] >= b[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= _MOST_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = found
        return found

    def _code(self, piece: str) -> bytes:
        """The ids of a piece as int32 bytes; a character that is no piece is spelled in bytes."""
        i = self.ids.get(piece)
        ids = [i] if i is not None else [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def _marks(self, count: int) -> bytes:
        """Marks in front of a word merge after everything else, from the left, into the longest runs there are."""
        out = b""
        while count:
            size = next(n for n in range(min(count, self.longest), 0, -1) if MARK * n in self.ids)
            out += self._code(MARK * size)
            count -= size
        return out

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids (as int32 bytes) of distinct parts that ``cut`` finds."""
        tails, pairs, fits, out = self.tails, self.pairs, self._fits, {}
        alone = self._code(MARK)
        collecting = gc.isenabled()
        gc.disable()  # the many tuples below hold no cycles
        # For each prefix of the word: its last piece, where that begins, and its ids.
        before, last, begins, codes = "", [""], [0], [b""]
        for word, marked in sorted((MARK + w.lstrip(MARK) if w.startswith(MARK) else w, w) for w in words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], begins[same + 1:], codes[same + 1:]
            for end in range(same + 1, len(word) + 1):
                at = start = end - 1
                piece = word[start]
                found = spelled = ""
                while (code := tails.get(piece)) is not None:
                    if code:
                        fit = pairs.get((last[start], piece))
                        if fit or fit is None and fits(last[start], piece):
                            at, found, spelled = start, piece, code
                            break
                    if not start:
                        break
                    start -= 1
                    piece = word[start:end]
                last.append(found)
                begins.append(at)
                codes.append(spelled or self._code(word[at]))
            parts, end = [], len(word)
            while end:
                parts.append(codes[end])
                end = begins[end]
            before, path, extra = word, b"".join(parts[::-1]), len(marked) - len(word)
            if extra:
                path = self._marks(extra + 1) + path[len(alone):] if path.startswith(alone) else self._marks(extra) + path
            out[marked] = path
        if collecting:
            gc.enable()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self.cut(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > _MOST_WORDS:
            self.words.clear()
        codes = self.words
        codes.update(self.encode_words(set().union(*words).difference(codes)))
        return [np.frombuffer(b"".join([codes[w] for w in each]), np.int32) for each in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(self.spelled[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _read(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def _with(df: DataFrame, *steps: tuple[str, str, str, Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``df`` with a column for each step ``(source, target, type, function)``, all made in one pass, batch by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target, _, convert in steps:
                batch = pa.RecordBatch.from_arrays([*batch.columns, convert(batch.column(source))], [*batch.schema.names, target])
            yield batch
    df = df.drop(*[target for _, target, _, _ in steps])
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema] + [(target, kind) for _, target, kind, _ in steps]
    return df.mapInArrow(run, ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in fields))


def _encoder(data: bytes) -> Callable[[pa.Array], pa.Array]:
    def convert(texts: pa.Array) -> pa.Array:
        ids, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size > _TOGETHER:
                ids += _coder(data).encode(some)
                some, size = [], 0
        ids += _coder(data).encode(some)
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
    return convert


def _decoder(data: bytes) -> Callable[[pa.Array], pa.Array]:
    def convert(ids: pa.Array) -> pa.Array:
        return pa.array([_coder(data).decode(np.asarray(x.values if x.is_valid else (), np.int64)) for x in ids], pa.string())
    return convert


def encode_pieces(df: DataFrame, source: str = "text", target: str = "token_ids", model: str | None = None) -> DataFrame:
    """``df`` with the piece ids of a text column; null and empty texts have none.

    ``model`` is the path of a byte-pair SentencePiece model without normalisation rules; the
    default is the file that ``default_model`` names.  A column called ``target`` is replaced.
    """
    return _with(df, (source, target, "array<int>", _encoder(_read(model))))


def decode_pieces(df: DataFrame, source: str = "token_ids", target: str = "decoded", model: str | None = None) -> DataFrame:
    """``df`` with the text that a column of piece ids spells; null decodes to an empty text."""
    return _with(df, (source, target, "string", _decoder(_read(model))))


def encode_and_decode(df: DataFrame, source: str = "text", target: str = "token_ids", decoded: str = "decoded", model: str | None = None) -> DataFrame:
    """``df`` with the piece ids of a text column and the text that they spell, made side by side in one task."""
    data = _read(model)
    return _with(df, (source, target, "array<int>", _encoder(data)), (target, decoded, "string", _decoder(data)))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with the digest of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = encode_and_decode(docs)
    return out.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
                      (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
