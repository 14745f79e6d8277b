"""Word and shingle hashes of UTF-8 text, computed on whole byte arrays.

A word is a run of digits, letters (A-Z count as lower case) and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
_BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_low:_high + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[_LOWER]
_POWER = np.cumprod(np.full(1 << 12, 0x5851F42D4C957F2D, np.uint64))


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes in blocks of about 1 MB that end between words, so that long texts need little memory."""
    start = 0
    while len(data) - start > _BLOCK:
        end = start + _BLOCK
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    out = []
    for data in _blocks(np.frombuffer(text.encode("utf-8", "replace"), np.uint8)):
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        if len(lengths):
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            out.append(mix(np.add.reduceat(_BYTE[data[inside]] * _POWER[place & 0xFFF], first) + lengths.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a text of fewer words, but not none, is one shingle."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i]
    return mix(total)
