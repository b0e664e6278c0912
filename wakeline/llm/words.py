"""Words of many texts at once: byte spans and 64-bit hashes as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. All of them are ASCII, so UTF-8 text can be split byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same rule as a Java and Python pattern.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_NONSPACE = np.ones(256, bool)
_NONSPACE[[0x20, *range(0x09, 0x0E)]] = False

_rng = np.random.default_rng(20211201)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C17 | 3
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_HASH_BYTES = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, _HASH_BYTES + 1), _powers(_BASE_INVERSE, _HASH_BYTES + 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and where each word begins in that; one more begin marks the end."""
        size = self.end - self.start
        begin = np.concatenate([[0], np.cumsum(size + 1)])
        out = np.full(begin[-1], 0x20, np.uint8)
        solid = self.data[_NONSPACE[self.data]]
        out[np.arange(len(solid)) + np.repeat(np.arange(len(size)), size)] = solid
        return out.tobytes(), begin


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's offsets in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over pieces of whole words."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _HASH_BYTES, "right")))
        low, high = int(start[i]), int(end[j - 1])
        powers, inverse = _POWERS
        if high - low >= len(powers):  # one very long word
            powers, inverse = _powers(_BASE, high - low + 1), _powers(_BASE_INVERSE, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * powers[: high - low], out=sums[1:])
        s = start[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Words of a string column. ``lower`` hashes A-Z as a-z. Null and blank texts have no words."""
    data, offsets = _bytes_of(column)
    solid = _NONSPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end, _BYTE_LOWER if lower else _BYTE))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, ignoring where texts end."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out += hashes[k : k + size] * _STEP[k]
    return mix(out)


def starts_within(words: Words, n: int) -> np.ndarray:
    """For every start of ``n`` consecutive words, whether they all lie in one text."""
    size = max(0, len(words.start) - n + 1)
    text = words.text
    return text[:size] == text[n - 1 : n - 1 + size]


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text, or a single row."""
    texts = batch.column(column)
    size = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64))
    i = 0
    while i < len(size):
        before = int(size[i - 1]) if i else 0
        j = max(i + 1, int(np.searchsorted(size, before + max_bytes, "right")))
        yield batch.slice(i, j - i)
        i = j
