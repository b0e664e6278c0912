"""A Bloom filter that answers how often an n-gram was seen, to the next power of two.

An n-gram seen ``c`` times is stored once for each level from 1 to
``1 + log2(c / unit)``. To read its count back, levels are probed upwards until one
is missing. Nothing stored is ever missed; a false answer adds a level in about one
of a hundred probes.
"""

from __future__ import annotations

import numpy as np

from wakeline.llm.words import mix

_PROBES = 6
_BITS_EACH = 10


def _bits(grams: np.ndarray, level: int | np.ndarray, size: np.ndarray | np.uint64, probe: int) -> np.ndarray:
    """The bit that one probe of these n-grams at a level looks at, in a part of ``size`` bits."""
    return mix(grams + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(probe << 40)) % size


def filter_part(grams: np.ndarray, counts: np.ndarray, unit: int) -> np.ndarray:
    """The bytes of one part of a filter: all its n-grams with a count of ``unit`` or more."""
    enough = counts >= unit
    grams, levels = grams[enough], 1 + np.log2(counts[enough] / unit).astype(np.int64)
    entries = int(levels.sum())
    out = np.zeros(max(8, -(-entries * _BITS_EACH // 8)), np.uint8)
    level = np.arange(entries) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    each = np.repeat(grams, levels)
    for probe in range(_PROBES):
        bit = _bits(each, level, np.uint64(len(out) * 8), probe)
        np.bitwise_or.at(out, (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
    return out


class NgramFilter:
    """All parts of a filter; an n-gram belongs to the part its hash names."""

    def __init__(self, parts: list[np.ndarray]):
        self.data = np.concatenate(parts)
        size = np.array([len(p) for p in parts])
        self.begin, self.bits = np.cumsum(size) - size, (size * 8).astype(np.uint64)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The stored level of each n-gram: 0 if it isn't stored."""
        part = (grams % np.uint64(len(self.begin))).astype(np.int64)
        out = np.zeros(len(grams), np.int64)
        at = np.arange(len(grams))
        level = 1
        while len(at):
            for probe in range(_PROBES):
                bit = _bits(grams[at], level, self.bits[part[at]], probe)
                byte = self.data[self.begin[part[at]] + (bit >> np.uint64(3)).astype(np.int64)]
                at = at[(byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            out[at] = level
            level += 1
        return out
