"""A tree over sets that finds the similar ones by comparing whole branches.

Each node holds the union of its sets' bitmaps and the range of their sizes. From
both follows how much any set below one node can overlap with any set below another;
if that is too little for the wanted similarity, the two branches are done.
"""

from __future__ import annotations

import numpy as np

_LEAF = 32


class SignatureTree:
    """Sets of 64-bit hashes, each sorted and without repeats, joined with one another."""

    def __init__(self, sets: list[np.ndarray], similarity: tuple[int, int]):
        """``similarity`` is the least share of the union that two linked sets have in common, as a fraction."""
        self.sets, self.part, self.whole = sets, *similarity
        self.size = np.array([len(s) for s in sets])
        # Sets with a low hash in common lie side by side, so that branches hold similar sets.
        self.order = np.lexsort((self.size, np.array([s[0] for s in sets], np.uint64)))
        bits = 1 << int(np.clip(4 * int(self.size.max()), 256, 1 << 15) - 1).bit_length()
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(self.maps, sets):
            bit = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        # Shingles of a set that fell on a bit another one had set.
        self.hidden = self.size - np.bitwise_count(self.maps).sum(1)
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _node(self, low: int, high: int) -> dict:
        at = self.order[low:high]
        node = {"at": at, "low": self.size[at].min(), "high": self.size[at].max(), "hidden": self.hidden[at].max(), "one": False}
        if high - low > _LEAF:
            middle = (low + high) // 2
            node["below"] = [self._node(low, middle), self._node(middle, high)]
            node["map"] = node["below"][0]["map"] | node["below"][1]["map"]
        else:
            node["map"] = np.bitwise_or.reduce(self.maps[at])
        return node

    def _joined(self, node: dict) -> bool:
        """Whether all sets below are linked already. That stays so once it is."""
        if not node["one"]:
            if "below" in node:
                a, b = node["below"]
                node["one"] = self._joined(a) and self._joined(b) and self._root(a["at"][0]) == self._root(b["at"][0])
            else:
                node["one"] = len({self._root(i) for i in node["at"].tolist()}) == 1
        return node["one"]

    def _enough(self, common, sizes):
        """Whether an overlap reaches the similarity, given the sum of both sizes."""
        return common * (self.part + self.whole) >= self.part * sizes

    def _may_link(self, a: dict, b: dict) -> bool:
        if a["high"] * self.whole < b["low"] * self.part or b["high"] * self.whole < a["low"] * self.part:
            return False
        most = np.bitwise_count(a["map"] & b["map"]).sum() + min(a["hidden"], b["hidden"])
        if not self._enough(min(most, a["high"], b["high"]), a["low"] + b["low"]):
            return False
        return not (self._joined(a) and self._joined(b) and self._root(a["at"][0]) == self._root(b["at"][0]))

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        most = np.bitwise_count(self.maps[a][:, None, :] & self.maps[b][None, :, :]).sum(2)
        most = most + np.minimum(self.hidden[a][:, None], self.hidden[b][None, :])
        for i, j in zip(*np.nonzero(self._enough(most, self.size[a][:, None] + self.size[b][None, :]))):
            i, j = int(a[i]), int(b[j])
            x, y = self._root(i), self._root(j)
            if x == y:
                continue
            s, t = sorted((self.sets[i], self.sets[j]), key=len)
            if len(s) * self.whole < len(t) * self.part:
                continue
            common = int((t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s).sum())
            if self._enough(common, len(s) + len(t)):
                self.parent[max(x, y)] = min(x, y)
                self.links.append((i, j))

    def join(self) -> list[tuple[int, int]]:
        """Pairs of linked sets: as many as it takes to connect all sets that links connect, and no others."""
        work = [(root := self._node(0, len(self.sets)), root)]
        while work:
            a, b = work.pop()
            if a is b:
                if "below" in a:
                    left, right = a["below"]
                    work += [(left, right), (right, right), (left, left)]  # from the end: branches first, then across
                else:
                    self._compare(a["at"], a["at"])
            elif self._may_link(a, b):
                if "below" in a and (len(a["at"]) >= len(b["at"]) or "below" not in b):
                    work += [(x, b) for x in a["below"]]
                elif "below" in b:
                    work += [(a, x) for x in b["below"]]
                else:
                    self._compare(a["at"], b["at"])
        return self.links
