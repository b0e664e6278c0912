"""Vectors as short codes: each part of a vector is stood for by the nearest entry of a codebook.

Codebooks are learned from all vectors, in whole numbers, so the same table gives the same
codes on any cluster. The nearest entry is found in a tree of split points that knows how
far each split point is from the entries below every other one. By the triangle inequality
most of them can't be nearest, and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.storage import reuse

SCALE = 256
#: Scaled components count as this at most, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
_SPLITS = 8
# Square roots are right to about 1 part in 10^16; distances are compared with a wider margin.
_MARGIN = 1e-12


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each entry."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for k in range(points.shape[1]):
        apart = points[:, k, None] - entries[None, :, k]
        total += apart * apart
    return total


class SplitTree:
    """Entries under up to eight split points, with the range of distances from each split point to each group below another."""

    def __init__(self, entries: np.ndarray, places: np.ndarray):
        squares = _squares(entries, entries)
        # Split points far from each other: each next one is farthest from those chosen.
        chosen = [0]
        while len(chosen) < min(_SPLITS, len(entries)):
            apart = squares[:, chosen].min(axis=1)
            apart[chosen] = -1
            chosen.append(int(apart.argmax()))
        chosen.sort()
        self.entries, self.places = entries[chosen], places[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        owner = squares[np.ix_(rest, chosen)].argmin(axis=1)
        self.below: list[tuple[int, SplitTree, np.ndarray, np.ndarray]] = []
        for j in np.unique(owner):
            own = rest[owner == j]
            far = np.sqrt(squares[np.ix_(chosen, own)].astype(float))
            near, far = far.min(axis=1) * (1 - _MARGIN), far.max(axis=1) * (1 + _MARGIN)
            self.below.append((int(j), SplitTree(entries[own], places[own]), near, far))

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, place: np.ndarray) -> None:
        """Put into ``best`` and ``place``, for the given rows of ``points``, the squared distance and place of a nearer entry.

        Of entries at the same distance the one with the lowest place counts.
        """
        squares = _squares(points[rows], self.entries)
        nearest = squares.argmin(axis=1)
        found, at = squares[np.arange(len(rows)), nearest], self.places[nearest]
        nearer = (found < best[rows]) | (found == best[rows]) & (at < place[rows])
        best[rows[nearer]], place[rows[nearer]] = found[nearer], at[nearer]
        if not self.below:
            return
        distances = np.sqrt(squares.astype(float))
        # The group of the nearest split point first: it soon gives a short distance to beat.
        for own in (True, False):
            for j, tree, near, far in self.below:
                some = np.flatnonzero((nearest == j) == own)
                reach = np.sqrt(best[rows[some]].astype(float))[:, None] * (1 + _MARGIN)
                d = distances[some]
                # Only a group that is certainly farther than the best is left out; one as near may hold a lower place.
                possible = (d * (1 - _MARGIN) - reach <= far) & (d * (1 + _MARGIN) + reach >= near)
                some = some[possible.all(axis=1)]
                if len(some):
                    tree.search(points, rows[some], best, place)


def nearest_entries(tree: SplitTree, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the place of its nearest entry, the lowest of several, and the squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    place = np.full(len(points), np.iinfo(np.int64).max)
    tree.search(points, np.arange(len(points)), best, place)
    return place, best


def _whole(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of scaled whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, size)


def _parted(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Each batch with ``(points, nearest places, squared distances)`` for every part."""
    parts, entries, width = codebooks.shape
    trees: list[SplitTree] = []
    for batch in batches:
        if len(batch):
            trees = trees or [SplitTree(book, np.arange(entries)) for book in codebooks]
            cut = _whole(batch.column("vector"), parts * width).reshape(-1, parts, width)
            yield batch, [(cut[:, p], *nearest_entries(trees[p], cut[:, p])) for p in range(parts)]


def _sums(codebooks: np.ndarray):
    """Per task, part and entry: how many parts are nearest to the entry, and their sums by component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(codebooks.shape, np.int64)
        count = np.zeros(codebooks.shape[:2], np.int64)
        for _, found in _parted(batches, codebooks):
            for p, (points, place, _) in enumerate(found):
                np.add.at(total[p], place, points)
                count[p] += np.bincount(place, minlength=len(count[p]))
        part, entry, component = np.nonzero(np.broadcast_to(count[:, :, None] > 0, total.shape))
        columns = [part, entry, component, total[part, entry, component], count[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "component", "total", "n"])

    return sums


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it. An entry without any stays."""
    sums = vectors.mapInArrow(_sums(codebooks), "part long, entry long, component long, total long, n long")
    # As many rows as the codebooks have numbers.
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    better = codebooks.copy()
    for row in sums.groupBy("part", "entry", "component").agg(wide("total"), wide("n")).collect():
        better[row.part, row.entry, row.component] = int(row.total) // int(row.n)
    return better


def _encode(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _parted(batches, codebooks):
            digits = 2 if codebooks.shape[1] <= 256 else 4
            codes = np.stack([place for _, place, _ in found], axis=1)
            texts = codes.astype(">u1" if digits == 2 else ">u2").tobytes().hex()
            size = digits * codes.shape[1]
            error = sum(best for *_, best in found)
            columns = [batch.column("vec_id"), batch.column("label"), [texts[i : i + size] for i in range(0, len(texts), size)], pa.array(error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["vec_id", "label", "code", "error"])

    return encode


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """A code for each vector, how far the vector is from what the code stands for, and that error by label.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are left
    out. Components are multiplied by 256 and rounded down; those beyond 2^27 then count as 2^27. Each
    vector is cut into ``parts`` equal pieces. The codebook of each part starts with that part of the
    first ``entries`` vectors by ``vec_id`` (nulls last, then by value) and is improved ``rounds`` times.

    Vectors that are null, have null or infinite components or NaN, or another length than the first
    vector get no row. Repeated rows get one each. ``code`` has two hex digits per part (four with over
    256 entries), ``error`` is the squared distance in scaled components, ``label_error`` its sum over
    the label, null being one of them. ``codebooks_sha256`` tells which codebooks were used: those of
    two tables agree if it does.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    known = vectors.select("vec_id", F.col("label"), F.col("embedding").alias("vector"))
    known = known.where(F.col("vector").isNotNull() & F.forall("vector", finite))
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    size = len(first[0].vector) if first else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    known = known.where(F.size("vector") == size)
    start = _whole(pa.array([r.vector for r in first if len(r.vector) == size], pa.list_(pa.float64())), size)
    codebooks = np.ascontiguousarray(start.reshape(-1, parts, size // parts).transpose(1, 0, 2))
    if first:
        for _ in range(rounds):
            codebooks = _improved(known, codebooks)
    label = vectors.schema["label"].dataType.simpleString()
    coded = reuse(known.mapInArrow(_encode(codebooks), f"vec_id long, label {label}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
