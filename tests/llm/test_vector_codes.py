"""Vector codes against plain search over all entries, in whole numbers, with ties."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from wakeline.llm.vector_codes import SplitTree, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


@pytest.mark.parametrize("spread", [1, 3, 50, 1 << 27])
def test_tree_equals_plain_search(spread):
    rng = np.random.default_rng(spread)
    for entries in (1, 2, 9, 64, 300):
        book = rng.integers(-spread, spread + 1, (entries, 4))
        points = np.concatenate([rng.integers(-spread, spread + 1, (500, 4)), book])
        squares = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        place, best = nearest_entries(SplitTree(book, np.arange(entries)), points)
        assert (place == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = [[[math.floor(256 * x) for x in r[1][p * width : (p + 1) * width]] for p in range(parts)] for r in kept]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]
    nearest = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        own = [[[] for _ in book] for book in books]
        for parted in cut:
            for p, x in enumerate(parted):
                own[p][nearest(p, x)[1]].append(x)
        books = [[[sum(c) // len(c) for c in zip(*xs)] if xs else e for xs, e in zip(own[p], books[p])] for p in range(parts)]
    found = [[nearest(p, x) for p, x in enumerate(parted)] for parted in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for r, error in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + error
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(r[0], "".join(f"{i:02x}" for _, i in f), e, by_label[r[2]], digest) for r, f, e in zip(kept, found, errors)]


def test_equals_plain_codes(spark):
    rnd = random.Random(4)
    vector = lambda: [round(rnd.uniform(-1, 1), 1) * 0.5 for _ in range(8)]  # halves of tenths: many ties
    rows = [(i, vector(), rnd.choice([0, 1, None]), "x") for i in range(400)]
    rows += [(401, None, 1, "x"), (402, [None] * 8, 1, "x"), (403, [float("nan")] * 8, 1, "x"), (404, [float("inf")] + [0.0] * 7, 1, "x")]
    rows += [rows[3], rows[3], (None, vector(), 2, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    exact = [(tuple(r)[0], r.embedding, r.label) for r in frame.collect()]  # as 32-bit numbers
    got = vector_codes(frame, parts=4, entries=16)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_codes(exact, 4, 16, 2), key=str)


def test_few_vectors_other_lengths_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5] * 16, 0, ""), (2, [1e30] * 16, 0, ""), (3, [1.0], 0, "")], SCHEMA)
    got = {r.vec_id: (r.code, r.error) for r in vector_codes(frame).collect()}
    assert got == {1: ("00" * 16, 0), 2: ("01" * 16, 0)}
    assert vector_codes(frame.limit(0)).collect() == []
    with pytest.raises(ValueError):
        vector_codes(frame.where("vec_id = 3"))
