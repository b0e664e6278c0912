"""The manifest's digests against a plain recursive tree, with small blocks and with whole ones."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from wakeline.llm.merkle_manifest import BLOCK, LEAF_FIELDS, document_proofs, leaf_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reduced(nodes):
    """The top of a tree over ``(digest, path)`` nodes; each path gets the siblings beside it."""
    nodes = [(d, [p]) for d, p in nodes]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k, (_, paths) in enumerate(run):
                for path in paths:
                    path.append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
            above.append((digest(*(d for d, _ in run)), [p for _, paths in run for p in paths]))
        nodes = above
    return nodes[0]


def plain_leaf(row):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    return digest(*map(value, row))


def wanted(rows):
    """For each row ``(doc_id, leaf, subroot, root, proof)``."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], plain_leaf(row)))
    out, tops = [], []
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted(trees[lang], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        paths = [[] for _ in leaves]
        subroot, _ = reduced([(leaf, path) for (_, leaf), path in zip(leaves, paths)])
        top = []
        tops.append((subroot, top))
        out += [(doc_id, leaf, subroot, path, top) for (doc_id, leaf), path in zip(leaves, paths)]
    root, _ = reduced(tops)
    proof = lambda path: digest(*(d for before, after in path for d in before + after))
    return [(doc_id, leaf, subroot, root, proof(path + top)) for doc_id, leaf, subroot, path, top in out]


def check(spark, rows, changed=()):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    own = leaf_digest(LEAF_FIELDS)
    other = leaf_digest(["doc_id", "lang"])
    leaves = docs.select("doc_id", "lang", own.alias("leaf"), own.alias("received"), "tree")
    if changed:
        from pyspark.sql import functions as F

        leaves = docs.select("doc_id", "lang", own.alias("leaf"), F.when(F.col("doc_id").isin(*changed), other).otherwise(own).alias("received"))
    got = document_proofs(leaves).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(wanted(rows), key=str)
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id not in changed)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 65])
def test_small_trees(spark, size):
    check(spark, [(i, "s", "en", i, f"text {i}") for i in range(size)])


def test_odd_rows_and_many_languages(spark):
    rows = [(i, None, random.Random(i).choice(["en", "", None, "é", "z", "=x"]), i, "tëxt") for i in range(300)]
    rows += [(i, "s", f"lang{i}", 0, "x") for i in range(70)]
    rows += [(7, None, "en", None, None), (7, None, "en", None, None), (None, "s", "en", 0, ""), (8, "s", "en", 3, "long " * 100_000)]
    check(spark, rows, changed=(5, 66))


def test_more_than_one_block(spark):
    rows = [(i, "s", "en", i, f"t{i}") for i in range(BLOCK * 2 + 1)] + [(i, "s", "de", i, "t") for i in range(BLOCK)]
    check(spark, rows, changed=(0, BLOCK, 2 * BLOCK))


def test_missing_documents_and_no_documents(spark):
    leaves = spark.createDataFrame([(1, "en", "a" * 64, None), (2, "en", "b" * 64, "b" * 64)], "doc_id long, lang string, leaf string, received string")
    assert {r.doc_id: (r.folded_root is None, r.verified) for r in document_proofs(leaves).collect()} == {1: (True, False), 2: (False, True)}
    assert document_proofs(leaves.limit(0)).collect() == []
