"""A manifest of a document collection that proves single documents: a tree of digests for each language, and one above them.

Each node is the digest of up to eight below it. Whoever knows the root can check one
document with the few digests beside its path, without the rest of the collection.

Leaves are cut into blocks of 4,096 neighbours. A first pass reduces each block to one
digest; those few are reduced in the same way until the root is known, and give each block
the digests beside its path. Then each block's leaves and these outer digests meet in one
group, which builds the inner levels, joins the proofs and checks them.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ranking import number_rows
from wakeline.plans.storage import reuse

FANOUT, LEVELS = 8, 4
BLOCK = FANOUT**LEVELS

#: What a document's leaf is made of.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 over the fields in turn: ``-`` for a null, else the length of the value's UTF-8 text, ``:`` and the text."""

    def told(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(told, fields)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's digests and all levels above them, for a tree of ``size`` nodes: up to one digest, or as many levels as a full block."""
    levels = [digests]
    while len(levels) <= LEVELS if size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _paths(levels: list[list[str]], outer: tuple[str, ...]) -> list[tuple[str, ...]]:
    """For each digest of the lowest level, what stands before and after its path in each run from there to the root."""
    paths = [outer]
    for level in levels[-2::-1]:
        sides = []
        for i in range(len(level)):
            low = i - i % FANOUT
            sides.append(("".join(level[low:i]), "".join(level[i + 1 : low + FANOUT]), *paths[i // FANOUT]))
        paths = sides
    return paths


def _folded(digest: str | None, path: tuple[str, ...]) -> str | None:
    """The root that follows from a leaf and the digests beside its path."""
    if digest is None:
        return None
    for before, after in zip(path[::2], path[1::2]):
        digest = _digest(f"{before}{digest}{after}")
    return digest


def _block_root(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    size = int(rows["size"].iloc[0])
    top = _levels(rows["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["place"].iloc[0] // BLOCK, "size": -(-size // BLOCK), "digest": top})


def _block_paths(rows: pd.DataFrame, outer: pd.DataFrame | None = None) -> pd.DataFrame:
    rows = rows.sort_values("place")
    levels = _levels(rows["digest"].tolist(), int(rows["size"].iloc[0]))
    above, root = ((), levels[-1][0]) if outer is None else (tuple(outer["path"].iloc[0]), outer["root"].iloc[0])
    return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": list(map(list, _paths(levels, above))), "root": root})


def _block_proofs(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    levels = _levels(rows["digest"].tolist(), int(rows["size"].iloc[0]))
    paths = _paths(levels, tuple(outer["path"].iloc[0]))
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"],
            "leaf": rows["digest"],
            "subroot": outer["subroot"].iloc[0],
            "root": outer["root"].iloc[0],
            "proof_sha256": [_digest("".join(path)) for path in paths],
            "folded_root": [_folded(leaf, path) for leaf, path in zip(rows["received"], paths)],
        }
    )


_NODES = "tree string, place long, size long, digest string"


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInPandas(_block_root, _NODES)


def _tree_paths(nodes: DataFrame, largest: int) -> DataFrame:
    """``(tree, place, path, root)`` for all nodes of trees with up to ``largest`` of them, one block of levels at a time."""
    types = "tree string, place long, path array<string>, root string"
    if largest <= BLOCK:
        return nodes.groupBy("tree").applyInPandas(lambda rows: _block_paths(rows), types)
    outer = _tree_paths(reuse(_block_roots(nodes)), -(-largest // BLOCK))
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "place")).applyInPandas(_block_paths, types)


def document_proofs(leaves: DataFrame) -> DataFrame:
    """The manifest of a collection, and whether each document as received still belongs to it.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (the document's ``leaf_digest``) and ``received``
    (that of the document as it arrived; null if it didn't). Other columns are left out. Leaves of a
    language go by ``doc_id``, nulls first, then by digest; repeated rows are leaves of their own.
    Languages go by name, null first, bytewise. A lone leaf is its language's ``subroot``, and a
    lone language's subroot the ``root``.

    One row per leaf: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the
    digests beside the leaf's path, from leaf to root and left to right), ``folded_root`` (the root
    that follows from ``received`` and those digests) and ``verified``: whether that is the root.
    """
    # A key that is never null and sorts as the languages do.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    rows = leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), "received").transform(reuse)
    numbered = number_rows(rows, ["tree", "doc_id", "digest"], "n")
    trees = numbered.groupBy("tree").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size")).transform(reuse)
    nodes = numbered.join(trees, "tree").withColumn("place", F.col("n") - F.col("first")).drop("n", "first")
    largest, languages = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    blocks = reuse(_block_roots(nodes))
    inner = reuse(_tree_paths(blocks, -(-(largest or 0) // BLOCK)))
    tops = number_rows(inner.where("place = 0").select(F.col("tree").alias("lang"), F.col("root").alias("digest")), ["lang"], "n")
    tops = tops.select("lang", F.lit("").alias("tree"), (F.col("n") - 1).alias("place"), F.lit(languages).cast("long").alias("size"), "digest")
    above = _tree_paths(tops.drop("lang"), languages).join(tops.select("place", F.col("lang")), "place")
    outer = inner.select("tree", "place", F.col("path").alias("inner"), F.col("root").alias("subroot")).join(
        above.select(F.col("lang").alias("tree"), F.col("path").alias("above"), "root"), "tree"
    )
    outer = outer.select("tree", "place", F.concat("inner", "above").alias("path"), "subroot", "root")
    proved = nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        _block_proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proved.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
