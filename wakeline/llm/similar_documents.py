"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one from the start. The others meet by
min-hash keys: two sets of similarity 0.75 share none of the 32 keys with a chance
below 3 in 10^8. Everything that shares a key with a common leader travels to that
leader once, with its text, and a signature tree finds all links among them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.signature_tree import SignatureTree
from wakeline.llm.words import Words, mix, ngrams, pieces, words_of
from wakeline.operators.graph import connected_components
from wakeline.plans.storage import reuse

_KEYS, _HASHES_EACH = 32, 3
_rng = np.random.default_rng(75)
_TIMES = _rng.integers(1, 2**63, _KEYS * _HASHES_EACH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TWIST = _rng.integers(1, 2**63, _KEYS * _HASHES_EACH, dtype=np.uint64)
#: Shingles compared in one task; a larger group is split into blocks, and each pair of blocks meets.
_BLOCK = 1_000_000

_MARKS = pa.schema(
    {"doc": pa.int64(), "copy": pa.int64(), "n_shingles": pa.int64(), "set": pa.int64(), "keys": pa.list_(pa.int64())}
)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``n`` consecutive words of each text; a shorter text is one shingle as a whole."""
    grams = ngrams(words.hash, n)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= n:
            out.append(np.unique(grams[low : high - n + 1]))
        else:
            out.append(ngrams(words.hash[low:high], high - low) if high > low else grams[:0])
    return out


def _marks(n: int):
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 2 << 20):
                sets = shingle_sets(words_of(part.column("text"), lower=True), n)
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                ids, keys = np.zeros(len(sets), np.uint64), np.zeros((len(some), _KEYS), np.uint64)
                if len(some):
                    every = np.concatenate(sets)
                    cuts = (np.cumsum(size) - size)[some]
                    ids[some] = mix(np.add.reduceat(mix(every), cuts) + size[some].astype(np.uint64))
                    for k in range(_KEYS * _HASHES_EACH):
                        least = np.minimum.reduceat((every ^ _TWIST[k]) * _TIMES[k], cuts)
                        keys[:, k // _HASHES_EACH] = mix(keys[:, k // _HASHES_EACH] + least + np.uint64(k))
                found = iter(keys.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc"),
                        part.column("copy"),
                        pa.array(size, pa.int64()),
                        pa.array(ids.view(np.int64), mask=size == 0),
                        pa.array([next(found) if s else None for s in size], pa.list_(pa.int64())),
                    ],
                    schema=_MARKS,
                )

    return marks


def _links(n: int, similarity: tuple[int, int]):
    def links(table: pa.Table) -> pa.Table:
        ids = table.column("set").to_numpy()
        _, once = np.unique(ids, return_index=True)
        ids = ids[once]
        texts = table.column("text").take(pa.array(once)).combine_chunks()
        sets = shingle_sets(words_of(texts, lower=True), n)
        found = np.array(SignatureTree(sets, similarity).join(), np.int64).reshape(-1, 2)
        return pa.table({"src": ids[found[:, 0]], "dst": ids[found[:, 1]]})

    return links


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    similarity: tuple[int, int] = (75, 100),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, copy, n_shingles, component_id, component_copy)``: the smallest id among all documents that links lead to.

    Words are compared with A-Z lower-cased. Null and blank texts have no shingles
    and link with nothing. ``copy`` is a hash of the text and tells rows apart that
    share an id; ``component_copy`` is the smallest one under ``component_id``, so that
    both name one row. A null id never names a component unless it has no other member.
    Every input row gives one row; other columns of ``docs`` are left out.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text")
    )
    marks = texts.mapInArrow(_marks(n), "doc long, copy long, n_shingles long, set long, keys array<long>").transform(reuse)

    # One row for each different set, with the row whose text stands for it.
    sets = (
        marks.where("n_shingles > 0")
        .groupBy("set")
        .agg(
            F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "copy")).alias("row"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("keys").alias("keys"),
        )
        .transform(reuse)
    )
    keyed = sets.select("set", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("set").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    routes = keyed.join(leaders, "key").select("leader", "set").distinct()
    routes = routes.join(sets.select("set", "row", "n_shingles"), "set").transform(reuse)
    blocks = routes.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    routes = (
        routes.join(blocks.where("n > 1").drop("n"), "leader")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leader", "set", "row.doc", "row.copy", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )
    same_row = F.col("r.doc").eqNullSafe(F.col("t.doc")) & (F.col("r.copy") == F.col("t.copy"))
    groups = routes.alias("r").join(texts.alias("t"), same_row).select("leader", "a", "b", "set", "text")
    links = groups.groupBy("leader", "a", "b").applyInArrow(_links(n, similarity), "src long, dst long")

    component = connected_components(links).withColumnRenamed("node", "set")
    named = sets.select("set", "row").join(component, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = named.groupBy("component").agg(F.min("row").alias("first"))
    ids = named.join(names, "component").select("set", "first")
    return marks.join(ids, "set", "left").select(
        F.col("doc").alias("doc_id"),
        "copy",
        "n_shingles",
        F.coalesce("first.doc", "doc").alias("component_id"),
        F.coalesce("first.copy", "copy").alias("component_copy"),
    )
