"""Removal of long passages that already stand earlier in a collection.

A window is a number of consecutive words. Each window has a minimiser, the
smallest hash among the short word groups in it, and equal windows have equal
minimisers. Neighbouring windows mostly share theirs, so they travel together:
as one piece of text to the bucket of that minimiser, instead of one row for each
window. A bucket holds every occurrence of its windows and compares them as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.packing import buckets_for, pack, unpack
from wakeline.llm.words import ngrams, pieces, starts_within, words_of

_GROUP = 5
_FIRST = -(2**63)
_CUT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()})


def _smallest_within(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _travelling(words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the minimiser, the first word, and the word after the last."""
    whole = starts_within(words, window)
    if not len(whole):
        return words.hash[:0], words.start[:0], words.start[:0]
    least = _smallest_within(ngrams(words.hash, min(_GROUP, window)), max(1, window - _GROUP + 1))
    at = np.flatnonzero(whole)
    if not len(at):
        return least[:0], at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]) | (words.text[at[1:]] != words.text[at[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return least[at[first]], at[first], at[last] + window


def _send(window: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 8 << 20):
                words = words_of(part.column("text"))
                least, low, high = _travelling(words, window)
                if not len(low):
                    continue
                text = words.text[low]
                joined, begins = words.spaced()
                begin, end = begins[low], begins[high] - 1
                bucket = (least % np.uint64(buckets)).astype(np.int64)
                doc = part.column("doc").to_numpy()[text]
                copy = part.column("copy").to_numpy()[text]
                start = (low - words.first[text]).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                rows = []
                for mine in np.split(order, cuts):
                    texts = pa.array([joined[a:b] for a, b in zip(begin[mine].tolist(), end[mine].tolist())], pa.binary())
                    known = texts.dictionary_encode()  # equal pieces travel once, with all their places
                    rows.append(
                        (
                            int(bucket[mine[0]]),
                            pack(text=pa.array([known.dictionary.to_pylist()])),
                            pack(piece=known.indices, doc=doc[mine], copy=copy[mine], start=start[mine]),
                        )
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["bucket", "texts", "places"],
                )

    return send


def _repeats(window: int):
    def repeats(table: pa.Table) -> pa.Table:
        texts, places, before = [], [], 0
        for packed, at in zip(table.column("texts").to_pylist(), table.column("places").to_pylist()):
            own = unpack(packed).column("text").values
            at = unpack(at)
            places.append([np.asarray(at.column("piece")) + before, *(np.asarray(at.column(k)) for k in ("doc", "copy", "start"))])
            texts.append(own)
            before += len(own)
        words = words_of(pa.concat_arrays(texts).view(pa.string()))
        piece, doc, copy, start = (np.concatenate(x) for x in zip(*places))
        key = ngrams(words.hash, window)
        # Every place of every window: the window's first word in the bucket, and its place.
        many = words.counts[piece] - window + 1
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(words.first[piece], many) + nth
        place = np.repeat(np.arange(len(piece)), many)
        order = np.argsort(key[at], kind="stable")
        same = np.diff(key[at[order]]) == 0
        again = np.zeros(len(order), bool)
        again[1:] |= same
        again[:-1] |= same
        picked = order[again]
        at, place, nth = at[picked], place[picked], nth[picked]
        # Hashes only found the candidates: windows are equal if their texts are.
        seen, back = np.unique(at, return_inverse=True)
        data = words.data.tobytes()
        spans = zip(words.start[seen].tolist(), words.end[seen + window - 1].tolist())
        same_text = np.asarray(pa.array([data[a:b] for a, b in spans], pa.binary()).dictionary_encode().indices)[back]
        doc, copy, start = doc[place], copy[place], start[place] + nth
        order = np.lexsort((start, copy, doc, same_text))
        later = np.zeros(len(order), bool)
        later[1:] = np.diff(same_text[order]) == 0
        doc, copy, start = doc[order], copy[order], start[order]
        first = np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))
        # The same place, read from a repeated row, isn't later.
        later &= (doc != doc[first]) | (copy != copy[first]) | (start != start[first])
        doc, copy, start = doc[later], copy[later], start[later]
        order = np.lexsort((start, copy, doc))
        doc, copy, start = doc[order], copy[order], start[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(copy) != 0) | (np.diff(start) > window)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(order))[: len(first)] - 1
        return pa.table(
            {
                "doc": pa.array(doc[first], pa.int64()),
                "copy": pa.array(copy[first], pa.int64()),
                "from": pa.array(start[first], pa.int32()),
                "to": pa.array(start[last] + window, pa.int32()),
            }
        )

    return repeats


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents with keys that are never null; rows that share an id but not the text differ in ``copy``."""
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_FIRST)).alias("doc"),
        F.xxhash64(text_column).alias("copy"),
        F.col(text_column).alias("text"),
    )


def repeated_passages(
    docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """Runs of words covered by windows that stand earlier too: ``(doc, copy, from, to)``, words counted from 0.

    Earlier means a smaller id, or the same document and an earlier start. A null
    id counts as smaller than all; rows that share an id are told apart by a hash
    of their text (``copy``), and exact repeats of a row count as one document.
    Null and short texts have no windows.
    """
    keyed = _keyed(docs, id_column, text_column)
    buckets = buckets or buckets_for(keyed, "text", 6 << 20)
    sent = keyed.mapInArrow(_send(window, buckets), "bucket int, texts binary, places binary")
    return sent.groupBy("bucket").applyInArrow(_repeats(window), "doc long, copy long, `from` int, `to` int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, ranges in zip(*(batch.column(k).to_pylist() for k in ("doc", "text", "ranges"))):
            words = (text or "").encode().split()  # of bytes, this parts at the same six characters
            n = len(words)
            for r in ranges or ():
                words[r["from"] : r["to"]] = [None] * (r["to"] - r["from"])
            kept = [w for w in words if w is not None] if ranges else words
            rows.append({"doc_id": None if doc == _FIRST else doc, "n_words": n, "n_removed": n - len(kept), "kept_text": b" ".join(kept).decode()})
        yield pa.RecordBatch.from_pylist(rows, _CUT)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """Each document without the words of ``repeated_passages``: ``(doc_id, n_words, n_removed, kept_text)``.

    ``kept_text`` joins the kept words by one space; a null text counts as empty.
    Other columns of ``docs`` are left out. Every input row gives one row.
    """
    ranges = (
        repeated_passages(docs, window, id_column, text_column, buckets)
        .groupBy("doc", "copy")
        .agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    )
    joined = _keyed(docs, id_column, text_column).join(ranges, ["doc", "copy"], "left").select("doc", "text", "ranges")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
