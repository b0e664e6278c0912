"""Finds training documents that contain items of a benchmark.

The items are indexed by their word sequences, with the BM25 weight that each has in each
item. All passages of a document are looked up, wherever they stand, and their weights add
up. Items lie in blocks, and for each block the index knows the largest weight of each
sequence: a document that can't reach a block's threshold even with these is done with the
block (block-max WAND, for many documents at once). What scores above its threshold is
checked for how much of the item, its question and its answer the document really has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.packing import buckets_for
from wakeline.llm.similar_documents import shingle_sets
from wakeline.llm.words import ngrams, pieces, starts_within, words_of

_BLOCKS = 64
_K1, _B = 1.2, 0.75
#: A question of fewer different word sequences can stand in any text; it takes the whole item to tell.
LEAST_QUESTION = 8
#: Benchmark text held in each task; a larger benchmark is searched for in as many turns as it takes.
_INDEX_BYTES = 8 << 20

_LEAKS = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.int64()), ("item_id", pa.int64())]
    + [(k, pa.float64()) for k in ("score", "overlap", "question_overlap", "answer_overlap")]
)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is its last line or, if it has one line, its last sentence; the question is what stands before."""
    text = text.strip()
    cut = text.rfind("\n") if "\n" in text else text.rfind(". ", 0, -1) + 1
    return (text[:cut], text[cut:]) if cut > 0 else (text, text)


def _expanded(first: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given keys, where those of key ``k`` stand from ``first[k]`` to ``first[k + 1]``, and which key each is of."""
    many = first[key + 1] - first[key]
    of = np.repeat(np.arange(len(key)), many)
    return np.repeat(first[key] - np.cumsum(many) + many, many) + np.arange(len(of)), of


class ItemIndex:
    """An inverted index of benchmark items, and of their questions alone, with block-wise maxima."""

    def __init__(self, ids: list[int | None], texts: list[str], n: int, overlap: float):
        self.ids, self.overlap = ids, overlap
        sets = lambda texts: shingle_sets(words_of(pa.array(texts, pa.string()), lower=True), n)
        self.whole, self.question, self.answer = sets(texts), *(sets(side) for side in zip(*map(question_and_answer, texts)))
        # Items of fewer words than a sequence has are one sequence as a whole.
        counts = words_of(pa.array(texts, pa.string())).counts
        sides = [words_of(pa.array(side, pa.string())).counts for side in zip(*map(question_and_answer, texts))]
        self.lengths = sorted(set(np.minimum(np.concatenate([counts, *sides]), n).tolist()) - {0})

        alone = [i for i, s in enumerate(self.question) if len(s) >= LEAST_QUESTION]
        entries = [*self.whole, *(self.question[i] for i in alone)]
        item = np.concatenate([np.arange(len(texts)), alone]).astype(np.int64)
        size = np.array([len(s) for s in entries])
        self.terms = np.unique(np.concatenate([*self.whole, *self.question, *self.answer]))
        term, entry = np.searchsorted(self.terms, np.concatenate(entries)), np.repeat(np.arange(len(entries)), size)
        spread = np.bincount(term, minlength=len(self.terms))
        rarity = np.log(1 + (len(entries) - spread + 0.5) / (spread + 0.5))
        weight = rarity[term] * (_K1 + 1) / (1 + _K1 * (1 - _B + _B * size[entry] / size.mean()))
        # The least that a document can score that has the wanted share of an entry: its lightest sequences.
        wanted = np.maximum(1, np.ceil(overlap * size - 1e-9)).astype(int)
        cuts = np.split(weight, np.cumsum(size)[:-1])
        least = np.array([np.sort(w)[:k].sum() for w, k in zip(cuts, wanted)]) * (1 - 1e-9)

        order = np.argsort(least, kind="stable")  # alike thresholds share a block
        rank = np.argsort(order)
        self.item, self.least = item[order], least[order]
        blocks = min(_BLOCKS, len(order))
        block = np.arange(len(order)) * blocks // len(order)
        self.block_least = np.minimum.reduceat(self.least, np.flatnonzero(np.diff(block, prepend=-1)))
        # Entries of each sequence in order, so that those of one block stand together.
        entry = rank[entry]
        by_term = np.lexsort((entry, term))
        term, self.entry, self.weight = term[by_term], entry[by_term], weight[by_term]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        starts = np.flatnonzero(np.diff(term * blocks + block[self.entry], prepend=-1))
        self.block, self.most = block[self.entry[starts]], np.maximum.reduceat(self.weight, starts) * (1 + 1e-9)
        self.block_first = np.searchsorted(term[starts], np.arange(len(self.terms) + 1))
        self.block_of = block

    def _held(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's different sequences that some item has: the text and the sequence's number, in order."""
        words = words_of(texts, lower=True)
        found = [np.empty(0, np.int64)]
        for n in self.lengths:
            grams = ngrams(words.hash, n)
            place = np.minimum(np.searchsorted(self.terms, grams), len(self.terms) - 1)
            at = np.flatnonzero((self.terms[place] == grams) & starts_within(words, n))
            found.append(words.text[at].astype(np.int64) * len(self.terms) + place[at])
        return np.divmod(np.unique(np.concatenate(found)), len(self.terms))

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float, float, float, float]]:
        """Per text and item found in it: the best score, and how much of the item, its question and its answer it has."""
        text, term = self._held(texts)
        blocks, entries = len(self.block_least), len(self.least)
        # What each text can score at most in each block.
        at, of = _expanded(self.block_first, term)
        reach, key = np.unique(text[of] * blocks + self.block[at], return_inverse=True)
        reach = reach[np.bincount(key, self.most[at], len(reach)) >= self.block_least[reach % blocks]]
        # Scores of the items in the blocks that remain.
        some = np.isin(text, reach // blocks)
        at, of = _expanded(self.first, term[some])
        owner = text[some][of]
        in_reach = np.isin(owner * blocks + self.block_of[self.entry[at]], reach)
        at, owner = at[in_reach], owner[in_reach]
        pair, key = np.unique(owner * entries + self.entry[at], return_inverse=True)
        score = np.bincount(key, self.weight[at], len(pair))
        best: dict[tuple[int, int], float] = {}
        for i in np.flatnonzero(score >= self.least[pair % entries]).tolist():
            found = int(pair[i] // entries), int(self.item[pair[i] % entries])
            best[found] = max(float(score[i]), best.get(found, 0.0))
        for (of, item), points in sorted(best.items()):
            own = self.terms[term[np.searchsorted(text, of) : np.searchsorted(text, of, "right")]]
            share = [float(np.isin(s[item], own).mean()) if len(s[item]) else 0.0 for s in (self.whole, self.question, self.answer)]
            if share[0] >= self.overlap or (share[1] >= self.overlap and len(self.question[item]) >= LEAST_QUESTION):
                yield of, self.ids[item], points, *share


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in pieces(batch, "text", 2 << 20):
                doc, copy = part.column("doc_id").to_pylist(), part.column("copy").to_pylist()
                rows = [(doc[t], copy[t], *rest) for t, *rest in index.leaks(part.column("text"))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _LEAKS)], schema=_LEAKS)

    return search


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    n: int = 5,
    overlap: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Returns ``(doc_id, copy, item_id, score, overlap, question_overlap, answer_overlap)``.
    An item counts as contained if the document has ``overlap`` of its different
    sequences of ``n`` words, with A-Z lower-cased, or as much of its question alone, if that
    has ``LEAST_QUESTION`` of them. They may stand anywhere in the document. ``copy`` is a hash of the text and
    tells rows apart that share an id. Null and blank texts and items contain nothing
    and are in nothing. Of items that share an id the one with the most overlap counts.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    turns = buckets_for(items, "text", _INDEX_BYTES)
    found = []
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).distinct().collect()
        index = ItemIndex([r.item for r in own], [r.text for r in own], n, overlap) if own else None
        if index:
            shared = docs.sparkSession.sparkContext.broadcast(index)
            found.append(texts.mapInArrow(_search(shared), "doc_id long, copy long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"))
    if not found:
        return texts.limit(0).select("doc_id", "copy", *(F.lit(None).cast(t).alias(k) for k, t in (("item_id", "long"), ("score", "double"), ("overlap", "double"), ("question_overlap", "double"), ("answer_overlap", "double"))))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best = F.max(F.struct("overlap", "score", "question_overlap", "answer_overlap")).alias("best")
    return every.groupBy("doc_id", "copy", "item_id").agg(best).select(
        "doc_id", "copy", "item_id", "best.score", "best.overlap", "best.question_overlap", "best.answer_overlap"
    )
