"""Token counts of whole texts, however long, under a byte-level BPE tokenizer.

Such a tokenizer first splits a text from left to right, and no split looks back.
So once two encodings of overlapping chunks both start a split part at the same
character, they agree from there on, and huge texts are encoded chunk by chunk: each
chunk is spliced to the next at the first common start in their overlap. If there is
none, as in a very long word, the overlap is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of more characters than this are encoded in overlapping chunks.
HUGE = 32_768
_CHUNK, _OVERLAP = 16_384, 256
#: A split part and what it looks ahead to; special tokens may add to it.
_AHEAD = 4
#: Words whose count a task keeps, to encode each only once.
_KEPT = 1_000_000

# Characters that the tokenizer's split pattern or Python calls white space.
_BLANK = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_BEFORE_WORD = re.compile(f"(?<=[^{_BLANK}])(?= )")
_BLANK_SPACE = [c + " " for c in _BLANK]


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _part_starts(encoding, offset: int) -> dict[int, int]:
    """The token that starts each part of the split, by the part's first character."""
    starts, before = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != before:
            starts.setdefault(begin + offset, i)
        before = word
    return starts


def spliced_ids(tokenizer, text: str, chunk: int = _CHUNK, overlap: int = _OVERLAP) -> list[int]:
    """Token ids of a text, equal to those of encoding it whole, from overlapping chunks."""
    ahead = max([_AHEAD, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    encode = lambda low, high: tokenizer.encode(text[low:high], add_special_tokens=False)
    ids: list[int] = []
    low, high, first = 0, chunk, 0
    mine = encode(low, high)
    while high < len(text):
        starts, width = _part_starts(mine, low), overlap
        while True:
            begin = high - width
            if begin <= low:  # no start in the whole chunk can be shared, so take a longer one
                high = low + 2 * (high - low)
                mine = encode(low, high)
                break
            other = encode(begin, begin + max(chunk, 2 * width))
            theirs = _part_starts(other, begin)
            # A start near the end of this chunk may depend on what follows it.
            common = [at for at in starts if begin < at <= high - ahead and at in theirs and starts[at] >= first]
            if common:
                at = min(common)
                ids += mine.ids[first : starts[at]]
                low, high, first, mine = begin, begin + max(chunk, 2 * width), theirs[at], other
                break
            width *= 2
    return ids + mine.ids[first:]


class _Counter:
    """Counts tokens; ordinary texts part before each space that follows a letter or sign, where the tokenizer always splits."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        """Parts of a text, each but the first without the space it starts with."""
        if not any(x in text for x in _BLANK_SPACE):
            return text.split(" ")
        first, *rest = _BEFORE_WORD.split(text)
        return [first, *(p[1:] for p in rest)]

    def counts(self, texts: list[str]) -> list[int]:
        huge = [len(t) > HUGE for t in texts]
        parts = [[] if h else self._parts(t) for t, h in zip(texts, huge)]
        if len(self.known) > _KEPT:
            self.known.clear()
        new = list({p for own in parts for p in own[1:]} - self.known.keys())
        encode = lambda x: self.tokenizer.encode_batch_fast(x, add_special_tokens=False)
        self.known.update(zip(new, map(len, encode([f" {p}" for p in new]))))
        firsts = map(len, encode([own[0] if own else "" for own in parts]))
        return [
            len(spliced_ids(self.tokenizer, t)) if h else first + sum(map(self.known.__getitem__, own[1:]))
            for t, h, own, first in zip(texts, huge, parts, firsts)
        ]


def _count(definition: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(_tokenizer(definition))
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                counts = counter.counts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of each text under a byte-level BPE tokenizer in a ``tokenizers`` JSON file.

    Counts are those of encoding each text whole, without added special tokens. A
    null text counts as empty. The file is read once, by the caller's process. Every
    input row gives one row; other columns of ``docs`` are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(_count(definition), "doc_id long, n_bytes long, n_tokens long")
