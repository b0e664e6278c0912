"""How likely texts are under a word n-gram model learnt from a collection.

Counts come from every training text. Those of frequent n-grams go into a Bloom
filter (see ``ngram_filter``) that each task holds. Frequent means a fixed share of
all tokens, so at most ``SHARE`` n-grams of each length are stored, however large
the collection: that bounds what is broadcast. Counts of rarer n-grams are joined in
by n-gram. All counts are used to the power of two below, so it makes no difference to
a score which way they come. Where an n-gram was never seen, the model backs off to
shorter ones and to single words, whose counts are exact: the most frequent words are
held in each task too, and counts of the others are joined in by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.ngram_filter import NgramFilter, filter_part
from wakeline.llm.packing import pack, unpack
from wakeline.llm.words import mix, ngrams, pieces, words_of

#: An n-gram is held in each task if it makes up at least one token in SHARE, a word from one in WORD_SHARE.
SHARE, WORD_SHARE = 1 << 23, 1 << 19
#: Probability given to known n-grams after a known context; the rest goes to shorter ones.
_KNOWN = 0.2
#: Taken off each word's count and given to unknown words.
_DISCOUNT = 0.5
_BEGIN, _END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
_PIECE_BYTES, _BUCKET_BYTES = 8 << 20, 24 << 20

_SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_())]
    + [(k, pa.int64()) for k in ("n_tokens", "n_known", "train_tokens")]
    + [("base_score", pa.float64()), ("score", pa.float64())]
)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts, each with a begin and an end mark; the text of each token; and where texts begin."""
    words = words_of(texts, lower=True)
    n = len(words.first) - 1
    text = np.repeat(np.arange(n), words.counts + 2)
    begins = words.first[:-1] + 2 * np.arange(n)
    out = np.empty(len(text), np.uint64)
    inner = np.ones(len(text), bool)
    ends = begins + words.counts + 1
    inner[begins] = inner[ends] = False
    out[begins], out[ends], out[inner] = _BEGIN, _END, words.hash
    return out, text, begins


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(own):
            yield int(bucket[own[0]]), own


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", _PIECE_BYTES):
            words = words_of(part.column("text"))
            train = ~part.column("held_out").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"bytes": [len(words.data)], "tokens": [int((words.counts + 1)[train].sum())]})


def _planes(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Whole numbers as a column for each of their bytes, which compress better than whole ones. High bytes that are all 0 are left out."""
    parted = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)
    return {f"{name}_{i}": np.ascontiguousarray(parted[:, i]) for i in range(8) if i == 0 or parted[:, i].any()}


def _from_planes(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """The numbers that ``_planes`` was given; also from columns that hold them as one list."""
    out = np.uint64(0)
    for column in batch.schema.names:
        if column.rpartition("_")[0] == name:
            plane = batch.column(column)
            plane = plane[0].values if pa.types.is_list(plane.type) else plane
            out = out | np.asarray(plane).astype(np.uint64) << np.uint64(8 * int(column[-1]))
    return out


def _kept(grams: np.ndarray, n: int) -> np.ndarray:
    """What is sent of n-grams to their bucket, where 40 bits tell them apart well enough; words keep all."""
    return grams if n == 1 else grams >> np.uint64(24)


def _count(order: int, buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.filter(pc.invert(batch.column("held_out")))
            for part in pieces(train, "text", _PIECE_BYTES):
                tokens, text, _ = _tokens(part.column("text"))
                rows = []
                for n in range(1, order + 1):
                    grams = tokens if n == 1 else ngrams(tokens, n)[_within(text, n)]
                    grams, counts = np.unique(grams, return_counts=True)
                    for bucket, own in _by_bucket(grams, buckets):
                        # They are in order, so that the steps between them take fewer bits.
                        step = np.diff(_kept(grams[own], n), prepend=np.uint64(0))
                        rows.append((bucket, n, pack(**_planes("count", counts[own]), **_planes("step", step))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "n", "counts"]
                )

    return count


def _within(text: np.ndarray, n: int) -> np.ndarray:
    """Where n-grams begin that end in the same text."""
    return np.flatnonzero(text[: max(0, len(text) - n + 1)] == text[n - 1 :])


def _filter_key(kept: np.ndarray, n: int, bucket: int | np.ndarray, buckets: int) -> np.ndarray:
    """The key of an n-gram in the filter: the bits that counting kept and its length, ending so that it falls in its own bucket."""
    return (kept + np.uint64(n << 42)) * np.uint64(buckets) + np.asarray(bucket).astype(np.uint64)


def _learn(order: int, buckets: int, unit: int, word_unit: int):
    """The filter part of a bucket, its number of words, and those seen at least ``word_unit`` times."""

    def learn(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        which = np.asarray(table.column("n"))
        packed = table.column("counts").to_pylist()
        grams, counts, n_words, frequent = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, pack(word=np.empty(0, np.uint64), count=np.empty(0, np.int64))
        for n in range(1, order + 1):
            own = [unpack(packed[i]) for i in np.flatnonzero(which == n)]
            if not own:
                continue
            times = np.concatenate([_from_planes(x, "count") for x in own]).astype(np.int64)
            keys, at = np.unique(np.concatenate([np.cumsum(_from_planes(x, "step"), dtype=np.uint64) for x in own]), return_inverse=True)
            times = np.bincount(at, times).astype(np.int64)
            if n == 1:
                n_words = int((keys != _BEGIN).sum())
                often = times >= word_unit
                frequent = pack(word=keys[often], count=times[often])
            else:
                grams.append(_filter_key(keys, n, bucket, buckets))
                counts.append(times)
        part = filter_part(np.concatenate(grams), np.concatenate(counts), unit)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "part": [part.tobytes()], "n_words": [n_words], "frequent": [frequent]})

    return learn


def _unit(tokens: int) -> int:
    """From how many times on an n-gram is held in each task: a power of two, so that rounded counts don't depend on it."""
    return 1 << (max(1, math.ceil(tokens / SHARE)) - 1).bit_length()


def _numbered(word: np.ndarray, text: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2: where n-grams begin, a number for each different one, and which of them has each number first.

    Words come as numbers; the same words give the same numbers of n-grams.
    """
    shorter, many = word.astype(np.int64), int(word.max(initial=0)) + 1
    for n in range(2, order + 1):
        at = _within(text, n)
        _, first, number = np.unique(shorter[at] * many + word[at + n - 1], return_index=True, return_inverse=True)
        shorter = np.zeros(len(word), np.int64)
        shorter[at] = number
        yield at, number, first


def _lists(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of any lengths as one compressed value."""
    values = {k: x if isinstance(x, pa.Array) else pa.array(x) for k, x in columns.items()}
    return pack(**{k: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for k, x in values.items()})


def _ask(order: int, buckets: int, unit: int, shared):
    """Sends each piece of the texts on, as numbers of words, and asks the buckets for counts that this task doesn't hold."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, frequent, frequent_count = shared.value
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", _PIECE_BYTES):
                tokens, text, begins = _tokens(part.column("text"))
                train = ~part.column("held_out").to_numpy(zero_copy_only=False)[text]
                words, word = np.unique(tokens, return_inverse=True)
                # Frequent words get small numbers, which take less room.
                by_use = np.argsort(-np.bincount(word), kind="stable")
                words, word = words[by_use], np.argsort(by_use)[word]
                place = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                held = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
                count = np.zeros(len(words), np.int64)
                count[held] = frequent_count[place[held]]
                counts, asked = [count], [(1, words, np.bincount(word, train), ~held)]
                for n, (at, number, first) in enumerate(_numbered(word, text, order), 2):
                    grams = ngrams(tokens, n)[at[first]]
                    kept = grams >> np.uint64(24)
                    level = stored.levels(_filter_key(kept, n, grams % np.uint64(buckets), buckets))
                    counts.append(np.where(level > 0, unit << np.maximum(level - 1, 0), 0))
                    if unit > 1:  # else the filter has all that were seen
                        asked.append((n, grams, np.bincount(number, train[at], len(grams)), level == 0))
                info = _lists(
                    doc_id=part.column("doc"), held_out=part.column("held_out"), size=np.diff(begins, append=len(text)),
                    begin=np.flatnonzero(words == _BEGIN), **_planes("word", word), **{f"count{n}": x for n, x in enumerate(counts, 1)},
                )
                # Texts only pass through; by hash, as numbers of pieces would fall into few buckets.
                rows = [(int(mix(np.array([made], np.uint64))[0] % np.uint64(buckets)), made, 0, info)]
                for n, grams, times, unknown in asked:
                    unknown = np.flatnonzero(unknown)
                    for bucket, own in _by_bucket(grams[unknown], buckets):
                        own = unknown[own]
                        # Steps between numbers are small and so compress well.
                        asking = _planes("step", np.diff(own, prepend=0)) | _planes("times", times[own]) | _planes("key", _kept(grams[own], n))
                        rows.append((bucket, made, n, pack(**asking)))
                made += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                    ["bucket", "piece", "n", "payload"],
                )

    return ask


def _answer(order: int):
    """Counts of the n-grams asked for: what all pieces, each of which asks for its own, have of them in training texts."""

    def answer(table: pa.Table) -> pa.Table:
        which, piece, payload = np.asarray(table.column("n")), np.asarray(table.column("piece")), table.column("payload").to_pylist()
        rows = [(piece[i], 0, payload[i]) for i in np.flatnonzero(which == 0)]
        for n in range(1, order + 1):
            asked = np.flatnonzero(which == n)
            if not len(asked):
                continue
            own = [unpack(payload[i]) for i in asked]
            _, at = np.unique(np.concatenate([_from_planes(x, "key") for x in own]), return_inverse=True)
            count = np.bincount(at, np.concatenate([_from_planes(x, "times") for x in own])).astype(np.int64)[at]
            ends = np.cumsum([len(x) for x in own])
            for i, x, end in zip(asked, own, ends):
                steps = {name: x.column(name) for name in x.schema.names if name.startswith("step_")}
                rows.append((piece[i], n, pack(**steps, **_planes("count", count[end - len(x) : end]))))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))], ["piece", "n", "payload"])

    return answer


def _ngram_scores(word: np.ndarray, text: np.ndarray, real: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of each token, the log probability that known n-grams decide, and whether it still needs that of the single word."""
    # Counts to the power of two below; 0 for n-grams never seen.
    levels = [np.frexp(x.astype(float))[1] for x in counts]
    level = [levels[0][word]]
    for (at, number, _), own in zip(_numbered(word, text, len(counts)), levels[1:]):
        level.append(np.zeros(len(word), np.int64))
        level[-1][at] = own[number]
    score, todo = np.zeros(len(word)), real.copy()
    for n in range(len(counts), 1, -1):
        at = _within(text, n)
        at = at[todo[at + n - 1] & (level[n - 2][at] > 0)]
        own, context = level[n - 1][at], level[n - 2][at]
        found = own > 0
        # The least the n-gram can have been seen, over the most its context can.
        score[at[found] + n - 1] += math.log10(_KNOWN) + np.minimum(own[found] - 1 - context[found], 0) * math.log10(2)
        score[at[~found] + n - 1] += math.log10(1 - _KNOWN)
        todo[at[found] + n - 1] = False
    return score, todo


def _finish(order: int, tokens: int, n_words: int):
    def finish(table: pa.Table) -> pa.Table:
        which, payload = table.column("n").to_pylist(), table.column("payload").to_pylist()
        info = unpack(payload[which.index(0)])
        values = lambda name: info.column(name)[0].values
        counts = [np.array(values(f"count{n}")) for n in range(1, order + 1)]
        for n, more in zip(which, payload):
            if n:
                own = unpack(more)
                counts[n - 1][np.cumsum(_from_planes(own, "step"), dtype=np.int64)] = _from_planes(own, "count")
        word, size = _from_planes(info, "word").astype(np.int64), np.asarray(values("size"))
        text, real = np.repeat(np.arange(len(size)), size), word != np.asarray(values("begin"))[0]
        score, needed = _ngram_scores(word, text, real, counts)
        unknown = math.log10(max(_DISCOUNT, _DISCOUNT * n_words))
        single = np.where(counts[0] > 0, np.log10(np.maximum(counts[0] - _DISCOUNT, _DISCOUNT)), unknown) - math.log10(max(1, tokens))
        score[needed] += single[word[needed]]
        base = np.log10(counts[0] + 1.0) - math.log10(tokens + n_words + 1)
        total = lambda x: np.bincount(text[real], x[real], len(size))
        return pa.table(
            [
                values("doc_id"),
                values("held_out"),
                pa.array(size - 1),
                pa.array(total(counts[0][word] > 0).astype(np.int64)),
                pa.array(np.full(len(size), tokens)),
                pa.array(total(base[word])),
                pa.array(total(score)),
            ],
            schema=_SCORES,
        )

    return finish


def text_scores(docs: DataFrame, held_out: Column, order: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learnt from those that aren't held out.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    Tokens are words with A-Z lower-cased, and one end for each text; a null text is
    empty and has only the end. ``base_score`` is that of single words with one added
    to each count; ``score`` is that of the n-gram model. Both spread probability over
    the words learnt and one more that stands for all others. A null ``held_out``
    counts as false. Every input row gives one row; other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text")
    )
    size = texts.mapInArrow(_sizes, "bytes long, tokens long").agg(F.sum("bytes"), F.sum("tokens")).first()
    buckets, tokens = max(1, math.ceil((size[0] or 0) / _BUCKET_BYTES)), size[1] or 0

    unit, word_unit = _unit(tokens), max(1, math.ceil(tokens / WORD_SHARE))
    counted = texts.mapInArrow(_count(order, buckets), "bucket int, n int, counts binary")
    learnt = counted.groupBy("bucket").applyInArrow(
        _learn(order, buckets, unit, word_unit), "bucket int, part binary, n_words long, frequent binary"
    )
    rows = {r.bucket: r for r in learnt.collect()}  # bounded by SHARE and WORD_SHARE
    empty = np.zeros(8, np.uint8)
    stored = NgramFilter([np.frombuffer(rows[b].part, np.uint8) if b in rows else empty for b in range(buckets)])
    n_words = sum(r.n_words for r in rows.values())
    frequent = [unpack(bytes(r.frequent)) for r in rows.values()]
    word = np.concatenate([np.empty(0, np.uint64), *(np.asarray(x.column("word")) for x in frequent)])
    count = np.concatenate([np.empty(0, np.int64), *(np.asarray(x.column("count")) for x in frequent)])
    by_word = np.argsort(word)
    shared = spark.sparkContext.broadcast((stored, word[by_word], count[by_word]))

    asked = texts.mapInArrow(_ask(order, buckets, unit, shared), "bucket int, piece long, n int, payload binary")
    answered = asked.groupBy("bucket").applyInArrow(_answer(order), "piece long, n int, payload binary")
    return answered.groupBy("piece").applyInArrow(
        _finish(order, tokens, n_words),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
