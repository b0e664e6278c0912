"""Text scores: exact counts and base scores, and how well held-out texts are told from noise."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import text_scores as module
from wakeline.llm.ngram_filter import NgramFilter, filter_part
from wakeline.llm.text_scores import text_scores


def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split() + [None]


def made_up_rows():
    rnd = random.Random(4)
    follow = {i: [rnd.randrange(200) for _ in range(3)] for i in range(200)}
    rows = [(900, None), (901, ""), (902, "Zz only here Ä"), (None, "w1 W1"), (903, " \n ")]
    for i in range(300):
        at, words = rnd.randrange(200), []
        for _ in range(rnd.randrange(0, 120)):
            at = rnd.choice(follow[at])
            words.append(f"w{at}")
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("share", [1 << 19, 8])
def test_counts_and_base_scores(spark, monkeypatch, share):
    monkeypatch.setattr(module, "WORD_SHARE", share)  # few or many words whose counts are joined in
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1.0) for d, t in rows], "doc_id long, text string, score double").repartition(3)
    got = text_scores(docs, F.col("doc_id") % 5 == 2).collect()
    assert len(got) == len(rows)
    out = {d for d, _ in rows if d is not None and d % 5 == 2}
    count = Counter(t for d, text in rows if d not in out for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    want = dict(rows)
    for r in got:
        own = tokens(want[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in out, len(own), total)
        assert r.n_known == sum(count[t] > 0 for t in own)
        assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in own), rel_tol=1e-9)
        assert r.score <= 0 and math.isfinite(r.score)
    # Word order is learnt: held-out texts score better than by single words.
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def exact_scores(rows, out):
    """Scores by plain counting of words and pairs."""
    begin = "<begin>"
    count, pairs = Counter(), Counter()
    for d, text in rows:
        if d not in out:
            own = [begin, *tokens(text)]
            count.update(own)
            pairs.update(zip(own, own[1:]))
    words = len(count) - (begin in count)
    total = sum(count.values()) - count[begin]
    want = {}
    for d, text in rows:
        own, want[d] = [begin, *tokens(text)], 0.0
        for a, b in zip(own, own[1:]):
            if pairs[a, b]:
                want[d] += math.log10(0.2) + (pairs[a, b].bit_length() - count[a].bit_length() - 1) * math.log10(2)
            else:
                want[d] += math.log10(0.8) * (count[a] > 0) + math.log10((count[b] - 0.5 if count[b] else 0.5 * words) / total)
    return want


@pytest.mark.parametrize("buckets_bytes", [24 << 20, 5000])
def test_scores_of_rare_pairs_are_exact(spark, monkeypatch, buckets_bytes):
    monkeypatch.setattr(module, "SHARE", 1)  # no pair is frequent enough for the filter
    monkeypatch.setattr(module, "_BUCKET_BYTES", buckets_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = exact_scores(rows, {d for d, _ in rows if d is not None and d % 5 == 2})
    got = text_scores(docs, F.col("doc_id") % 5 == 2).collect()
    assert len(got) == len(rows)
    for r in got:
        assert math.isclose(r.score, want[r.doc_id], rel_tol=1e-9)


def test_pairs_seen_once_count_in_a_large_collection(spark):
    many = spark.range(10, 30).select("id", F.expr("repeat('a ', 500000)").alias("text"))
    few = spark.createDataFrame([(1, "x y"), (2, "x y"), (3, "y x")], "id long, text string")
    got = {r.doc_id: r.score for r in text_scores(many.union(few), F.col("id").isin(2, 3), id_column="id").where("doc_id < 10").collect()}
    assert got[1] == got[2] > got[3] + 5


def test_empty_table(spark):
    assert text_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []


def test_filter_never_misses_a_level():
    rnd = np.random.default_rng(1)
    grams = np.unique(rnd.integers(0, 2**63, 20_000, dtype=np.uint64))
    counts = rnd.integers(1, 5000, len(grams))
    stored = NgramFilter([filter_part(grams[grams % np.uint64(3) == p], counts[grams % np.uint64(3) == p], 4) for p in range(3)])
    want = np.where(counts >= 4, 1 + np.log2(np.maximum(counts, 4) / 4).astype(int), 0)
    levels = stored.levels(grams)
    assert (levels >= want).all()
    assert (levels != want).mean() < 0.03
