"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

from wakeline.llm.repeated_windows import remove_repeated_passages


def plain(rows: list[tuple[int | None, str | None]], window: int) -> dict:
    """Every window in order of (id, start); words of a window seen before are cut."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").split()
        cut = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                cut.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut))
    return out


def result(spark, rows, window, buckets=None):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, kept_text string, n_words int")
    got = remove_repeated_passages(docs.repartition(3), window, buckets=buckets).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got}


def test_matches_plain_search(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(40)]
    words = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    shared = [words(30) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [words(rnd.randrange(0, 60)) for _ in range(3)]
        if i % 3:
            parts.insert(1, rnd.choice(shared))
        if i % 7 == 0:
            parts.append(parts[0])  # within one text
        rows.append((i, rnd.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    rows += [(500, rows[3][1]), (501, rows[3][1]), (502, None), (503, ""), (504, " \n "), (None, rows[4][1]), (505, "one")]
    for window in (20, 4):
        assert result(spark, rows, window, buckets=3) == plain(rows, window)


def test_one_repeated_word_and_long_words(spark):
    rows = [(1, "a " * 500), (2, "b" * 600_000 + " " + "c " * 25), (3, "c " * 22)]
    assert result(spark, rows, 20) == plain(rows, 20)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_rows_sharing_an_id(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (1, "other words " + text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    # Exact repeats of a row count as one document; of two texts with one id, one comes first.
    assert got[-1] == (2, 50, 50)
    assert sorted(r for _, _, r in got[:3]) in ([0, 0, 50], [0, 50, 50])
