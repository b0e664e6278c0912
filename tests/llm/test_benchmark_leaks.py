"""Benchmark leaks against a comparison of every document with every item."""

from __future__ import annotations

import random

from wakeline.llm import benchmark_leaks as module
from wakeline.llm.benchmark_leaks import benchmark_leaks, question_and_answer


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def contained(item, windows):
    """Whether a text has three quarters of an item, or of its question if that is long enough."""
    share = lambda wanted: len(wanted & windows[len(next(iter(wanted)))]) / len(wanted)
    question = shingles(question_and_answer(item)[0])
    return share(shingles(item)) >= 0.75 or len(question) >= module.LEAST_QUESTION and share(question) >= 0.75


def all_windows(text):
    """Word sequences of a text by their length."""
    words = (text or "").lower().split()
    return {n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} for n in range(1, 6)}


def made_up_tables():
    rnd = random.Random(9)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(2000)]
    text = lambda n: " ".join(rnd.choice(common if rnd.random() < 0.6 else rare) for _ in range(n))
    items = [(i, text(rnd.choice([3, 6, 15, 40, 60, 150])) + rnd.choice(["", ". Yes r1 it is", "\nThe r2 answer"])) for i in range(80)]
    items += [(80, None), (81, " "), (None, text(30)), (3, items[3][1]), (4, text(20))]
    docs = []
    for i in range(250):
        words = text(rnd.choice([0, 30, 200, 900])).split()
        if i % 3 != 1:
            leak = (rnd.choice(items)[1] or "").upper().split()
            for _ in range(rnd.choice([0, 0, 1, 2, 5])):
                if leak:
                    leak[rnd.randrange(len(leak))] = "changed"
            if i % 2 and leak:  # the question alone, or the item in pieces all over the document
                leak = leak[: -rnd.choice([1, 5, 20])]
            for cut in range(0, len(leak), size := rnd.choice([len(leak) + 1, 30, 12])):
                at = rnd.randrange(len(words) + 1)
                words[at:at] = leak[cut : cut + size]
        docs.append((i, " ".join(words)))
    return docs + [(900, None), (901, ""), (None, items[5][1])], items


def test_matches_all_pairs(spark, monkeypatch):
    docs, items = made_up_tables()
    windows = [(d, all_windows(text)) for d, text in docs]
    want = {(d, i) for d, own in windows for i, item in items if (item or "").strip() and contained(item, own)}
    tables = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    for size in (16 << 20, 8000):  # at once, and in several turns
        monkeypatch.setattr(module, "_INDEX_BYTES", size)
        got = [(r.doc_id, r.item_id) for r in benchmark_leaks(*tables).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert benchmark_leaks(docs, items.limit(0)).collect() == []
    assert benchmark_leaks(docs.limit(0), items).collect() == []
    assert len(benchmark_leaks(docs, items).collect()) == 1


def test_scattered_items_and_questions_alone(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    question = words("q", 30)
    items = spark.createDataFrame([(1, words("w", 120)), (2, f"{question}\n{words('a', 40)}"), (3, "What is it?\nA fish")], "item_id long, text string")
    halves = words("w", 120).split()
    docs = [(1, " ".join(halves[:60] + words("x", 300).split() + halves[60:])), (2, words("y", 50) + " " + question), (3, "so what is it? a bird " * 200_000)]
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert found.keys() == {(1, 1), (2, 2)}
    assert found[1, 1].overlap > 0.9 and found[2, 2].question_overlap == 1 and found[2, 2].answer_overlap == 0
