"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from wakeline.llm.signature_tree import SignatureTree
from wakeline.llm.similar_documents import similar_documents


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(sets: dict) -> dict:
    """Smallest key reachable over pairs of similarity 0.75 or more, by trying all pairs."""
    name = {k: k for k in sets}
    keys = sorted(sets)
    changed = True
    pairs = [(a, b) for a in keys for b in keys if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != name[b]
            name[a] = name[b] = low
    return name


def made_up_texts(n: int) -> dict:
    rnd = random.Random(8)
    word = lambda: f"word{rnd.randrange(3000)}"
    shared = [word() for _ in range(60)]
    texts = {}
    for i in range(n):
        kind = rnd.random()
        if kind < 0.5 and i > 10:
            words = texts[rnd.randrange(max(0, i - 40), i)].split()
            for _ in range(rnd.choice([0, 1, 2, 4, 8])):
                if words:
                    words[rnd.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rnd.choice([1, 3, 4, 5, 6, 40, 150, 400]))]
            if kind > 0.8:
                words[1:1] = shared
        texts[i] = " ".join(w.capitalize() if rnd.random() < 0.1 else w for w in words)
    return texts


def test_matches_all_pairs(spark):
    texts = made_up_texts(400) | {400: None, 401: "", 402: " \n", 403: "Ä", 404: "ä", 405: "A b", 406: "a\nB"}
    docs = spark.createDataFrame([(k, v, 0, "x") for k, v in texts.items()], "doc_id long, text string, component_id int, copy string")
    got = similar_documents(docs).collect()
    assert len(got) == len(texts)
    sets = {k: shingles(v) for k, v in texts.items()}
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == components(sets)


def test_large_groups_are_split(spark, monkeypatch):
    from wakeline.llm import similar_documents as module

    monkeypatch.setattr(module, "_BLOCK", 700)
    texts = made_up_texts(150)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert got == components({k: shingles(v) for k, v in texts.items()})


def test_odd_rows(spark):
    rows = [(None, "one two"), (7, "one two"), (7, "one two"), (7, "three"), (3, "three"), (None, "alone")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == sorted(
        [("None", "7"), ("7", "7"), ("7", "7"), ("7", "3"), ("3", "3"), ("None", "None")]
    )
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(3)
    sets = []
    for i in range(300):
        if i and rnd.random() < 0.6:
            old = sets[rnd.integers(i)]
            new = np.concatenate([old[rnd.random(len(old)) > 0.1], rnd.integers(0, 2**60, 3, dtype=np.uint64)])
        else:
            new = rnd.integers(0, 2**60, rnd.integers(1, 200), dtype=np.uint64)
        sets.append(np.unique(new))
    name = list(range(300))
    for a, b in SignatureTree(sets, (75, 100)).join():
        old, new = max(name[a], name[b]), min(name[a], name[b])
        name = [new if x == old else x for x in name]
    assert dict(enumerate(name)) == components({i: set(s.tolist()) for i, s in enumerate(sets)})
