"""Text statistics against plain Python, and outliers among usual texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from wakeline.llm.text_outliers import judge_texts


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_statistics(spark):
    rnd = random.Random(7)
    texts = [None, "", " ", "\n\n", "a", "\u00a0", "a b c d e f g h", "a " * 9, "a " * 400, "line one\nline one\n \nline one "]
    for _ in range(300):
        words = [rnd.choice(["a", "bé", "c#", "🙂", "<x>", "$%"]) + str(rnd.randrange(3)) for _ in range(rnd.randrange(80))]
        if rnd.random() < 0.5:
            words += words[: rnd.randrange(1, 30)]
        texts.append("".join(w + rnd.choice([" ", "  ", "\n", "\t"]) for w in words))
    docs = spark.createDataFrame([(i, t, None, "s", 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in judge_texts(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)
    assert judge_texts(docs.limit(0)).collect() == []


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    rnd = random.Random(11)
    usual = lambda n: " ".join("x" * max(1, round(rnd.gauss(5, 2))) + str(rnd.randrange(10)) for _ in range(n))
    rows = []
    for i in range(600):
        words = usual(rnd.randrange(40, 900)).split()
        junk = i % 6 == 0  # made-up junk: signs after every word, or very long words
        if junk:
            words = [w + "###" for w in words] if i % 12 else [w * 4 for w in words]
        rows.append((i, " ".join(words), "en", "hot" if i % 5 else f"small{i % 40}", junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    for r in judge_texts(docs).join(docs.select("doc_id", "junk"), "doc_id").collect():
        assert r.kept != r.junk


def test_one_more_text_changes_no_verdict_abruptly(spark):
    rnd = random.Random(12)
    usual = lambda size: " ".join("x" * max(1, round(rnd.gauss(size, 2))) + str(rnd.randrange(10)) for _ in range(200))
    others = [(1000 + i, usual(5), "en", "other") for i in range(200)]
    own = [(i, usual(8), "en", "own") for i in range(60)]  # a source with longer words than its language has
    far = {}
    for size in (10, 49, 50, 51, 60):
        docs = spark.createDataFrame(others + own[:size], "doc_id long, text string, lang string, source string")
        far[size] = {r.doc_id: r.distance for r in judge_texts(docs).collect() if r.doc_id < 10}
        assert len(far[size]) == 10
    for before, after in ((49, 50), (50, 51)):
        assert all(abs(far[before][i] - far[after][i]) < 0.2 + 0.2 * far[before][i] for i in range(10))
