"""Licence notices against a comparison of every line with every notice."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from wakeline.llm import license_notices as module
from wakeline.llm.license_notices import NOTICES, license_notices


def pairs(text: str) -> set:
    words = re.sub(r"[\W_]+", " ", text.lower()).strip().split(" ")
    return {*zip(words, words[1:])} or set(words)


def test_matches_all_pairs(spark):
    lines = [n for _, n in NOTICES] + [
        "licensed under the apache license version 2.0",
        "** Released under the MIT License **",
        "Released under our own terms",
        "This work is licensed under the GNU General Public License, version 9.",
        "MIT",
        "",
        "words " * 300,
    ]
    texts = ["some prose here\n" + a + "\n" + b for a, b in zip(lines, reversed(lines))] + [None, "", "\n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    want = {}
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n"), 1):
            dice = [2 * len(pairs(line) & pairs(n)) / (len(pairs(line)) + len(pairs(n))) for _, n in NOTICES]
            if max(dice) >= 0.8:
                want[i, k] = (NOTICES[dice.index(max(dice))][0], round(max(dice), 9))
    got = license_notices(docs).collect()
    assert {(r.doc_id, r.line): (r.license, round(r.dice, 9)) for r in got} == want and len(got) == len(want) > 30
    assert license_notices(docs.limit(0)).collect() == []


def test_texts_and_headers_over_several_lines(spark):
    folder = Path(module.__file__).parent / "licenses"
    header = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    files = sorted(folder.glob("*.txt"))
    mit = (folder / "MIT.txt").read_text().split("\n\n")[0]
    texts = {f.stem: f.read_text() for f in files} | {"header": f"/*\n * A tool\n *\n{header}\n */", "one line": mit.replace("\n", " "), "title": "GNU GENERAL PUBLIC LICENSE"}
    got = {}
    for r in license_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect():
        got.setdefault(r.doc_id, []).append((r.license, r.line))
    for f in files:
        assert Counter(name for name, _ in got[f.stem]).most_common(1)[0][0] == f.stem
    assert got["header"] == [("GPL-3.0", 4)]
    assert got["one line"] == [("MIT", 1)]
    assert got["title"] == [("GPL-1.0-or-later", 1)]
