"""Licence notices in texts, by the word pairs they share with known notices and licence texts.

Each line, and each paragraph of several lines, is compared with templates by the Dice
coefficient of their different word pairs: twice the shared pairs over the pairs of
both. What is much shorter or longer than a template can't reach it and is never
compared, nor is what has none of the template's telling pairs, or no word of them. Licence texts are templates paragraph by paragraph, so that parts of them
are found as well. All steps are Spark's own.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common one-line notices and the first lines of longer ones, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "The MIT License (MIT)"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
)
#: Shorter paragraphs of licence texts, such as headings, stand in other texts too.
_LEAST_WORDS = 12


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Paragraphs of the texts in ``licenses``, each named by its file, that stand in one licence only."""
    found: dict[str, dict[str, str]] = {}
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
            words = re.findall(r"[^\W_]+", paragraph.lower())
            if len(words) >= _LEAST_WORDS:
                found.setdefault(" ".join(words), {})[file.stem] = " ".join(paragraph.split())
    return tuple(item for by_license in found.values() if len(by_license) == 1 for item in by_license.items())


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _telling_pairs(pairs: list[str], least: float) -> list[tuple[str, str]]:
    """Pairs of which a text alike the template must have one, each with its longer word; those with the longest words, as these are rare.

    A text that reaches the Dice coefficient shares at least ``least / (2 - least)`` of the
    template's pairs, so it can't lack all of any larger part of them.
    """
    longer = lambda pair: max(pair.split(" "), key=len)
    lacking = int(len(pairs) * (1 - least / (2 - least)) + 1e-9)
    return [(pair, longer(pair)) for pair in sorted(pairs, key=lambda pair: (-len(longer(pair)), pair))[: lacking + 1]]


def word_pairs(text: Column) -> Column:
    """Different pairs of neighbouring words, in lower case and without punctuation."""
    words = _words(text)
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.when(F.size(words) > 1, pairs).otherwise(words))


def _paragraphs(text: Column) -> Column:
    """Runs of lines with letters or digits: the place of the first line, from 0, and all lines."""
    lines = F.split(text, "\n")
    full = F.transform(lines, lambda x: x.rlike(r"[\p{L}\p{N}]"))
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    at = lambda full, i: F.coalesce(F.get(full, i), F.lit(False))
    edges = F.struct(lines.alias("lines"), full.alias("full"), places.alias("places"))
    firsts = lambda e: F.filter(e["places"], lambda i: at(e["full"], i) & ~at(e["full"], i - 1))
    lasts = lambda e: F.filter(e["places"], lambda i: at(e["full"], i) & ~at(e["full"], i + 1))
    run = lambda e: F.zip_with(firsts(e), lasts(e), lambda a, b: F.struct(a.alias("first"), F.slice(e["lines"], a + 1, b - a + 1).alias("lines")))
    # A transform over one value computes that value once.
    return F.flatten(F.transform(F.array(edges), run))


def license_notices(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = (*NOTICES, *license_texts()),
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, line, license, dice, notice)``: lines and paragraphs alike a notice by ``least`` or more, each with its best licence.

    ``line`` is the first line of ``notice``, counted from 1. A paragraph is given in place of its
    lines if it is as much alike a notice as the best of them, else its lines are. Of equally good
    licences the first in ``notices`` is given. Null and empty texts have no notices; repeated rows
    give theirs once.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices), "license string, template string").select(
        "license", F.monotonically_increasing_id().alias("nth"), word_pairs(F.col("template")).alias("template_pairs")
    )
    telling = [(r.nth, *pair) for r in templates.collect() for pair in _telling_pairs(r.template_pairs, least)]
    telling_words = sorted({word for *_, word in telling})
    telling_pairs = spark.createDataFrame([(nth, pair) for nth, pair, _ in telling], "nth long, pair string")
    sizes = [r[0] for r in templates.select(F.size("template_pairs")).collect()]
    shortest, longest = min(sizes) * least / (2 - least), max(sizes) * (2 - least) / least
    # As large as the notices given.
    templates = F.broadcast(telling_pairs.join(templates, "nth"))

    told = lambda text: F.exists(_words(text), lambda word: word.isin(telling_words))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where(told(F.col("text")))
    runs = texts.select("doc_id", F.explode(_paragraphs(F.col("text"))).alias("run"))
    unit = lambda line, notice, whole: F.struct(line.alias("line"), notice.alias("notice"), F.lit(whole).alias("whole"))
    single = F.transform("run.lines", lambda x, i: unit(F.col("run.first") + i, x, False))
    whole = F.when(F.size("run.lines") > 1, F.array(unit(F.col("run.first"), F.array_join("run.lines", "\n"), True)))
    paragraph = F.struct("run.first", F.xxhash64("run.lines").alias("hash"))
    lines = runs.select("doc_id", paragraph.alias("paragraph"), F.explode(F.concat(single, F.coalesce(whole, F.slice(single, 1, 0)))).alias("unit"))
    lines = lines.select("doc_id", "paragraph", "unit.*")
    # n characters hold at most n / 2 words, so the shortest lines needn't be parted into words.
    lines = lines.where((F.char_length("notice") >= shortest) & told(F.col("notice"))).withColumn("pairs", word_pairs(F.col("notice")))
    lines = lines.where(F.size("pairs").between(shortest, longest))
    place = ["doc_id", "paragraph", "line", "notice", "whole"]
    own, size = F.size("pairs"), F.size("template_pairs")
    candidates = lines.select("*", F.explode("pairs").alias("pair")).join(templates, "pair")
    shared = candidates.where(own.between(size * least / (2 - least), size * (2 - least) / least)).select(
        *place, "license", "nth", own.alias("own"), size.alias("size"), F.size(F.array_intersect("pairs", "template_pairs")).alias("shared")
    )
    dice = 2 * F.col("shared") / (F.col("own") + F.col("size"))
    best = F.max_by("license", F.struct("dice", -F.col("nth")))
    found = shared.withColumn("dice", dice).where(F.col("dice") >= least).groupBy(*place).agg(best.alias("license"), F.max("dice").alias("dice"))
    row = F.struct((F.col("line") + 1).alias("line"), "license", "dice", "notice", "whole")
    by_paragraph = found.groupBy("doc_id", "paragraph").agg(
        F.collect_list(row).alias("rows"), F.max_by("whole", F.struct("dice", "whole")).alias("as_whole")
    )
    chosen = by_paragraph.select("doc_id", "as_whole", F.explode("rows").alias("row")).where(F.col("row.whole") == F.col("as_whole"))
    return chosen.select("doc_id", "row.line", "row.license", "row.dice", "row.notice").distinct()
