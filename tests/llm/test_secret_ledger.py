"""Secrets against Python's own pattern search, and what a second run scans. All credentials are made up for the test."""

from __future__ import annotations

import random
import re
import time
import uuid

import pytest
from pyspark.sql import functions as F

from wakeline.llm.secret_ledger import RULES, SecretRule, masked, scan_secrets
from wakeline.plans.storage import work_folder

BITS = ["password", "TOKEN", "Api_Key", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "= ", "\n", "é", "🙂", "abc", "a1b2c3", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", "ſecret", "/+.-_"]


def plain(text: str | None) -> list[tuple]:
    found = []
    for nth, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), nth, m.end(), rule.kind))
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


@pytest.fixture
def ledger(spark):
    return f"{work_folder(spark, 'test-ledger')}/{uuid.uuid4().hex}"


def scanned(docs, ledger, rules=RULES):
    return [(r.doc_id, [(s.start, s.end, s.kind) for s in r.findings]) for r in scan_secrets(docs, ledger, rules).collect()]


def test_matches_pattern_search(spark, ledger):
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(BITS) for _ in range(rnd.randrange(30))) for _ in range(600)]
    texts += [None, "", "-----BEGIN RSA PRIVATE KEY-----", "x ghp_" + "a" * 36, "token=abcdef" * 50, "secret=token =abcdefgh"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, findings string")
    got = dict(scanned(docs, ledger))
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 100


def test_only_new_texts_and_rules_are_scanned(spark, ledger):
    row = lambda i, t: (i, t)
    old = spark.createDataFrame([row(1, "token=abcdef"), row(2, "token=abcdef"), row(3, None)], "doc_id long, text string")
    assert sorted(scanned(old, ledger)) == [(1, [(0, 12, "assign")]), (2, [(0, 12, "assign")]), (3, [])]
    ledger_rows = lambda: spark.read.parquet(ledger).select("blob", F.explode("rules")).count()
    assert ledger_rows() == 2 * len(RULES)
    new = old.union(spark.createDataFrame([row(4, "new text")], "doc_id long, text string"))
    assert len(scanned(new, ledger)) == 4 and ledger_rows() == 3 * len(RULES)
    changed = (*RULES[1:], SecretRule("assign", "abc", version=2))
    assert dict(scanned(new, ledger, changed))[1] == [(6, 9, "assign")]
    assert ledger_rows() == 3 * (len(RULES) + 1)
    assert scanned(new.limit(0), ledger) == []


def test_private_keys_are_found_whole(spark, ledger):
    # Made up for the test: no real keys.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MadeUp+/" * 8] * 20 + ["Short9=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [
        f"{begin}\n{body}\n{end}",
        f"{begin}\n{headers}{body}\n{end}",
        f"{begin}\n{body}\n{end}".replace("\n", "\\n"),
        f"{begin}\n{body}",
        f"{begin}\n{headers}{body}",
        begin + "\n" + "\n".join(["MadeUp+/" * 8] * 50_000),
        begin + "\n" + "\n".join(["MadeUp+/" * 8] * 50_000) + "\n" + end,
        begin,
    ]
    docs = spark.createDataFrame([(i, f"before\n{k}\nand after it - more text") for i, k in enumerate(keys)], "doc_id long, text string")
    for i, found in scanned(docs, ledger):
        assert [(a, b) for a, b, kind in found if kind == "private_key"] == [(7, 7 + len(keys[i]))]
    two = spark.createDataFrame([(1, f"{keys[3]}\n\nsome words\n{keys[0]}")], "doc_id long, text string")
    assert [b - a for a, b, kind in scanned(two, ledger)[0][1] if kind == "private_key"] == [len(keys[3]), len(keys[0])]


def test_very_many_secrets_in_one_text(spark, ledger):
    text = "é token=abcdef0 or password=abcdef1\n" * 50_000
    docs = spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")
    begun = time.monotonic()
    found = dict(scanned(docs, ledger))
    assert found[1] == plain(text) and len(found[1]) == 100_000 and found[2] == []
    spans = scan_secrets(docs, ledger).select("doc_id", "findings")
    clean = {r.doc_id: r.clean for r in docs.join(spans, "doc_id").select("doc_id", masked(F.col("text"), F.col("findings")).alias("clean")).collect()}
    assert clean == {1: "é [secret] or [secret]\n" * 50_000, 2: ""}
    assert time.monotonic() - begun < 60


def test_masking_overlapping_secrets(spark):
    rnd = random.Random(2)
    rows, want = [], []
    for i in range(300):
        text = "".join(rnd.choice("abcdefé🙂 ") for _ in range(rnd.randrange(40)))
        spans = sorted({tuple(sorted(rnd.sample(range(len(text) + 1), 2))) for _ in range(rnd.randrange(5))} if text else [])
        clean, at = "", 0
        for low, high in spans:
            clean += text[at:low] + "[x]" if low >= at else ""
            at = max(at, high)
        rows.append((i, text, [(low, high, "k", "r") for low, high in spans]))
        want.append(clean + text[at:])
    frame = spark.createDataFrame(rows, "i int, text string, findings array<struct<start:int,end:int,kind:string,rule:string>>")
    got = frame.select("i", masked(F.col("text"), F.col("findings"), "[x]").alias("clean")).orderBy("i").collect()
    assert [r.clean for r in got] == want
