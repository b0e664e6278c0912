"""URL parts and rules on single cases, and templates that learn from labelled pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from wakeline.llm.jobs import filter_urls
from wakeline.llm.url_templates import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

CASES = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.com/de/1", "myexample.com", "/de/1", None, "allow"),
    ("http://x.example.com/de/#a", "x.example.com", "/de/", "example.com/de/", "block"),
    ("http://net", "net", "", None, "allow"),
    ("http://a.org/fr/x://y", "a.org", "/fr/x://y", "org/fr/", "allow"),
    ("ftp://ÄB.org?q", "Äb.org", "", None, "allow"),
    ("no scheme/path", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)] + [(0, CASES[0][0], "x")], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(CASES) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:]
    assert judge_urls(pages.limit(0), RULES).collect() == []


def test_templates_learn_from_labels(spark):
    rows = []
    for i in range(400):
        part, name = ("user", f"spam-{i}") if i % 2 else ("news", f"story-{i}")
        rows.append((i, f"http://site.org/{part}/{name}/view", (i % 2 == 1) if i % 4 < 2 else None))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    for r in judge_urls(pages, {}, bad=F.col("bad")).collect():
        assert r.template == ("/user/*/view" if r.page_id % 2 else "/news/*/view")
        assert r.verdict == ("block" if r.page_id % 2 else "allow")


def test_pages_without_a_rule_can_be_blocked(spark, tmp_path):
    urls = [f"http://best-casino.com/play/{i}" for i in range(20)] + [f"http://essex.com/play/{i}" for i in range(20)]
    urls += [f"http://site.com/offers/{'cheap-pills' if i else 'hello'}-{i}" for i in range(20)] + [None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(spark, str(tmp_path)).collect()}
    assert got == {i: (None, "allow" if 20 <= i < 40 or i == 60 else "block") for i in range(61)}


def test_branches_deep_in_a_path_are_told_apart(spark):
    rows = [(i, f"http://site.org/a/b/c/d/{'spam' if i % 2 else 'news'}/{i}", i % 2 == 1) for i in range(60)]
    for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), {}, bad=F.col("bad")).collect():
        assert (r.template, r.verdict) == (("/a/b/c/d/spam/*", "block") if r.page_id % 2 else ("/a/b/c/d/news/*", "allow"))
