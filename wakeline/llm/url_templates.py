"""Judges URLs by rules and, where none fits, by what is known of pages built alike.

Paths of a host form a tree. Segments that take many values, such as ids, become
wildcards, so that a few templates stand for many pages. A template is rejected if the
labelled pages in it are mostly bad, after smoothing; sibling templates that differ
no more than chance share their labels. All steps are Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.storage import reuse

#: Words in urls of gambling, adult pages, pills and other spam.
SPAM_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "casinos", "cialis", "escort", "escorts", "gambling", "jackpot", "nude", "nudes",
    "payday", "pills", "poker", "porn", "porno", "roulette", "sex", "slots", "spam", "viagra", "xxx",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def has_spam_word(url: Column) -> Column:
    """Whether a host or path has one of ``SPAM_WORDS``, set off by anything but letters."""
    return F.concat(host_of(url), path_of(url)).rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(SPAM_WORDS)})(?!\p{{L}})")


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/de/``, whose host is the url's or a parent of it and whose path starts the url's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(pages: DataFrame, many: int = 8) -> DataFrame:
    """Adds ``template`` to ``(host, path)``: all segments of the path, variable ones as ``*``.

    A segment is variable if it begins with a digit, or if more than ``many`` different
    ones follow the same part of the template, mostly once each. Where no more than
    ``many`` pages go on from there, only digits decide, so the rest of the path is
    taken at once; the others go on level by level until no path has a further segment.
    """
    parts = F.split("path", "/")
    rest = F.transform(F.slice(parts, 2, F.size(parts)), lambda s: F.when(s.rlike("^[0-9]"), F.lit("*")).otherwise(s))
    going, done = pages.withColumn("template", F.lit("")).withColumn("_rest", rest).transform(reuse), []
    while True:
        done.append(going.where(F.size("_rest") == 0))
        going = going.where(F.size("_rest") > 0)
        if going.isEmpty():
            break
        children = going.groupBy("host", "template", F.element_at("_rest", 1).alias("_segment")).agg(F.count(F.lit(1)).alias("n"))
        nodes = (
            children.groupBy("host", "template")
            .agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("n"))
            .where(F.col("n") > many)
            .select(
                F.col("host").alias("_host"),
                F.col("template").alias("_template"),
                ((F.col("values") > many) & (F.col("n") < 2 * F.col("values"))).alias("_variable"),
            )
        )
        going = going.join(nodes, (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_template")), "left")
        one = F.when(F.col("_variable"), F.lit("*")).otherwise(F.element_at("_rest", 1))
        alone = F.col("_variable").isNull()
        added = F.when(alone, F.array_join("_rest", "/")).otherwise(one)
        left = F.when(alone, F.slice("_rest", 1, 0)).otherwise(F.slice("_rest", 2, F.size("_rest")))
        going = going.select(*pages.columns, F.concat("template", F.lit("/"), added).alias("template"), left.alias("_rest")).transform(reuse)
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return every.drop("_rest")


def template_verdicts(pages: DataFrame, prior: float = 0.5, weight: float = 4.0, reject: float = 0.8) -> DataFrame:
    """``(host, template, labelled, purity, rejected)`` from pages with ``host``, ``template`` and ``bad`` (null: not labelled).

    ``purity`` is the share of bad pages among the labelled, as if ``weight`` more pages
    had been seen with a share of ``prior``. Siblings, which differ in their first
    segment only, pool their labels where each lies within two standard errors of the pool.
    """
    count = pages.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.sum(F.col("bad").cast("int")).alias("bad"))
    count = count.na.fill(0, ["bad"]).withColumn("shape", F.regexp_replace("template", "^/[^/]*", "/*"))
    pool = count.groupBy("host", "shape").agg(F.sum("labelled").alias("all"), F.sum("bad").alias("all_bad"))
    share = (F.col("all_bad") + weight * prior) / (F.col("all") + weight)
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) <= 2 * error)
    of = lambda own, pooled: F.when(alike, F.col(pooled)).otherwise(F.col(own))
    purity = (of("bad", "all_bad") + weight * prior) / (of("labelled", "all") + weight)
    return count.join(pool, ["host", "shape"]).select("host", "template", "labelled", purity.alias("purity"), (purity >= reject).alias("rejected"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", bad: Column | None = None
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` of each page.

    The verdict is that of the fitting rule (``block`` or ``allow``). Without one, it is
    ``block`` if the page's template is rejected, else ``allow``. Templates learn from
    ``bad``, a boolean column that is null for pages without a label; left out, pages
    that rules judge are the labelled ones. A url that is null or has no ``://`` has an
    empty host and path. Every input row gives one row; other columns are left out.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    label = F.lit(None).cast("boolean") if bad is None else bad
    judged = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"), label.alias("bad"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    judged = judged.withColumn("rule", rule).withColumn("by_rule", by_rule)
    judged = path_templates(judged.withColumn("bad", F.coalesce("bad", F.col("by_rule") == "block")))
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(template_verdicts(judged), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", own).alias("verdict"), "template", "purity"
    )
