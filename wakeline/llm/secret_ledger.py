"""Secrets in texts, with a ledger of what was scanned.

The ledger names each text by its SHA-256 and holds what each version of each rule
found in it. A run scans only texts, and only with rules, that the ledger doesn't have
yet, each text once however often it occurs; findings are then joined back to all
documents. Everything runs as Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import once, running
from wakeline.plans.storage import path_exists


@dataclass(frozen=True)
class SecretRule:
    """A pattern, of whose matches those count in which ``group`` has ``least`` characters.

    A text without any of ``hints`` (in lower case) can't match; looking for them is quicker.
    A changed rule needs a new ``version``.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: A key from its first to its last line. Without a last line, it ends with its lines of base64, of which the last may be short.
#: Line ends may be written as ``\\n``. Groups never give back what they matched, so long keys take no stack.
_BREAK = r"(?:\s|\\[rn])*+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    rf"(?:(?:{_BREAK}[A-Za-z0-9+/=]{{40,}}+)++(?:{_BREAK}[A-Za-z0-9+/=]++(?![^\r\n\\]))?+)?+)"
)

RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        hints=("password", "passwd", "secret", "token", "api"),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20, hints=("akia",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", _PRIVATE_KEY, hints=("private key",), version=2),
    SecretRule("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hints=("eyj",)),
)

_SPANS = "array<struct<start:int,end:int,kind:string,rule:string>>"


def _spans(text: Column, rule: SecretRule) -> Column:
    """Where a rule matches, in characters; ends are exclusive.

    Spark returns matches and what lies between them, but no places: those are sums of both lengths.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    found = F.arrays_zip(
        F.transform(F.slice(between, 1, F.size(between) - 1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("counted"),
    )
    end = lambda at, match: at + match["gap"] + match["size"]

    def span(at: Column, match: Column) -> Column:
        found = F.struct((at + match["gap"]).alias("start"), end(at, match).alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.name).alias("rule"))
        return F.when(match["counted"] >= rule.least, F.array(found)).otherwise(F.array().cast(_SPANS))

    return running(found, F.lit(0), end, span, _SPANS)


def _scan(text: Column, small: Column, missing: Column, rules: tuple[SecretRule, ...]) -> Column:
    """Spans of all rules that are missing for a text; the costly steps run only where a rule can match."""
    nothing = F.array().cast(_SPANS)
    parts = []
    for rule in rules:
        wanted = F.array_contains(missing, rule.name)
        if rule.hints:
            hinted = F.contains(small, F.lit(rule.hints[0]))
            for hint in rule.hints[1:]:
                hinted = hinted | F.contains(small, F.lit(hint))
            wanted = wanted & hinted
        parts.append(F.when(wanted & text.rlike(rule.pattern), _spans(text, rule)).otherwise(nothing))
    return F.concat(*parts)


def scan_secrets(
    docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, blob, findings)``: each document's secrets, as ``(start, end, kind, rule)`` by start, then in the order of rules.

    ``ledger`` names a folder that this function creates or adds to; it must be
    reachable from all executors. ``blob`` is the text's SHA-256. A null text counts
    as empty. Every input row gives one row; other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    names = [r.name for r in rules]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        known = spark.read.parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        blobs = blobs.join(known, "blob", "left")
    else:
        blobs = blobs.withColumn("known", F.array().cast("array<string>"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("known", F.array().cast("array<string>")))
    new = blobs.withColumn("rules", missing).where(F.size("rules") > 0).withColumn("small", F.lower("text"))
    new.select("blob", "rules", _scan(F.col("text"), F.col("small"), F.col("rules"), rules).alias("findings")).write.mode("append").parquet(ledger)

    order = F.array(*map(F.lit, names))
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["rule"]).alias("nth"), s["end"].alias("end"), s["kind"].alias("kind"), s["rule"].alias("rule"))
    found = (
        spark.read.parquet(ledger)
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("findings")).alias("all"))
        .select("blob", F.sort_array(F.transform(F.filter("all", lambda s: s["rule"].isin(names)), place)).alias("all"))
        # A text that two runs scanned at once has its findings twice, now side by side.
        .select("blob", once(F.col("all"), lambda all: F.filter(all, lambda s, i: (i == 0) | (s != F.get(all, i - 1)))).alias("all"))
    )
    plain = F.transform("all", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rule"].alias("rule")))
    return rows.select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce(plain, F.array().cast(_SPANS)).alias("findings")
    )


def masked(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """A text with ``mask`` in place of each of its secrets; those that overlap are masked as one."""
    # Finding a place in a text takes as long as the text before it, so parts are taken from blocks of characters.
    size = 4096
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    end = lambda at, span: F.greatest(at, span["end"])

    def clean(blocks: Column) -> Column:
        def part(begin: Column, stop: Column) -> Column:
            first = F.floor(begin / size).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(stop / size).cast("int") - first + 1), "")
            return F.substring(near, begin - first * size + 1, stop - begin)

        def cut(at: Column, span: Column) -> Column:
            # Spans come by start; one that begins within the last goes on with it.
            return F.when(span["start"] >= at, F.array(part(at, span["start"]), F.lit(mask))).otherwise(F.array().cast("array<string>"))

        last = F.coalesce(F.array_max(F.transform(findings, lambda s: s["end"])), F.lit(0))
        parts = running(findings, F.lit(0), end, cut, "array<string>")
        return F.concat(F.array_join(parts, ""), part(last, F.char_length(text)))

    return once(blocks, clean)
