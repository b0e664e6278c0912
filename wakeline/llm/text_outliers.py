"""Quality rules for texts: fixed limits, and outliers among texts of one language and source.

Each text becomes a vector of transformed statistics. For every language and source,
the mean and covariance are those of the three quarters of texts that lie closest
together (minimum covariance determinant), so that junk doesn't shape what counts as
usual. The fewer texts a source has, the more its estimates give way to those of its
language. Texts too far off by Mahalanobis distance are
rejected. All steps are Spark's own; estimates are tables, one row for each language and source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import SPACE
from wakeline.plans.storage import reuse

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8

#: Each statistic and the least spread it is taken to have, so that a value shared by most texts doesn't make all others outliers.
FEATURES = {
    "log_word_length": 0.06,
    "log_symbol_percent": 0.3,
    "duplicate_line_share": 0.1,
    "repeated_word_share": 0.1,
    "stutter_share": 0.05,
}
_NAMES, _FLOORS = list(FEATURES), list(FEATURES.values())
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_SHARE = 0.75
#: The covariance of the closest 75 % of normal vectors of five values, times this, is that of all.
_ALL = 1.414
#: A normal vector of five values lies farther out once in a million.
FARTHEST = 35.9
#: With so many texts, a source is judged half by its own estimates and half by those of its language.
_HALFWAY_TEXTS = 50


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur at least twice in a text, the first occurrence included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))

    def covered(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        # Going through sorted windows, a repeated one adds its own place and, the first time, the one before.
        state = F.struct(F.lit(None).cast("long").alias("window"), F.lit(0).alias("at"), F.lit(False).alias("again"))
        before = F.concat(F.array(state), F.transform(F.slice(places, 1, F.size(places) - 1), lambda p: F.struct(p["window"].alias("window"), p["at"].alias("at"), F.lit(True).alias("again"))))
        pairs = F.zip_with(places, before, lambda p, q: F.when(q["again"] & (p["window"] == q["window"]), F.array(q["at"], p["at"])).otherwise(F.array().cast("array<int>")))
        starts = F.array_sort(F.array_distinct(F.flatten(pairs)))
        sums = F.aggregate(
            starts,
            F.struct(F.lit(-_WINDOW).alias("at"), F.lit(0).alias("n")),
            lambda s, at: F.struct(at.alias("at"), (s["n"] + F.least(F.lit(_WINDOW), at - s["at"])).alias("n")),
        )
        return sums["n"]

    # In a one-element array the windows are computed once, for both the test and the count.
    once = F.transform(F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, once[0]).otherwise(0)


def _stutters(words: Column) -> Column:
    """Words equal to the one before."""
    same = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.size(F.filter(same, lambda x: x))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; drops the text.

    Columns of these names are replaced. A null text has no words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    long = lambda c: c.cast("long")
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns(
            {
                "n_words": long(F.size("_words")),
                "word_chars": long(F.char_length(_without(text, _BLANKS))),
                "n_symbols": long(F.char_length(text) - F.char_length(_without(text, _SYMBOLS))),
                "n_dup_lines": long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                "n_repeat_words": long(_repeated_words(F.col("_words"))),
                "_n_lines": F.size("_lines"),
                "_stutters": _stutters(F.col("_words")),
            }
        )
        .drop("_words", "_lines", text_column)
    )


def _factored(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance; ``spread`` is the logarithm of its determinant."""
    out = moments
    for i, j in _PAIRS:
        rest = reduce(lambda x, k: x - F.col(f"low{i}{k}") * F.col(f"low{j}{k}"), range(j), F.col(f"cov{i}{j}"))
        out = out.withColumn(f"low{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"low{j}{j}"))
    return out.withColumn("spread", reduce(lambda x, y: x + y, (2 * F.ln(f"low{i}{i}") for i in range(len(_NAMES)))))


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group, as they are for all of it if these are its closest rows."""
    sums = [F.avg(n).alias(f"mean{i}") for i, n in enumerate(_NAMES)]
    sums += [(F.covar_pop(_NAMES[i], _NAMES[j]) * _ALL + (_FLOORS[i] ** 2 if i == j else 0.0)).alias(f"cov{i}{j}") for i, j in _PAIRS]
    return _factored(rows.groupBy("group").agg(*sums))


def _blended(own: DataFrame, language: DataFrame) -> DataFrame:
    """Estimates of sources, each mixed with that of its language by the source's number of texts.

    ``own`` also has that number, ``n``, and the ``language``. The source's share grows with the
    cube of ``n``: a quarter of junk among few texts hardly counts, and one more text never
    changes much.
    """
    moments = [*(f"mean{i}" for i in range(len(_NAMES))), *(f"cov{i}{j}" for i, j in _PAIRS)]
    other = language.select(F.col("group").alias("language"), *[F.col(c).alias(f"_{c}") for c in moments])
    share = 1 / (1 + F.pow(_HALFWAY_TEXTS / F.col("n"), 3))
    mixed = lambda c: share * F.col(c) + (1 - share) * F.col(f"_{c}")
    apart = lambda i: F.col(f"mean{i}") - F.col(f"_mean{i}")
    columns = [mixed(f"mean{i}").alias(f"mean{i}") for i in range(len(_NAMES))]
    columns += [(mixed(f"cov{i}{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"cov{i}{j}") for i, j in _PAIRS]
    return _factored(own.join(other, "language").select("group", *columns))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis ``distance`` of each row from its group's estimate."""
    out = rows.join(estimates, "group", "left")
    for i, name in enumerate(_NAMES):
        rest = reduce(lambda x, k: x - F.col(f"low{i}{k}") * F.col(f"_z{k}"), range(i), F.col(name) - F.col(f"mean{i}"))
        out = out.withColumn(f"_z{i}", rest / F.col(f"low{i}{i}"))
    total = reduce(lambda x, y: x + y, (F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(_NAMES))))
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of ``FEATURES`` for each ``group``.

    Starts from the rows closest to the medians. Each step takes the estimates of the
    closest three quarters under the last ones, which never widens the covariance; it
    ends when that of no group still shrinks. What joins the rows is written first: Spark then
    knows how small it is, and a group with many rows stays spread over all tasks.
    """
    middle = rows.groupBy("group").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, n in enumerate(_NAMES))).transform(reuse)
    far = lambda i, n: F.pow((F.col(n) - F.col(f"q{i}")[1]) / (F.col(f"q{i}")[2] - F.col(f"q{i}")[0] + _FLOORS[i]), 2)
    ranked = rows.join(middle, "group").withColumn("distance", reduce(lambda x, y: x + y, (far(i, n) for i, n in enumerate(_NAMES))))
    before = None
    while True:
        cut = ranked.groupBy("group").agg(F.percentile_approx("distance", _SHARE, 1000).alias("_cut")).transform(reuse)
        now = _estimates(ranked.join(cut, "group").where(F.col("distance") <= F.col("_cut"))).transform(reuse)
        if before is not None:
            old = before.select("group", F.col("spread").alias("_old"))
            if not (now.join(old, "group").agg(F.max(F.col("_old") - F.col("spread"))).first()[0] or 0) > 0.05:
                return before
        before, ranked = now, _distance(rows, now)


def judge_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """``(doc_id, copy, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance)``.

    A text fails the fixed limits with fewer than 20 words, or with over 30 % of its
    words in repeated windows of 8. Of the others, outliers of their language and
    source are not kept; ``distance`` is their squared Mahalanobis distance. ``copy``
    is a hash of the text and tells rows apart that share an id. Null languages and
    sources count as empty ones. A null or empty text has no words and is not kept.
    Every input row gives one row.
    """
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_column).alias("copy"),
        group(language_column).alias("_language"),
        group(source_column).alias("_source"),
        F.col(text_column).alias("_text"),
    )
    stats = text_statistics(rows, "_text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    some = F.greatest("n_words", F.lit(1))
    stats = stats.withColumns(
        {
            "base_failed": failed,
            "log_word_length": F.ln(F.greatest("word_chars", F.lit(1)) / some),
            "log_symbol_percent": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / some,
            "stutter_share": F.col("_stutters") / some,
        }
    ).transform(reuse)
    stats = stats.withColumn("language", F.to_json(F.struct("_language"))).withColumn("group", F.to_json(F.struct("_language", "_source")))
    usual = stats.where(~F.col("base_failed"))
    # Each text counts for its source and for its language.
    both = usual.select(F.explode(F.array("group", "language")).alias("group"), *_NAMES)
    found = robust_estimates(both)
    sources = usual.groupBy("group", "language").agg(F.count(F.lit(1)).alias("n"))
    estimates = _blended(sources.join(found, "group"), found).transform(reuse)
    near = F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return _distance(stats, estimates).select(
        "doc_id",
        "copy",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & near).alias("kept"),
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )
