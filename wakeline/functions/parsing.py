"""Lenient parsers for feed text: malformed values become NULL, never an error.

Spark's own casts accept more than a feed should (``try_cast`` reads ``'1.5d'``
and ``'NaN'`` as doubles), so each parser first checks the text against the
exact shape it accepts and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps: day first, two-digit fields, a four-digit year, whole seconds.
FEED_TIME_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
FEED_TIME_FORMAT = "dd/MM/yyyy HH:mm:ssXXX"
# Integers: an optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Decimal numbers with an optional exponent; no NaN, infinities or type suffixes.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text naming a real UTC date and time, else NULL; the session's zone has no part in it."""
    t = _col(text)
    return F.when(t.rlike(FEED_TIME_PATTERN), F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit(FEED_TIME_FORMAT)))


def parse_long(text: Column | str) -> Column:
    """Sign-and-digits text as a 64-bit integer, else NULL (including overflow)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal number text as a double, else NULL. Surrounding spaces are ignored."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_unparsable(text: Column | str, parsed: Column) -> Column:
    """True when a non-empty text field failed to parse."""
    t = _col(text)
    return t.isNotNull() & (t != "") & parsed.isNull()
