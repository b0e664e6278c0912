"""Splitting CSV lines into fields inside Spark (RFC 4180 quoting).

A line is cut at its quotes; every second piece lies outside them, and only there do
commas separate fields. A field wrapped in quotes loses them, and a doubled quote
inside it stands for one quote. Everything runs as native expressions, in time
proportional to the line, so lines never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line holds no line break, so one can stand for the commas that separate fields.
_BREAK = "\n"


def split_csv_fields(line: Column | str) -> Column:
    """array<string> of the line's fields, unquoted; empty fields stay ''.

    Where a quote is never closed, commas count as outside when an even number of quotes follows.
    """
    line = F.col(line) if isinstance(line, str) else line
    pieces = F.split(line, '"', -1)

    def cut(outside: int) -> Column:
        # The line itself must not be used in here: it would be split again for every piece.
        return F.transform(pieces, lambda p, i: F.when(i % 2 == outside, F.translate(p, ",", _BREAK)).otherwise(p))

    cut_pieces = F.when(F.size(pieces) % 2 == 1, cut(0)).otherwise(cut(1))
    marked = F.when(F.contains(line, F.lit('"')), F.array_join(cut_pieces, '"')).otherwise(F.translate(line, ",", _BREAK))
    return F.transform(
        F.split(marked, _BREAK, -1),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
