"""Running results over the elements of an array column, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, after: Callable[[Column, Column], Column], told: Callable[[Column, Column], Column], types: str) -> Column:
    """``told(state, item)`` of every item in turn, each an array of the type ``types``, all joined.

    ``start`` is the first item's state and ``after(state, item)`` the next one's. Spark can only
    add to an array by copying it. Results are thus gathered in about as many chunks as each has
    items, so that a hundred thousand items take well under a second.
    """

    def gathered(items: Column) -> Column:
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int"))
        none = F.array().cast(types)

        def add(state: Column, item: Column) -> Column:
            return F.struct(after(state["now"], item).alias("now"), F.concat(state["out"], told(state["now"], item)).alias("out"))

        def add_chunk(state: Column, nth: Column) -> Column:
            chunk = F.aggregate(F.slice(items, nth * size + 1, size), F.struct(state["now"].alias("now"), none.alias("out")), add)
            return once(chunk, lambda c: F.struct(c["now"].alias("now"), F.concat(state["out"], F.array(c["out"])).alias("out")))

        chunks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / size).cast("int"))
        begin = F.struct(start.alias("now"), F.array().cast(f"array<{types}>").alias("out"))
        whole = F.aggregate(chunks, begin, add_chunk, lambda state: F.flatten(state["out"]))
        return F.when(F.size(items) > 0, whole).otherwise(none)

    return once(items, gathered)
