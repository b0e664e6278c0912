"""Ordered per-key scans (previous row, run starts) that never put one key in one task.

A window partitioned by vessel alone sends a vessel's whole history to one
task. Here every window is partitioned by the key *and* a time chunk; what a
chunk needs from earlier chunks (the last row, the latest run start) comes from
a small table with one row per key and chunk. The chunk must be derived from the
leading ordering column, so chunk order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(ts: str | Column, chunk_s: int) -> Column:
    """Chunk number of a timestamp: whole ``chunk_s``-second periods since the epoch.

    Rows without a time come first in row order, so they get the lowest number.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.floor(F.unix_seconds(ts) / chunk_s), F.lit(-(2**62)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk: Column,
    name: str = "_prev",
) -> DataFrame:
    """Add ``name``: a struct of the previous row's ``order`` and ``carry`` columns per key (NULL first).

    The last row of each chunk is carried with all its columns. Both uses of ``df`` then
    need the same ones, and Spark computes and shuffles it once.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    point = F.struct(*[F.col(c) for c in fields])
    whole = F.struct(*[F.col(c) for c in dict.fromkeys([*fields, *df.columns])])
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    staged = df.select("*", chunk.alias("_chunk")).select("*", F.lag(point).over(inner).alias(name))
    # The last row of a chunk is its maximum in row order (order columns lead the struct).
    last = staged.groupBy(*keys, "_chunk").agg(F.max(whole).alias("_last"))
    # Cut to the wanted columns before the join: what stands after it is repeated in every later filter.
    wanted = F.struct(*[F.col("_last")[c].alias(c) for c in fields])
    carried = last.select(
        *keys, "_chunk", F.lag(wanted).over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry")
    )
    out = staged.join(carried, [*keys, "_chunk"], "left")
    return out.select(*df.columns, F.coalesce(name, "_carry").alias(name))


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    starts: Column,
    chunk: Column,
    name: str = "_run",
) -> DataFrame:
    """Add ``name``: the ``order`` struct of the latest row at or before each row where ``starts`` holds.

    Rows before any start get NULL. Grouping by ``keys`` and ``name`` then gives
    one group per run, and the aggregation reduces map-side.
    """
    point = F.struct(*[F.col(c) for c in order])
    cand = F.when(starts, point)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.select("*", chunk.alias("_chunk"), cand.alias("_cand")).select(
        "*", F.max("_cand").over(inner).alias("_within")
    )
    per_chunk = staged.groupBy(*keys, "_chunk").agg(F.max("_cand").alias("_chunk_start"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "_chunk", F.max("_chunk_start").over(before).alias("_carry"))
    out = staged.join(carried, [*keys, "_chunk"], "left")
    return out.select(*df.columns, F.coalesce("_within", "_carry").alias(name))


def with_greatest_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, chunk: Column, name: str
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among a key's earlier rows (NULL on the first)."""
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.select("*", chunk.alias("_chunk"), value.alias("_value"))
    per_chunk = staged.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_most"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "_chunk", F.max("_most").over(before).alias("_carry"))
    out = staged.select("*", F.max("_value").over(inner).alias("_within")).join(carried, [*keys, "_chunk"], "left")
    return out.select(*df.columns, F.greatest("_within", "_carry").alias(name))
