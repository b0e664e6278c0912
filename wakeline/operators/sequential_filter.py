"""The sequential GPS-jump filter: each report is judged against the last *kept* report.

Which report is kept next depends on the last kept one alone. So every report has one
follower, and the kept reports are the path from a vessel's first report along the
followers. Tracks are cut into time chunks, and the path is found in three steps:

1. within every chunk, in parallel, each report's follower. Paths that meet go on together,
   so the reports form trees. Reports are numbered so that those whose path leads through a
   report have the numbers ``_first`` to ``_last`` of that report;
2. for the few reports whose follower lies beyond their chunk, that follower;
3. from chunk to chunk, where a vessel's path enters. That is one row per vessel and chunk.

A report is kept if the number at which the path enters its chunk is one of its own. No task
holds more than one chunk of a vessel, and how often a vessel's chunks end on a rejected
report doesn't change the work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.sequences import time_chunk
from wakeline.plans.storage import reuse
from wakeline.settings import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, CleaningSettings

_POINT = ["timestamp", "latitude", "longitude"]


def _mark_paths(max_knots: float, radius_km: float = EARTH_RADIUS_KM, km_per_nm: float = KM_PER_NAUTICAL_MILE):
    """Arrow function: adds each report's numbers, and whether it is its chunk's first and has no follower there.

    Rows come sorted by vessel, chunk and track order. Self-contained (numpy and pyarrow
    only), so Python workers need nothing but the function itself.
    """

    def number(us: list, lat: list, lon: list, rad: list, cos: list) -> tuple[list, list, list]:
        n = len(us)
        follower, size, waiting = [-1] * n, [1] * n, []
        for i in range(n):
            still = []
            for j in waiting:
                seconds = (us[i] - us[j]) / 1e6
                if seconds > 0:
                    h = math.sin((rad[i] - rad[j]) / 2) ** 2 + cos[j] * cos[i] * math.sin(math.radians(lon[i] - lon[j]) / 2) ** 2
                    km = 2 * radius_km * math.asin(math.sqrt(min(1.0, h)))
                    if km / (seconds / 3600.0) / km_per_nm <= max_knots:
                        follower[j] = i
                        size[i] += size[j]
                        continue
                still.append(j)
            still.append(i)
            waiting = still
        first, free, total = [0] * n, [0] * n, 0
        for i in range(n - 1, -1, -1):
            j = follower[i]
            if j < 0:
                first[i] = total
                total += size[i]
            else:
                first[i] = free[j]
                free[j] += size[i]
            free[i] = first[i] + 1
        return first, [f + s - 1 for f, s in zip(first, size)], [j < 0 for j in follower]

    def borders(rows) -> np.ndarray:
        mmsi, chunk = (np.asarray(rows.column(c)) for c in ("mmsi", "_chunk"))
        return np.flatnonzero((mmsi[1:] != mmsi[:-1]) | (chunk[1:] != chunk[:-1])) + 1

    def marked(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        us = rows.column("timestamp").cast(pa.int64()).to_pylist()
        lat, lon = (np.asarray(rows.column(c)) for c in ("latitude", "longitude"))
        rad = np.radians(lat)
        columns = [us, lat.tolist(), lon.tolist(), rad.tolist(), np.cos(rad).tolist()]
        starts = [0, *borders(rows).tolist()]
        firsts, lasts, ends, heads = [], [], [], np.zeros(len(us), dtype=bool)
        heads[starts] = True
        for a, b in zip(starts, [*starts[1:], len(us)]):
            first, last, end = number(*[c[a:b] for c in columns])
            firsts += first
            lasts += last
            ends += end
        added = {"_first": pa.array(firsts, pa.int64()), "_last": pa.array(lasts, pa.int64()), "_end": pa.array(ends), "_head": pa.array(heads)}
        for name, values in added.items():
            rows = rows.append_column(name, values)
        return rows.to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None  # what came of a chunk that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            mmsi, chunk = batch.column("mmsi"), batch.column("_chunk")
            if held and key != (mmsi[0].as_py(), chunk[0].as_py()):
                yield from marked(held)
                held = []
            key = (mmsi[-1].as_py(), chunk[-1].as_py())
            cuts = borders(batch)
            if len(cuts):
                yield from marked([*held, batch.slice(0, cuts[-1])])
                held, batch = [], batch.slice(cuts[-1])
            held.append(batch)
        if held:
            yield from marked(held)

    return run


def _follow_path():
    """Function of one vessel's links: the number at which its path enters each chunk that it doesn't pass over."""

    def run(links: list, entry: int) -> list[tuple[int, int]]:
        ends: dict = {}
        for link in links:
            ends.setdefault(link["_chunk"], []).append(link)
        chunk, path = min(ends), []
        while chunk is not None:
            path.append((chunk, entry))
            end = next(e for e in ends[chunk] if e["_first"] <= entry <= e["_last"])
            chunk, entry = end["_to"], end["_entry"]
        return path

    return F.udf(run, "array<struct<_chunk: long, _entry: long>>")


def _may_follow(max_knots: float) -> Column:
    """Whether the report at ``timestamp``, ``latitude``, ``longitude`` is kept after the one in ``_end``."""
    hours = (F.unix_micros("timestamp") - F.unix_micros("_end.timestamp")) / 3.6e9
    km = haversine_km("_end.latitude", "_end.longitude", "latitude", "longitude")
    return (hours > 0) & (km / F.when(hours > 0, hours) / KM_PER_NAUTICAL_MILE <= max_knots)


def _links(marked: DataFrame, max_knots: float) -> DataFrame:
    """Each report without a follower in its chunk, with the later chunk ``_to`` and number ``_entry`` of its follower, if any."""
    by_chunk = Window.partitionBy("mmsi").orderBy("_chunk")
    heads = marked.where("_head").select("mmsi", "_chunk", *_POINT, "_first", F.row_number().over(by_chunk).alias("_n"))
    heads = reuse(heads, "track-chunks")
    ends = marked.where("_end").select("mmsi", "_chunk", "_first", "_last", F.struct(*_POINT).alias("_end"))
    ends = reuse(ends.join(heads.select("mmsi", "_chunk", "_n"), ["mmsi", "_chunk"]), "path-ends")

    key = ["mmsi", "_chunk", "_first"]
    reached = lambda rows: rows.select(*key, "_to", "_entry")
    # Nearly always the next chunk's first report follows.
    following = heads.select("mmsi", (F.col("_n") - 1).alias("_n"), F.col("_chunk").alias("_to"), F.col("_first").alias("_entry"), *_POINT)
    met = ends.join(following, ["mmsi", "_n"]).withColumn("_met", _may_follow(max_knots))
    found = [reached(met.where("_met"))]
    left = reuse(met.where("NOT _met").select(*key, "_end", "_n"), "open-ends")
    # Others are looked for in twice as many chunks each time. On Earth none is too far for long.
    near, far = 1, 1
    while not left.isEmpty():
        asked = left.withColumn("_n", F.explode(F.sequence(F.col("_n") + near, F.col("_n") + far)))
        asked = asked.join(heads.select("mmsi", "_n", F.col("_chunk").alias("_to")), ["mmsi", "_n"]).drop("_n")
        asked = asked.withColumnRenamed("_first", "_from").withColumnRenamed("_chunk", "_of")
        rows = marked.select("mmsi", F.col("_chunk").alias("_to"), *_POINT, "_first")
        met = rows.join(asked, ["mmsi", "_to"]).where(_may_follow(max_knots))
        earliest = F.min(F.struct(*_POINT, "_to", F.col("_first").alias("_entry"))).alias("_next")
        met = reuse(met.groupBy("mmsi", F.col("_of").alias("_chunk"), F.col("_from").alias("_first")).agg(earliest), "path-ends")
        found.append(reached(met.select(*key, "_next.*")))
        beyond = heads.select("mmsi", (F.col("_n") - far - 1).alias("_n"))
        left = reuse(left.join(met, key, "left_anti").join(beyond, ["mmsi", "_n"], "left_semi").select(left.columns), "open-ends")
        near, far = far + 1, 2 * far + 1
    start = heads.where("_n = 1").select("mmsi", F.col("_first").alias("_start"))
    return ends.drop("_end", "_n").join(reduce(DataFrame.unionByName, found), key, "left").join(start, "mmsi")


def iterative_jump_filter(legs: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Rows of ``legs`` kept by the sequential rule, with their original columns."""
    max_knots = settings.max_implied_speed_knots
    chunks = legs.withColumn("_chunk", time_chunk("timestamp", settings.track_chunk_s)).repartition("mmsi", "_chunk")
    schema = chunks.schema.add("_first", "long").add("_last", "long").add("_end", "boolean").add("_head", "boolean")
    marked = chunks.sortWithinPartitions("mmsi", "_chunk", *_POINT).mapInArrow(_mark_paths(max_knots), schema)
    marked = reuse(marked, "track-paths")
    links = F.collect_list(F.struct("_chunk", "_first", "_last", "_to", "_entry")).alias("_links")
    vessels = _links(marked, max_knots).groupBy("mmsi", "_start").agg(links)
    path = vessels.select("mmsi", F.inline(_follow_path()("_links", "_start")))
    kept = marked.join(path, ["mmsi", "_chunk"]).where(F.col("_entry").between(F.col("_first"), F.col("_last")))
    return kept.select(*legs.columns)
