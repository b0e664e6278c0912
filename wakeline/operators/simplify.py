"""Track simplification (Douglas-Peucker) in rounds over all intervals at once.

Per voyage segment the first and last reports are kept. In every round, each
report between two consecutive kept reports measures its planar distance to the
straight line joining them; per such interval the farthest report (ties: the
earliest) is kept if it lies more than the tolerance away. Intervals are
independent, so one round settles every interval of every segment at once, and
the rounds stop when no interval adds a report: the same result as the
recursive definition.

Tasks run all rounds on whole segments, which are dealt out once. Only a segment
too long for a task goes through rounds of distributed aggregates, where the kept
neighbours of each report come from chunked forward and backward scans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.cells import KM_PER_DEG_LAT, KM_PER_DEG_LON_EQUATOR
from wakeline.operators.sequences import time_chunk, with_run_start
from wakeline.operators.track_stats import consecutive_legs
from wakeline.plans.storage import reuse

_KEPT_COLUMNS = ["mmsi", "timestamp", "latitude", "longitude"]


def _segments(tracks: DataFrame, gap_s: int, chunk_s: int) -> DataFrame:
    # Each of the next steps reads its input in several branches.
    tracks = reuse(tracks.select(*_KEPT_COLUMNS), "tracks")
    legs = reuse(consecutive_legs(tracks, max_gap_s=gap_s, chunk_s=chunk_s).select(*_KEPT_COLUMNS, "leg_km"), "legs")
    starts = F.col("leg_km").isNull()
    runs = with_run_start(legs, ["mmsi"], ["timestamp"], starts, time_chunk("timestamp", chunk_s))
    seg = runs.select("mmsi", "timestamp", "latitude", "longitude", F.col("_run.timestamp").alias("segment_start"))
    seg = reuse(seg, "segments")
    first_lat = seg.groupBy("mmsi", "segment_start").agg(
        F.min_by("latitude", "timestamp").alias("_lat0"), F.max("timestamp").alias("_end"), F.count(F.lit(1)).alias("reports")
    )
    scale = F.lit(KM_PER_DEG_LON_EQUATOR) * F.cos(F.radians("_lat0"))
    return seg.join(first_lat, ["mmsi", "segment_start"]).select(
        "mmsi",
        "segment_start",
        "timestamp",
        "latitude",
        "longitude",
        (F.col("longitude") * scale).alias("x"),
        (F.col("latitude") * F.lit(KM_PER_DEG_LAT)).alias("y"),
        ((F.col("timestamp") == F.col("segment_start")) | (F.col("timestamp") == F.col("_end"))).alias("kept"),
        "reports",
    )


def _chord_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx, dy = bx - ax, by - ay
    length = F.sqrt(dx * dx + dy * dy)
    cross = F.abs((px - ax) * dy - (py - ay) * dx)
    to_a = F.sqrt((px - ax) * (px - ax) + (py - ay) * (py - ay))
    return F.when(length > 0, cross / length).otherwise(to_a)


def _settle(x: np.ndarray, y: np.ndarray, kept: np.ndarray, tolerance_km: float) -> np.ndarray:
    """Which reports stay, of whole segments one after another whose first and last are ``kept``."""
    kept = kept.copy()
    rows = np.flatnonzero(~kept)
    while len(rows):
        ends = np.flatnonzero(kept)
        interval = np.cumsum(kept)[rows] - 1
        a, b = ends[interval], ends[interval + 1]
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[rows] - x[a], y[rows] - y[a]
        length = np.sqrt(dx * dx + dy * dy)
        cross = np.abs(px * dy - py * dx)
        far = np.where(length > 0, cross / np.where(length > 0, length, 1.0), np.sqrt(px * px + py * py))
        first = np.flatnonzero(np.diff(interval, prepend=-1))
        farthest = np.repeat(np.maximum.reduceat(far, first), np.diff(first, append=len(rows)))
        still_open = farthest > tolerance_km
        hits = np.flatnonzero(still_open & (far == farthest))
        kept[rows[hits[np.unique(interval[hits], return_index=True)[1]]]] = True
        rows = rows[still_open]
        rows = rows[~kept[rows]]
    return kept


def _settle_segments(tolerance_km: float):
    """For batches of segments in order: the reports that stay. Only a segment's reports and one batch are held."""

    def settled(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        x, y, kept = (rows[c].to_numpy() for c in ("x", "y", "kept"))
        yield from rows.select(_KEPT_COLUMNS).filter(pa.array(_settle(x, y, kept, tolerance_km))).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # A segment begins where a report's time is the segment's start.
            begins = np.flatnonzero(batch["begins"].to_numpy(zero_copy_only=False))
            if len(begins):
                held.append(batch.slice(0, begins[-1]))
                yield from settled(pa.Table.from_batches(held))
                held = [batch.slice(begins[-1])]
            else:
                held.append(batch)
        if held:
            yield from settled(pa.Table.from_batches(held))

    return run


def _settle_in_rounds(rows: DataFrame, tolerance_km: float, chunk_s: int) -> DataFrame:
    """The reports that stay of segments too long for one task. Reports of settled intervals leave after each round."""
    keys = ["mmsi", "segment_start"]
    rows = rows.withColumn("_neg", -F.unix_micros("timestamp"))
    columns = rows.columns
    while True:  # each round keeps one more report or is the last
        fwd_chunk = time_chunk("timestamp", chunk_s)
        before = with_run_start(rows, keys, ["timestamp", "x", "y"], F.col("kept"), fwd_chunk, "_a")
        around = with_run_start(before, keys, ["_neg", "x", "y"], F.col("kept"), -fwd_chunk, "_b")
        dist = _chord_distance(F.col("x"), F.col("y"), F.col("_a.x"), F.col("_a.y"), F.col("_b.x"), F.col("_b.y"))
        measured = reuse(around.select(*columns, F.col("_a.timestamp").alias("_from"), dist.alias("_d")), "simplified")
        farthest = measured.where(~F.col("kept")).groupBy(*keys, "_from").agg(F.max(F.struct("_d", "_neg")).alias("_far"))
        picks = reuse(farthest.where(F.col("_far._d") > tolerance_km).select(*keys, "_from", F.col("_far._neg").alias("_pick")))
        if picks.isEmpty():
            return measured.where("kept")
        open_rows = measured.join(picks, [*keys, "_from"], "left").where(F.col("kept") | F.col("_pick").isNotNull())
        rows = open_rows.withColumn("kept", F.col("kept") | (F.col("_neg") == F.col("_pick"))).select(*columns)


def track_simplification(
    tracks: DataFrame, tolerance_km: float = 0.05, gap_s: int = 1800, chunk_s: int = 3600, task_reports: int = 500_000
) -> DataFrame:
    """The reports each voyage segment keeps under Douglas-Peucker with ``tolerance_km``.

    ``task_reports`` only says how the work is dealt out: segments of more reports are spread over tasks.
    """
    keys = ["mmsi", "segment_start"]
    rows = reuse(_segments(tracks, gap_s, chunk_s), "segment-reports")
    short = rows.where(F.col("reports") <= task_reports).repartition(*keys).sortWithinPartitions(*keys, "timestamp")
    begins = (F.col("timestamp") == F.col("segment_start")).alias("begins")
    out = short.select(*_KEPT_COLUMNS, "x", "y", "kept", begins).mapInArrow(
        _settle_segments(tolerance_km), "mmsi long, timestamp timestamp, latitude double, longitude double"
    )
    long = rows.where(F.col("reports") > task_reports)
    if long.isEmpty():
        return out
    return out.unionByName(_settle_in_rounds(long, tolerance_km, chunk_s).select(*_KEPT_COLUMNS))
