"""Distributed Douglas-Peucker equals the recursive definition run in plain Python."""

from __future__ import annotations

import math

from wakeline.jobs import analytics
from wakeline.operators import simplify
from wakeline.operators.simplify import track_simplification
from wakeline.plans import encounters
from wakeline.sources.tables import read_positions


def _dp(points, tol):
    """Recursive Douglas-Peucker on [(t, x, y)]; returns kept times."""
    keep = {points[0][0], points[-1][0]}

    def rec(i, j):
        if j - i < 2:
            return
        (_, ax, ay), (_, bx, by) = points[i], points[j]
        dx, dy = bx - ax, by - ay
        length = math.hypot(dx, dy)
        best, best_k = -1.0, None
        for k in range(i + 1, j):
            _, px, py = points[k]
            d = abs((px - ax) * dy - (py - ay) * dx) / length if length > 0 else math.hypot(px - ax, py - ay)
            if d > best:
                best, best_k = d, k
        if best > tol:
            keep.add(points[best_k][0])
            rec(i, best_k)
            rec(best_k, j)

    rec(0, len(points) - 1)
    return keep


def test_matches_recursive_definition(spark, data_root):
    tables = f"{data_root}/sf0.001"
    tracks = encounters.clean_tracks(read_positions(spark, tables)).select("mmsi", "timestamp", "latitude", "longitude")
    rows = sorted(tracks.collect(), key=lambda r: (r.mmsi, r.timestamp))
    expected = set()
    segment = []

    def flush(seg):
        if not seg:
            return
        lat0 = seg[0].latitude
        pts = [
            (r.timestamp, r.longitude * 111.320 * math.cos(math.radians(lat0)), r.latitude * 110.574) for r in seg
        ]
        expected.update((seg[0].mmsi, t) for t in _dp(pts, 0.05))

    for r in rows:
        if segment and (r.mmsi != segment[-1].mmsi or (r.timestamp - segment[-1].timestamp).total_seconds() > 1800):
            flush(segment)
            segment = []
        segment.append(r)
    flush(segment)
    got = {(r.mmsi, r.timestamp) for r in analytics.track_simplification(spark, tables).collect()}
    assert got == expected


def test_long_segments_spread_over_tasks_keep_the_same_reports(spark, data_root):
    tracks = encounters.clean_tracks(read_positions(spark, f"{data_root}/sf0.001")).where("mmsi % 3 = 0")
    whole, spread = (sorted(track_simplification(tracks, task_reports=n).collect()) for n in (10**6, 20))
    assert whole == spread and len(whole) > 20


def test_segments_are_simplified_without_a_job_per_round(spark):
    """A zigzag that needs hundreds of rounds is written to the checkpoint folder a few times, not once a round."""
    rows = spark.range(400).selectExpr(
        "1L AS mmsi", "timestamp_seconds(id * 60) AS timestamp", "55 + id * id * 1e-5D AS latitude", "14 + (id % 2) * 0.01D AS longitude"
    )
    written = []
    original = simplify.reuse
    simplify.reuse = lambda df, *name: written.append(name) or original(df, *name)
    try:
        assert track_simplification(rows).count() == 400
    finally:
        simplify.reuse = original
    assert len(written) <= 4
