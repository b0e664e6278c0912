"""Smoothed tracks against a plain smoother that goes through all reports forward and back."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from wakeline.operators.smoothing import smoothed_tracks

T0 = dt.datetime(2021, 12, 16, 10, 0, 0)
SCHEMA = "mmsi bigint, timestamp timestamp, latitude double, longitude double"


def plain_smoother(times, values):
    """Expected (position, speed) at each report of one axis."""
    ahead, known = [], []
    for i, value in enumerate(values):
        if i == 0:
            mean, cov = np.zeros(2), np.diag([1000.0**2, 10.0**2])
        else:
            d = times[i] - times[i - 1]
            move = np.array([[1.0, d], [0.0, 1.0]])
            mean = move @ known[-1][0]
            cov = move @ known[-1][1] @ move.T + 0.01 * np.array([[d**3 / 3, d**2 / 2], [d**2 / 2, d]])
            ahead.append((move, mean, cov))
        gain = cov[:, 0] / (cov[0, 0] + 100)
        known.append((mean + gain * (value - mean[0]), cov - np.outer(gain, cov[0])))
    out = [known[-1][0]]
    for (move, mean, cov), (m, c) in zip(reversed(ahead), reversed(known[:-1])):
        out.append(m + c @ move.T @ np.linalg.solve(cov, out[-1] - mean))
    return out[::-1]


def test_equals_a_plain_smoother(spark):
    rnd = random.Random(9)
    rows, segments = [], []
    for mmsi, size in ((1, 400), (2, 1), (3, 2), (4, 60)):
        t, lat, lon = 0, 55.0, 14.0
        for part in range(2):
            own = []
            for _ in range(size):
                own.append((mmsi, T0 + dt.timedelta(seconds=t), lat + rnd.gauss(0, 1e-4), lon + rnd.gauss(0, 1e-4)))
                step = rnd.choice([1, 10, 60, 1800])
                t, lat, lon = t + step, lat + 3e-5 * step, lon - 1e-5 * step
            t += 1801
            segments.append(own)
            rows += own
    want = {}
    for own in segments:
        _, _, lat0, lon0 = own[0]
        east = 111320 * math.cos(math.radians(lat0))
        times = [(t - T0).total_seconds() for _, t, _, _ in own]
        x = plain_smoother(times, [(lon - lon0) * east for *_, lon in own])
        y = plain_smoother(times, [(lat - lat0) * 110574 for _, _, lat, _ in own])
        for (mmsi, t, _, _), (px, vx), (py, vy) in zip(own, x, y):
            want[mmsi, t] = (lat0 + py / 110574, lon0 + px / east, math.hypot(vx, vy) / 0.514444)
    tracks = spark.createDataFrame(rnd.sample(rows, len(rows)), SCHEMA)
    for chunk_s in (6 * 3600, 600):
        got = {(r.mmsi, r.timestamp): (r.latitude, r.longitude, r.speed_knots) for r in smoothed_tracks(tracks, chunk_s=chunk_s).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert np.allclose(got[k], want[k], rtol=0, atol=[1e-9, 1e-9, 1e-5])
    assert smoothed_tracks(tracks.limit(0)).count() == 0
