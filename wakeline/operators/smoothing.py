"""Each vessel's likely true track and speed, from all reports of a voyage segment.

A segment is smoothed as if in one pass forward and one back, but in time chunks that
different tasks work on. What a chunk's reports say about the vessel is summed up in one
small element; elements of neighbouring chunks combine like numbers in a running sum.
From these sums each chunk learns what all earlier reports say about its beginning and
what all later ones say about its end, and then smooths its own reports.

An element ``(A, b, C, eta, J)`` of reports i to j says: given the state before i, the
state at j is normal around ``A x + b`` with covariance ``C``, and those reports speak for
states ``x`` before i with weight ``exp(eta x - x J x / 2)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sequences import time_chunk, with_run_start
from wakeline.operators.track_stats import consecutive_legs
from wakeline.plans.storage import reuse

EAST_M, NORTH_M = 111320.0, 110574.0
_KNOT = 0.514444


@dataclass(frozen=True)
class MotionModel:
    """How vessels move and how far reports are off, in metres and seconds, for east and north alike."""

    report_sd: float = 10.0
    # Variance of acceleration noise per second.
    noise: float = 0.01
    first_position_sd: float = 1000.0
    first_speed_sd: float = 10.0


class Elements:
    """A row of elements as arrays; ``b`` and ``eta`` have a column each for east and north."""

    def __init__(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, eta: np.ndarray, j: np.ndarray):
        self.parts = (a, b, c, eta, j)

    def __getitem__(self, which) -> Elements:
        return Elements(*(x[which] for x in self.parts))

    def __len__(self) -> int:
        return len(self.parts[0])

    def then(self, later: Elements) -> Elements:
        """Each of these elements combined with the one that follows it."""
        a1, b1, c1, eta1, j1 = self.parts
        a2, b2, c2, eta2, j2 = later.parts
        t = lambda m: np.swapaxes(m, -1, -2)
        one = np.eye(2)
        forward = a2 @ np.linalg.inv(one + c1 @ j2)
        back = t(a1) @ np.linalg.inv(one + j2 @ c1)
        return Elements(
            forward @ a1, forward @ (b1 + c1 @ eta2) + b2, forward @ c1 @ t(a2) + c2, back @ (eta2 - j2 @ b1) + eta1, back @ j2 @ a1 + j1
        )

    def running(self) -> Elements:
        """For each place the combination of all elements up to it, in about log2 steps."""
        out, step = self, 1
        while step < len(out):
            joined = out[:-step].then(out[step:])
            out = Elements(*(np.concatenate([x[:step], y]) for x, y in zip(out.parts, joined.parts)))
            step *= 2
        return out

    def running_back(self) -> Elements:
        """For each place the combination of all elements from it on."""
        out, step = self, 1
        while step < len(out):
            joined = out[:-step].then(out[step:])
            out = Elements(*(np.concatenate([y, x[-step:]]) for x, y in zip(out.parts, joined.parts)))
            step *= 2
        return out

    def flat(self) -> np.ndarray:
        return np.concatenate([x.reshape(len(self), 4) for x in self.parts], axis=1)

    @classmethod
    def from_flat(cls, rows: np.ndarray) -> Elements:
        return cls(*(rows[:, 4 * i : 4 * i + 4].reshape(-1, 2, 2) for i in range(5)))


def report_elements(seconds: np.ndarray, x: np.ndarray, y: np.ndarray, model: MotionModel) -> Elements:
    """One element per report. ``seconds`` since the report before are NaN for a segment's first."""
    first = np.isnan(seconds)
    dt = np.where(first, 0.0, seconds)
    n = len(dt)
    move = np.tile(np.eye(2), (n, 1, 1))
    move[:, 0, 1] = dt
    spread = model.noise * np.stack([np.stack([dt**3 / 3, dt**2 / 2], -1), np.stack([dt**2 / 2, dt], -1)], -2)
    # Whatever came before a first report, its state is that of the model.
    move[first] = 0.0
    spread[first] = np.diag([model.first_position_sd**2, model.first_speed_sd**2])
    seen = np.stack([x, y], -1)[:, None, :]
    total = spread[:, :1, :1] + model.report_sd**2
    gain = spread[:, :, :1] / total
    kept = np.eye(2) - gain * np.array([1.0, 0.0])
    row = move[:, :1, :]
    told = np.swapaxes(row, -1, -2) / total
    return Elements(kept @ move, gain * seen, kept @ spread, told * seen, told * row)


def _of(rows: pd.DataFrame, model: MotionModel) -> Elements:
    return report_elements(*(rows[c].to_numpy(float) for c in ("seconds", "x", "y")), model)


def smoothed(own: Elements, before: Elements | None, after: Elements | None) -> np.ndarray:
    """Expected position and speed, each by east and north, at every report, given the elements of all reports around these."""
    forward = own.running()
    forward = forward if before is None else before.then(forward)
    _, mean, cov, _, _ = forward.parts
    later = own.running_back()[1:]
    later = later if after is None else Elements(*(np.concatenate([x, y]) for x, y in zip(later.then(after).parts, after.parts)))
    eta, weight = (np.concatenate([x, np.zeros((len(own) - len(x), 2, 2))]) for x in later.parts[3:])
    return np.linalg.inv(np.eye(2) + cov @ weight) @ (mean + cov @ eta)


def smoothed_tracks(tracks: DataFrame, model: MotionModel = MotionModel(), gap_s: int = 1800, chunk_s: int = 6 * 3600) -> DataFrame:
    """Every report's expected position and speed, given all reports of its voyage segment.

    Segments end where a vessel is silent for more than ``gap_s`` seconds. ``chunk_s`` only
    changes how the work is dealt out: a task holds one vessel's reports of that time.
    """
    # Both of the next steps read their input in several branches.
    tracks = reuse(tracks.select("mmsi", "timestamp", "latitude", "longitude"), "tracks")
    legs = reuse(consecutive_legs(tracks, max_gap_s=gap_s).drop("_prev", "leg_knots"), "legs")
    order = ["timestamp", "latitude", "longitude"]
    rows = with_run_start(legs, ["mmsi"], order, F.col("leg_km").isNull(), time_chunk("timestamp", 3600))
    start = F.col("_run")
    east = EAST_M * F.cos(F.radians(start["latitude"]))
    rows = reuse(
        rows.select(
            "mmsi",
            start["timestamp"].alias("segment"),
            time_chunk("timestamp", chunk_s).alias("chunk"),
            "timestamp",
            start["latitude"].alias("lat0"),
            start["longitude"].alias("lon0"),
            F.when(F.col("leg_km").isNotNull(), F.col("leg_seconds").cast("double")).alias("seconds"),
            ((F.col("longitude") - start["longitude"]) * east).alias("x"),
            ((F.col("latitude") - start["latitude"]) * NORTH_M).alias("y"),
        ),
        "segment-reports",
    )
    key = ["mmsi", "segment", "chunk"]

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total = _of(rows.sort_values("timestamp"), model).running()[-1:]
        return rows[key].iloc[:1].assign(element=list(total.flat()))

    def around(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        own = Elements.from_flat(np.stack(chunks["element"]))
        before, after = own.running().flat(), own.running_back().flat()
        return chunks[key].assign(before=[None, *before[:-1]], after=[*after[1:], None])

    def smooth(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp")
        before, after = (None if x is None else Elements.from_flat(np.array([x])) for x in sums[["before", "after"]].iloc[0])
        state = smoothed(_of(rows, model), before, after)
        lat0, lon0 = rows["lat0"].iloc[0], rows["lon0"].iloc[0]
        return pd.DataFrame(
            {
                "mmsi": rows["mmsi"],
                "timestamp": rows["timestamp"],
                "latitude": lat0 + state[:, 0, 1] / NORTH_M,
                "longitude": lon0 + state[:, 0, 0] / (EAST_M * math.cos(math.radians(lat0))),
                "speed_knots": np.hypot(state[:, 1, 0], state[:, 1, 1]) / _KNOT,
            }
        )

    types = "mmsi long, segment timestamp, chunk long"
    sums = rows.groupBy(*key).applyInPandas(summed, f"{types}, element array<double>")
    # One row per chunk of a segment.
    sums = sums.groupBy("mmsi", "segment").applyInPandas(around, f"{types}, before array<double>, after array<double>")
    smoothing = rows.groupBy(*key).cogroup(sums.groupBy(*key))
    return smoothing.applyInPandas(smooth, "mmsi long, timestamp timestamp, latitude double, longitude double, speed_knots double")
