"""Tracks on a regular one-minute clock, and encounters and convoys measured on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.proximity import proximity_join
from wakeline.operators.sequences import time_chunk, with_previous, with_run_start
from wakeline.operators.track_stats import consecutive_legs
from wakeline.settings import EncounterSettings


def _lerp(v0: F.Column, v1: F.Column, m: F.Column, t0: F.Column, t1: F.Column) -> F.Column:
    return F.when(m == t0, v0).when(m == t1, v1).otherwise(v0 + ((v1 - v0) * (m - t0)) / (t1 - t0))


def resampled_tracks(tracks: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Positions at every whole UTC minute between consecutive reports at most ``max_gap_s`` apart.

    Positions are interpolated linearly in time; a minute that is a report's own
    time takes the report's position, so a minute shared by two legs appears once.
    """
    legs = consecutive_legs(tracks, max_gap_s=max_gap_s).where(F.col("leg_km").isNotNull())
    t0 = F.unix_seconds(F.col("_prev.timestamp"))
    t1 = F.unix_seconds("timestamp")
    first_minute = F.ceil(t0 / 60) * 60
    last_minute = F.floor(t1 / 60) * 60
    minutes = legs.select(
        "mmsi",
        t0.alias("_t0"),
        t1.alias("_t1"),
        F.col("_prev.latitude").alias("_lat0"),
        F.col("_prev.longitude").alias("_lon0"),
        F.col("latitude").alias("_lat1"),
        F.col("longitude").alias("_lon1"),
        F.explode(
            F.when(first_minute <= last_minute, F.sequence(first_minute, last_minute, F.lit(60).cast("bigint")))
            .otherwise(F.array().cast("array<bigint>"))
        ).alias("_m"),
    )
    m, a, b = F.col("_m"), F.col("_t0"), F.col("_t1")
    points = minutes.select(
        "mmsi",
        F.timestamp_seconds(m).alias("minute"),
        _lerp(F.col("_lat0"), F.col("_lat1"), m, a, b).alias("latitude"),
        _lerp(F.col("_lon0"), F.col("_lon1"), m, a, b).alias("longitude"),
    )
    return points.dropDuplicates(["mmsi", "minute", "latitude", "longitude"])


def minute_pairs(resampled: DataFrame, max_distance_m: float) -> DataFrame:
    """Pairs of vessels within ``max_distance_m`` at the same minute of their resampled tracks."""
    as_reports = resampled.select(
        "mmsi",
        F.lit(None).cast("string").alias("vessel_name"),
        F.col("minute").alias("timestamp"),
        "latitude",
        "longitude",
        F.lit(None).cast("double").alias("sog"),
        F.lit(None).cast("double").alias("cog"),
    )
    pairs = proximity_join(as_reports, EncounterSettings(max_distance_m=max_distance_m, max_time_delta_s=0))
    return pairs.select("mmsi_a", "mmsi_b", F.col("timestamp_a").alias("minute"), "distance_meters")


def interpolated_encounters(resampled: DataFrame, max_distance_m: float = 100.0) -> DataFrame:
    """Vessel pairs within ``max_distance_m`` at a common minute of their interpolated tracks."""
    return minute_pairs(resampled, max_distance_m)


def convoy_detection(
    resampled: DataFrame, max_distance_m: float = 500.0, min_minutes: int = 10, chunk_s: int = 86400
) -> DataFrame:
    """Maximal runs of consecutive joint minutes, at least ``min_minutes`` long, per vessel pair."""
    joint = minute_pairs(resampled, max_distance_m)
    keys = ["mmsi_a", "mmsi_b"]
    chunk = time_chunk("minute", chunk_s)
    with_prev = with_previous(joint, keys, ["minute"], [], chunk)
    gap = F.unix_seconds("minute") - F.unix_seconds(F.col("_prev.minute"))
    starts = F.col("_prev").isNull() | (gap != 60)
    runs = with_run_start(with_prev, keys, ["minute"], starts, chunk)
    out = runs.groupBy(*keys, "_run").agg(
        F.min("minute").alias("start_minute"),
        F.max("minute").alias("end_minute"),
        F.count(F.lit(1)).alias("minutes"),
        F.max("distance_meters").alias("max_distance_meters"),
    )
    return out.where(F.col("minutes") >= min_minutes).drop("_run")
