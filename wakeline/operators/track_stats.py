"""Summaries of cleaned tracks: distances, segments, stops, gaps, traffic and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.functions.timeparts import utc_date, utc_floor
from wakeline.operators.sequences import time_chunk, with_previous, with_run_start
from wakeline.operators.tracks import jump_ok, moving_condition
from wakeline.settings import KM_PER_NAUTICAL_MILE, CleaningSettings


def consecutive_legs(tracks: DataFrame, max_gap_s: int | None = 1800, chunk_s: int = 3600) -> DataFrame:
    """Each row with its previous row of the same vessel (``_prev``), the leg length and speed.

    ``leg_km`` and ``leg_knots`` are NULL on a vessel's first row and, when
    ``max_gap_s`` is set, on rows more than ``max_gap_s`` seconds after their predecessor.
    """
    legs = with_previous(tracks, ["mmsi"], ["timestamp"], ["latitude", "longitude"], time_chunk("timestamp", chunk_s))
    seconds = F.unix_seconds("timestamp") - F.unix_seconds(F.col("_prev.timestamp"))
    km = haversine_km(F.col("_prev.latitude"), F.col("_prev.longitude"), "latitude", "longitude")
    ok = F.col("_prev").isNotNull()
    if max_gap_s is not None:
        ok = ok & (seconds <= max_gap_s)
    return legs.select(
        "*",
        seconds.alias("leg_seconds"),
        F.when(ok, km).alias("leg_km"),
        F.when(ok & (seconds > 0), km / (seconds / 3600.0) / KM_PER_NAUTICAL_MILE).alias("leg_knots"),
    )


def vessel_daily_distance(tracks: DataFrame) -> DataFrame:
    """Per vessel and UTC day of the later report: reports, distance sailed and top leg speed."""
    legs = consecutive_legs(tracks)
    return legs.groupBy("mmsi", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        F.max("leg_knots").alias("max_leg_knots"),
    )


def top_vessels_by_distance(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vessels that sailed farthest, ranked 1..k (ties by smaller id)."""
    totals = daily.groupBy("mmsi").agg(F.sum("distance_km").alias("distance_km"))
    top = totals.orderBy(F.col("distance_km").desc(), F.col("mmsi").asc()).limit(k)
    # A window over at most k rows.
    w = F.row_number().over(Window.orderBy(F.col("distance_km").desc(), F.col("mmsi").asc()))
    return top.select(w.cast("int").alias("rank"), "mmsi", "distance_km")


def voyage_segments(tracks: DataFrame, gap_s: int = 1800, chunk_s: int = 3600) -> DataFrame:
    """Each vessel's cleaned track split at gaps over ``gap_s`` seconds, with distance sailed."""
    legs = consecutive_legs(tracks, max_gap_s=gap_s, chunk_s=chunk_s)
    starts = F.col("leg_km").isNull()
    runs = with_run_start(legs, ["mmsi"], ["timestamp"], starts, time_chunk("timestamp", chunk_s))
    return runs.groupBy("mmsi", "_run").agg(
        F.min("timestamp").alias("segment_start"),
        F.max("timestamp").alias("segment_end"),
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
    ).drop("_run")


def track_gaps(legs: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Silences longer than ``gap_s`` seconds between a vessel's consecutive area reports."""
    return legs.where(F.col("seconds_from_prev") > gap_s).select(
        "mmsi",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        F.col("seconds_from_prev").alias("gap_seconds"),
        F.col("distance_from_prev_km").alias("gap_km"),
    )


def stop_episodes(
    legs: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    min_reports: int = 2,
    min_duration_s: int = 600,
    chunk_s: int = 3600,
) -> DataFrame:
    """Maximal runs of consecutive reports that the moving rules reject, long enough to be stops."""
    order = ["timestamp", "latitude", "longitude"]
    still = ~F.coalesce(moving_condition(settings), F.lit(False))
    flagged = legs.select("mmsi", "timestamp", "latitude", "longitude", still.alias("_still"))
    chunk = time_chunk("timestamp", chunk_s)
    with_prev = with_previous(flagged, ["mmsi"], order, ["_still"], chunk)
    starts = F.col("_still") & (F.col("_prev").isNull() | ~F.col("_prev._still"))
    runs = with_run_start(with_prev, ["mmsi"], order, starts, chunk).where(F.col("_still"))
    stops = runs.groupBy("mmsi", "_run").agg(
        F.min("timestamp").alias("stop_start"),
        F.max("timestamp").alias("stop_end"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )
    long_enough = (F.col("reports") >= min_reports) & (
        F.unix_seconds("stop_end") - F.unix_seconds("stop_start") >= min_duration_s
    )
    return stops.where(long_enough).drop("_run")


def jump_counts(legs: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Per vessel: leg rows, rows the one-pass jump rule rejects, and their share."""
    counts = legs.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(~jump_ok(settings)).alias("rejected")
    )
    return counts.select("mmsi", "reports", "rejected", (F.col("rejected") / F.col("reports")).alias("rejected_share"))


def traffic_density_grid(tracks: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Reports and distinct vessels per UTC day and grid cell."""
    scale = 1.0 / cell_deg
    return tracks.groupBy(
        utc_date("timestamp").alias("day"),
        F.floor(F.col("latitude") * scale).alias("lat_cell"),
        F.floor(F.col("longitude") * scale).alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels"))


def vessel_speed_profile(tracks: DataFrame) -> DataFrame:
    """Per vessel: reports with a speed, mean, lower median and maximum reported speed.

    The median is exact (the ceil(n/2)-th smallest); its aggregation buffer counts
    distinct speed values, which AIS reports to 0.1 knot.
    """
    with_sog = tracks.where(F.col("sog").isNotNull())
    return with_sog.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("sog").alias("mean_sog"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sog)").alias("median_sog"),
        F.max("sog").alias("max_sog"),
    )


def ship_type_mix(tracks: DataFrame) -> DataFrame:
    """Vessels, reports and speeds per ship type text (NULL its own group)."""
    return tracks.groupBy("ship_type").agg(
        F.count_distinct("mmsi").alias("vessels"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("sog").alias("avg_sog"),
        F.max("sog").alias("max_sog"),
    )


def hourly_traffic(area_rows: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per UTC hour with area reports: area reports, area vessels and cleaned reports."""
    area = area_rows.groupBy(utc_floor("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("area_reports"), F.count_distinct("mmsi").alias("area_vessels")
    )
    clean = tracks.groupBy(utc_floor("timestamp", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("clean_reports"))
    return area.join(clean, "hour", "left").select(
        "hour", "area_reports", "area_vessels", F.coalesce("clean_reports", F.lit(0)).cast("bigint").alias("clean_reports")
    )
