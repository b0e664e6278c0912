"""Voyages between ports: where from and where to, their tracks, and the lanes that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.functions.timeparts import utc_date
from wakeline.operators.ranking import medians
from wakeline.operators.sequences import time_chunk, with_previous
from wakeline.operators.track_stats import consecutive_legs
from wakeline.plans.storage import reuse

FROM_PORT, TO_PORT = ("from_lat_cell", "from_lon_cell"), ("to_lat_cell", "to_lon_cell")
_CALLS_CHUNK_S = 7 * 86400


def during_voyages(rows: DataFrame, voyages: DataFrame, time: str = "timestamp") -> DataFrame:
    """Each row of a vessel that lies within one of its voyages, both ends included, with the voyage's columns.

    Rows and voyages meet by vessel and day. A vessel has few voyages a day, as it lies in
    port between them, so a busy vessel costs little more than its rows.
    """
    days = F.sequence(utc_date("departure"), utc_date("arrival"))
    spans = voyages.select("*", F.explode(days).alias("_day"))
    joined = rows.withColumn("_day", utc_date(time)).join(spans, ["mmsi", "_day"])
    return joined.where(F.col(time).between(F.col("departure"), F.col("arrival"))).drop("_day")


def port_voyages(calls: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per voyage: two consecutive port calls of a vessel in different ports.

    ``calls`` are stops in ports (``port_calls``), ``tracks`` cleaned tracks. The distance
    is summed over the legs between reports of the voyage, 0 with fewer than two.
    """
    stops = calls.select("mmsi", "stop_start", "stop_end", "lat_cell", "lon_cell")
    chunk = time_chunk("stop_start", _CALLS_CHUNK_S)
    pairs = with_previous(stops, ["mmsi"], ["stop_start"], ["stop_end", "lat_cell", "lon_cell"], chunk)
    before = F.col("_prev")
    moved = (before["lat_cell"] != F.col("lat_cell")) | (before["lon_cell"] != F.col("lon_cell"))
    voyages = pairs.where(moved).select(
        "mmsi",
        before["stop_end"].alias("departure"),
        F.col("stop_start").alias("arrival"),
        before["lat_cell"].alias(FROM_PORT[0]),
        before["lon_cell"].alias(FROM_PORT[1]),
        F.col("lat_cell").alias(TO_PORT[0]),
        F.col("lon_cell").alias(TO_PORT[1]),
    )
    legs = consecutive_legs(tracks.select("mmsi", "timestamp", "latitude", "longitude"), max_gap_s=None)
    sailed = during_voyages(legs, voyages.select("mmsi", "departure", "arrival"))
    sailed = sailed.where(F.col("_prev.timestamp") >= F.col("departure")).groupBy("mmsi", "departure").agg(F.sum("leg_km").alias("km"))
    return voyages.join(sailed, ["mmsi", "departure"], "left").select(
        "mmsi",
        "departure",
        "arrival",
        *FROM_PORT,
        *TO_PORT,
        (F.unix_seconds("arrival") - F.unix_seconds("departure")).alias("duration_seconds"),
        F.coalesce("km", F.lit(0.0)).alias("distance_km"),
    )


def voyage_points(voyages: DataFrame, tracks: DataFrame, steps: int = 20) -> DataFrame:
    """Where each voyage was after ``step / steps`` of its distance, from 0 to ``steps``, with straight lines between reports."""
    sailing = voyages.where("distance_km > 0").select("mmsi", "departure", "arrival", *FROM_PORT, *TO_PORT)
    legs = consecutive_legs(tracks.select("mmsi", "timestamp", "latitude", "longitude"), max_gap_s=None)
    legs = during_voyages(legs, sailing).where(F.col("_prev.timestamp") >= F.col("departure"))
    voyage = ["mmsi", "departure"]
    in_order = Window.partitionBy(*voyage).orderBy("timestamp")
    so_far = F.sum("leg_km").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    legs = legs.select("*", so_far.alias("_to"), F.row_number().over(in_order).alias("_n"))
    legs = legs.select("*", F.coalesce(F.lag("_to").over(in_order), F.lit(0.0)).alias("_from"), F.max("_to").over(Window.partitionBy(*voyage)).alias("_km"))
    near = lambda km, rounded: rounded(km / F.col("_km") * steps).cast("int")
    some = F.sequence(F.greatest(near(F.col("_from"), F.floor) - 1, F.lit(0)), F.least(near(F.col("_to"), F.ceil) + 1, F.lit(steps)))
    points = legs.select("*", F.explode(some).alias("step"))
    at = F.col("_km") * (F.col("step") / steps)
    points = points.where(((at > F.col("_from")) & (at <= F.col("_to"))) | ((F.col("step") == 0) & (F.col("_n") == 1)))
    share = F.when(F.col("leg_km") > 0, (at - F.col("_from")) / F.col("leg_km")).otherwise(0.0)
    between = lambda c: (F.col("_prev")[c] + share * (F.col(c) - F.col("_prev")[c])).alias(c)
    return points.select(*voyage, *FROM_PORT, *TO_PORT, "step", between("latitude"), between("longitude"))


def sea_lanes(voyages: DataFrame, tracks: DataFrame, min_voyages: int = 5, steps: int = 20) -> DataFrame:
    """The usual course from port to port in ``steps`` equal parts, for every two ports with enough voyages.

    Each point of a lane has the median latitude and the median longitude of its voyages'
    points; ``spread_km`` is their median distance from it. The way back is a lane of its own.
    """
    lane = [*FROM_PORT, *TO_PORT]
    points = reuse(voyage_points(voyages, tracks, steps), "voyage-points")
    used = points.where("step = 0").groupBy(*lane).agg(F.count(F.lit(1)).alias("voyages")).where(F.col("voyages") >= min_voyages)
    points = points.join(used, lane)
    place = [*lane, "step"]
    middle = medians(points, place, "latitude").join(medians(points, place, "longitude"), place)
    middle = reuse(middle.withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"}), "lane-points")
    away = points.join(middle, place).withColumn("spread_km", haversine_km("latitude", "longitude", "_lat", "_lon"))
    lanes = middle.join(medians(away, place, "spread_km"), place).join(used, lane)
    return lanes.select(*lane, F.col("step").cast("long").alias("step"), F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"), "spread_km", "voyages")
