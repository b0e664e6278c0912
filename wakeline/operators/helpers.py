"""The vessels nearest to an event at its time, however far away they are.

Vessels are looked for in growing rings. Most events find enough of them close by; only
those that don't are searched for again in a ring four times as wide, and in the end around
the whole Earth. No event is compared with vessels far beyond its own helpers.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.filters import valid_positions
from wakeline.operators.pair_stats import top_k_per_group
from wakeline.operators.proximity import CellGrid
from wakeline.operators.sequences import time_chunk
from wakeline.plans.storage import reuse
from wakeline.settings import EARTH_RADIUS_KM

_EVENT_KEY = ["mmsi_a", "mmsi_b", "episode_start"]


def places_in_time(positions: DataFrame) -> DataFrame:
    """Each vessel's places, each with the second ``_until`` which a later report comes (NULL for the last)."""
    reports = valid_positions(positions).where("mobile_type != 'Base Station'").withColumn("_hour", time_chunk("timestamp", 3600))
    # Dealt out by vessel and hour once, reports stay there for both steps.
    dealt = reports.select("mmsi", "_hour", "timestamp", "latitude", "longitude").repartition("mmsi", "_hour")
    places = dealt.groupBy("mmsi", "_hour", "timestamp").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
    following = F.lead("timestamp").over(Window.partitionBy("mmsi", "_hour").orderBy("timestamp"))
    # After the last report of an hour comes the first of the vessel's next hour with any.
    hours = reports.groupBy("mmsi", "_hour").agg(F.min("timestamp").alias("_first"))
    hours = hours.select("mmsi", "_hour", F.lead("_first").over(Window.partitionBy("mmsi").orderBy("_hour")).alias("_later"))
    rows = places.withColumn("_next", following).join(hours, ["mmsi", "_hour"], "left")
    until = F.unix_seconds(F.coalesce("_next", "_later")).alias("_until")
    return rows.select(F.col("mmsi").alias("helper_mmsi"), F.col("timestamp").alias("last_report"), "place.*", until)


def nearest_vessels(events: DataFrame, positions: DataFrame, k: int = 5, recent_s: int = 600, first_km: float = 10.0) -> DataFrame:
    """The ``k`` nearest vessels to each event, other than its own two, ranked by distance, then id.

    ``events`` has ``mmsi_a``, ``mmsi_b``, ``episode_start``, ``event_timestamp``, ``event_latitude`` and
    ``event_longitude``. A vessel counts with its latest valid report, if that was sent at most
    ``recent_s`` seconds before the event and not after it; base stations don't. An event with fewer such
    vessels has fewer rows. ``first_km`` only changes what the search costs.
    """
    places = reuse(places_in_time(positions), "vessel-places")
    time = F.unix_seconds("event_timestamp")
    left = reuse(events.select(*_EVENT_KEY, time.alias("_at"), "event_latitude", "event_longitude"), "open-events")
    found, radius_km = [], first_km
    while not found or not left.isEmpty():
        everywhere = radius_km >= math.pi * EARTH_RADIUS_KM
        grid = CellGrid(1000 * min(radius_km, math.pi * EARTH_RADIUS_KM), recent_s, cell_factor=1)
        home = places.select("*", *grid.home(F.unix_seconds("last_report"), F.col("latitude"), F.col("longitude")))
        lat, lon = F.col("event_latitude"), F.col("event_longitude")
        asked = left.select("*", grid.time_cells(F.col("_at")).alias("_t"), grid.lat_cells(lat).alias("_y"), grid.lon_cells(lat, lon).alias("_x"))
        asked = asked.withColumn("_tb", F.explode("_t")).withColumn("_la", F.explode("_y")).withColumn("_lo", F.explode("_x")).drop("_t", "_y", "_x")
        sent = F.unix_seconds("last_report")
        latest = sent.between(F.col("_at") - recent_s, F.col("_at")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_at")))
        other = (F.col("helper_mmsi") != F.col("mmsi_a")) & (F.col("helper_mmsi") != F.col("mmsi_b"))
        met = asked.join(home, ["_tb", "_la", "_lo"]).where(latest & other)
        met = met.withColumn("distance_km", haversine_km("latitude", "longitude", "event_latitude", "event_longitude"))
        near = met if everywhere else met.where(F.col("distance_km") <= radius_km)
        ranked = reuse(top_k_per_group(near.select(*_EVENT_KEY, "distance_km", "helper_mmsi", "last_report"), _EVENT_KEY, ["distance_km", "helper_mmsi"], k, "rank"), "helpers")
        if everywhere:
            return reduce(DataFrame.unionByName, [*found, ranked]).transform(_told)
        # With k vessels in the ring, none outside can be nearer.
        done = ranked.where(F.col("rank") == k).select(*_EVENT_KEY)
        found.append(ranked.join(done, _EVENT_KEY))
        left = reuse(left.join(done, _EVENT_KEY, "left_anti"), "open-events")
        radius_km *= 4
    return reduce(DataFrame.unionByName, found).transform(_told)


def _told(rows: DataFrame) -> DataFrame:
    return rows.select(*_EVENT_KEY, F.col("rank").cast("long").alias("rank"), "helper_mmsi", "distance_km", "last_report")
