"""Where a vessel that has just left port is going, and when it will be there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.proximity import proximity_join
from wakeline.operators.sequences import time_chunk, with_previous
from wakeline.operators.voyages import FROM_PORT, TO_PORT, during_voyages
from wakeline.settings import KM_PER_NAUTICAL_MILE, EncounterSettings

# A candidate port's weight falls to a third or so at this many degrees off the vessel's course.
_COURSE_DEG = 0.5
# Weight of a port that no other vessel went to from here, and of the port that the vessel came from, in voyages.
_UNSEEN, _RETURN = 0.3, 4.0
# Vessels that hardly move half an hour after departure are expected to sail on at this speed.
_USUAL_KNOTS, _LEAST_KNOTS = 10.0, 1.0
_COURSE_S = 900


def ports_within(ports: DataFrame, radius_km: float) -> DataFrame:
    """``(from, to)`` port cells of every two ports within a distance, in both directions."""
    at_once = F.lit(dt.datetime(2000, 1, 1))
    none = lambda kind: F.lit(None).cast(kind)
    points = ports.select(
        (F.col("lat_cell") * 1_000_000 + F.col("lon_cell")).alias("mmsi"),
        none("string").alias("vessel_name"),
        at_once.alias("timestamp"),
        "latitude",
        "longitude",
        none("double").alias("sog"),
        none("double").alias("cog"),
        "lat_cell",
        "lon_cell",
    )
    settings = EncounterSettings(max_distance_m=1000 * radius_km, max_time_delta_s=0)
    pairs = proximity_join(points, settings, carry=("lat_cell", "lon_cell"))
    there = pairs.select(*[F.col(f"{c}_{side}") for side in "ab" for c in ("lat_cell", "lon_cell")])
    back = pairs.select(*[F.col(f"{c}_{side}") for side in "ba" for c in ("lat_cell", "lon_cell")])
    return there.union(back).toDF(*FROM_PORT, *TO_PORT)


def _degrees_between(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.degrees(F.abs(F.atan2(ax * by - ay * bx, ax * bx + ay * by)))


def _east(lon1: Column, lon2: Column, lat: Column) -> Column:
    """Longitude difference the short way round, in degrees of latitude."""
    return (F.pmod(lon2 - lon1 + 180.0, F.lit(360.0)) - 180.0) * F.cos(F.radians(lat))


def _position_then(voyages: DataFrame, tracks: DataFrame, after_s: int) -> DataFrame:
    """Each voyage's last report up to the time of forecast, and its first within the quarter of an hour before that time."""
    until = F.timestamp_seconds(F.unix_seconds("departure") + after_s)
    heads = voyages.select("mmsi", "departure", until.alias("arrival"))
    seen = during_voyages(tracks.select("mmsi", "timestamp", "latitude", "longitude"), heads)
    point = F.struct("timestamp", "latitude", "longitude")
    late = F.unix_seconds("timestamp") >= F.unix_seconds("arrival") - _COURSE_S
    return seen.groupBy("mmsi", "departure").agg(F.max(point).alias("_last"), F.min(F.when(late, point)).alias("_before"))


def arrival_forecast(
    voyages: DataFrame, ports: DataFrame, tracks: DataFrame, after_s: int = 1800, radius_km: float = 250.0
) -> DataFrame:
    """For each voyage longer than ``after_s`` seconds, the port expected next at that time, and when.

    Ports that could be next are those within ``radius_km`` of the one left, those that other
    vessels reached from it, and the two busiest. Each is judged by how far it lies off
    the vessel's course, by how many voyages of others led there, and by whether the vessel
    came from there. The rest of the way counts as straight, at the vessel's present speed.

    Of the vessel's own reports only those up to the time of forecast are used, and of its
    own voyages only those before this one. ``ports`` has ``lat_cell``, ``lon_cell``,
    ``latitude``, ``longitude`` and ``stops``.
    """
    port = [*FROM_PORT, *TO_PORT]
    order = ["departure"]
    chunk = time_chunk("departure", 7 * 86400)
    known = with_previous(voyages.select("mmsi", "departure", "duration_seconds", *port), ["mmsi"], order, port, chunk)
    same = (F.col("_prev")[TO_PORT[0]] == F.col(FROM_PORT[0])) & (F.col("_prev")[TO_PORT[1]] == F.col(FROM_PORT[1]))
    rows = known.where(F.col("duration_seconds") > after_s).select(
        "mmsi", "departure", *FROM_PORT, F.when(same, F.struct(*[F.col("_prev")[c].alias(c) for c in FROM_PORT])).alias("_came")
    )
    rows = rows.join(_position_then(voyages, tracks, after_s), ["mmsi", "departure"], "left")

    # How often other vessels went from port to port: all voyages less the vessel's own.
    sailed = voyages.groupBy(*port).agg(F.count(F.lit(1)).alias("_all"))
    own = voyages.groupBy("mmsi", *port).agg(F.count(F.lit(1)).alias("_own"))
    near = ports_within(ports, radius_km).withColumn("_near", F.lit(True))
    lanes = near.join(sailed, port, "full")
    busiest = ports.orderBy(F.desc("stops"), "lat_cell", "lon_cell").limit(2).select("lat_cell", "lon_cell").collect()
    always = F.array(*[F.struct(F.lit(p.lat_cell).alias(TO_PORT[0]), F.lit(p.lon_cell).alias(TO_PORT[1])) for p in busiest])
    ends = ports.select(*[F.col(c).alias(f"from_{c}") for c in ("lat_cell", "lon_cell")], F.explode(always).alias("_to"))
    ends = ends.select(*FROM_PORT, "_to.*").withColumn("_always", F.lit(True))
    lanes = lanes.join(ends, port, "full").where((F.col(FROM_PORT[0]) != F.col(TO_PORT[0])) | (F.col(FROM_PORT[1]) != F.col(TO_PORT[1])))
    place = lambda side: ports.select(
        *[F.col(c).alias(f"{side}_{c}") for c in ("lat_cell", "lon_cell")], F.struct("latitude", "longitude").alias(f"_{side}")
    )
    lanes = lanes.join(place("from"), list(FROM_PORT)).join(place("to"), list(TO_PORT))

    others = F.coalesce("_all", F.lit(0)) - F.coalesce("_own", F.lit(0))
    options = rows.join(lanes, list(FROM_PORT)).join(own, ["mmsi", *port], "left").withColumn("_others", others)
    options = options.where(F.coalesce("_near", "_always", F.lit(False)) | (F.col("_others") > 0))

    here = F.coalesce(F.struct("_last.latitude", "_last.longitude"), F.col("_from"))
    lat, lon = here["latitude"], here["longitude"]
    before = F.col("_before")
    moved = before.isNotNull() & (before["timestamp"] < F.col("_last")["timestamp"])
    origin = F.when(moved, F.struct(before["latitude"].alias("latitude"), before["longitude"].alias("longitude"))).otherwise(F.col("_from"))
    to = F.col("_to")
    course = (_east(origin["longitude"], lon, lat), lat - origin["latitude"])
    bearing = (_east(lon, to["longitude"], lat), to["latitude"] - lat)
    # Without any movement seen, all directions are as likely.
    off = F.when((course[0] != 0) | (course[1] != 0), _degrees_between(*course, *bearing)).otherwise(0.0)
    back = F.coalesce((F.col("_came")[FROM_PORT[0]] == F.col(TO_PORT[0])) & (F.col("_came")[FROM_PORT[1]] == F.col(TO_PORT[1])), F.lit(False))
    weight = F.log(F.col("_others") + _UNSEEN + F.when(back, _RETURN).otherwise(0.0)) - 1.5 * F.log(1 + F.pow(off / _COURSE_DEG, 2))

    seconds = F.unix_seconds(F.col("_last")["timestamp"]) - F.unix_seconds(before["timestamp"])
    knots = F.when(moved, haversine_km(before["latitude"], before["longitude"], lat, lon) * 3600 / seconds / KM_PER_NAUTICAL_MILE)
    speed = F.when(knots >= _LEAST_KNOTS, knots).otherwise(_USUAL_KNOTS) * KM_PER_NAUTICAL_MILE / 3600
    forecast = F.unix_seconds("departure") + after_s
    since = F.coalesce(F.unix_seconds(F.col("_last")["timestamp"]), F.unix_seconds("departure"))
    arrival = F.greatest((since + haversine_km(lat, lon, to["latitude"], to["longitude"]) / speed).cast("long"), forecast + 60)
    best = F.max(F.struct(weight.alias("weight"), (-F.col(TO_PORT[0])).alias("lat"), (-F.col(TO_PORT[1])).alias("lon"), arrival.alias("at")))
    return options.groupBy("mmsi", "departure").agg(best.alias("_best")).select(
        "mmsi",
        "departure",
        F.timestamp_seconds(forecast).alias("forecast_time"),
        (-F.col("_best.lat")).alias("predicted_lat_cell"),
        (-F.col("_best.lon")).alias("predicted_lon_cell"),
        F.timestamp_seconds("_best.at").alias("predicted_arrival"),
    )
