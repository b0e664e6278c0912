"""Places and behaviour: ports and anchorages from stops, unusual voyage segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.graph import connected_components
from wakeline.operators.sequences import time_chunk, with_previous, with_run_start
from wakeline.operators.track_stats import consecutive_legs


def port_calls(stops: DataFrame, cell_deg: float = 0.01, min_stops: int = 2, min_vessels: int = 1) -> DataFrame:
    """Stops that lie in a port, with the port: clusters of touching grid cells holding stop positions.

    Each stop (from ``stop_episodes``) falls in a grid cell by its mean position;
    occupied cells that touch (including diagonally) form one port. A port
    needs at least ``min_stops`` stops by at least ``min_vessels`` vessels (a
    ferry terminal is a port even if one ferry uses it). Adds ``place_id`` (the port's
    smallest cell key) and ``lat_cell`` and ``lon_cell``, its cell with most stops, of
    several the southernmost, then westernmost.
    """
    scale = 1.0 / cell_deg
    cells = stops.select(
        "*",
        F.floor(F.col("mean_latitude") * scale).alias("_cy"),
        F.floor(F.col("mean_longitude") * scale).alias("_cx"),
    ).withColumn("_cell", F.col("_cy") * F.lit(1_000_000) + F.col("_cx"))
    occupied = cells.groupBy("_cell", "_cy", "_cx").agg(F.count(F.lit(1)).alias("_stops"))
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    probes = (
        occupied.withColumn("_dy", F.explode(offsets))
        .withColumn("_dx", F.explode(offsets))
        .select(
            F.col("_cell").alias("src"),
            ((F.col("_cy") + F.col("_dy")) * F.lit(1_000_000) + F.col("_cx") + F.col("_dx")).alias("dst"),
        )
    )
    edges = probes.join(occupied.select(F.col("_cell").alias("dst")), "dst").where(F.col("src") < F.col("dst"))
    linked = connected_components(edges.select("src", "dst"))
    labels = occupied.join(linked.withColumnRenamed("node", "_cell"), "_cell", "left").select(
        "_cell", "_cy", "_cx", "_stops", F.coalesce("component", "_cell").alias("place_id")
    )
    busiest = F.min(F.struct((-F.col("_stops")).alias("n"), F.col("_cy").alias("lat_cell"), F.col("_cx").alias("lon_cell")))
    ports = labels.groupBy("place_id").agg(busiest.alias("_port"))
    vessels = cells.join(labels.select("_cell", "place_id"), "_cell").groupBy("place_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("mmsi").alias("_v")
    )
    known = vessels.where((F.col("_n") >= min_stops) & (F.col("_v") >= min_vessels)).join(ports, "place_id")
    ports_of_cells = labels.join(known, "place_id").select("_cell", "place_id", "_port.lat_cell", "_port.lon_cell")
    return cells.join(ports_of_cells, "_cell").select(*stops.columns, "place_id", "lat_cell", "lon_cell")


def port_discovery(stops: DataFrame, cell_deg: float = 0.01, min_stops: int = 2, min_vessels: int = 1) -> DataFrame:
    """Places where vessels stop (see ``port_calls``), one row each: id, centre, extent, stops, vessels and hours stopped, and cell."""
    hours = (F.unix_seconds("stop_end") - F.unix_seconds("stop_start")) / 3600.0
    return port_calls(stops, cell_deg, min_stops, min_vessels).groupBy("place_id").agg(
        F.avg("mean_latitude").alias("center_lat"),
        F.avg("mean_longitude").alias("center_lon"),
        F.min("mean_latitude").alias("min_lat"),
        F.max("mean_latitude").alias("max_lat"),
        F.min("mean_longitude").alias("min_lon"),
        F.max("mean_longitude").alias("max_lon"),
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("mmsi").alias("vessels"),
        F.sum(hours).alias("stop_hours"),
        F.first("lat_cell").alias("lat_cell"),
        F.first("lon_cell").alias("lon_cell"),
    )


def _angle_change(a: F.Column, b: F.Column) -> F.Column:
    d = F.abs(a - b) % 360.0
    return F.when(d > 180.0, 360.0 - d).otherwise(d)


def track_anomaly_scores(tracks: DataFrame, gap_s: int = 1800, chunk_s: int = 3600) -> DataFrame:
    """Per voyage segment: loitering, sharp turns and abrupt speed changes, and a score in [0, 1].

    * straightness: net displacement over path length (low when loitering);
    * max_turn_rate: largest course change between consecutive reports under way
      (both at 2 knots or more, at most a minute apart), in degrees;
    * max_speed_change: largest change of reported speed between consecutive
      reports at most a minute apart, in knots.
    The score is the mean of three flags: straightness under 0.2 over a path of
    at least 1 km, a turn over 60 degrees, a speed change over 10 knots.
    """
    legs = consecutive_legs(tracks, max_gap_s=gap_s, chunk_s=chunk_s)
    chunk = time_chunk("timestamp", chunk_s)
    with_prev = with_previous(legs.drop("_prev"), ["mmsi"], ["timestamp"], ["latitude", "longitude", "sog", "cog"], chunk)
    starts = F.col("leg_km").isNull()
    runs = with_run_start(with_prev, ["mmsi"], ["timestamp"], starts, chunk)
    close = F.col("leg_km").isNotNull() & (F.col("leg_seconds") > 0) & (F.col("leg_seconds") <= 60)
    under_way = (F.col("sog") >= 2.0) & (F.col("_prev.sog") >= 2.0)
    turn = F.when(close & under_way, _angle_change(F.col("cog"), F.col("_prev.cog")))
    speed = F.when(close, F.abs(F.col("sog") - F.col("_prev.sog")))
    first = F.struct("timestamp", "latitude", "longitude")
    seg = runs.groupBy("mmsi", F.col("_run.timestamp").alias("segment_start")).agg(
        F.max("timestamp").alias("segment_end"),
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("path_km"),
        F.min(first).alias("_first"),
        F.max(first).alias("_last"),
        F.max(turn).alias("max_turn_rate"),
        F.max(speed).alias("max_speed_change"),
    )
    net = haversine_km("_first.latitude", "_first.longitude", "_last.latitude", "_last.longitude")
    straight = F.when(F.col("path_km") > 0, net / F.col("path_km"))
    flags = [
        F.coalesce((straight < 0.2) & (F.col("path_km") >= 1.0), F.lit(False)),
        F.coalesce(F.col("max_turn_rate") > 60.0, F.lit(False)),
        F.coalesce(F.col("max_speed_change") > 10.0, F.lit(False)),
    ]
    score = sum(F.when(f, 1.0).otherwise(0.0) for f in flags) / 3.0
    return seg.select(
        "mmsi",
        "segment_start",
        "segment_end",
        "reports",
        "path_km",
        net.alias("net_km"),
        straight.alias("straightness"),
        "max_turn_rate",
        "max_speed_change",
        score.alias("anomaly_score"),
    )

