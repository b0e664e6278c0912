"""Vessels on collision course: pairs whose straight courses soon come close to each other.

Comparing every two vessels within kilometres of each other would test far more pairs than
ever meet. Instead each vessel's course is laid out over the minutes ahead, in short time
slices, and two vessels are compared only where both reach the same grid cell in the same
slice. A pair that will pass within the limit shares the cell and slice of its closest
approach, so none is missed, and it is reported there alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.sequences import time_chunk, with_previous
from wakeline.settings import KM_PER_NAUTICAL_MILE

# Km per degree of longitude at the equator, and of latitude.
EAST_KM, NORTH_KM = 111.320, 110.574
# Slack in degrees, so that rounding can't put a position outside the cells its course touches.
_EPS_DEG = 1e-9


def _cells(at: Column, moved: Column, margin: Column, size: float) -> Column:
    """Cells of one axis that a course from ``at`` to ``at + moved`` touches, with a margin on both sides."""
    low, high = F.least(at, at + moved) - margin, F.greatest(at, at + moved) + margin
    return F.sequence(F.floor(low / size), F.floor(high / size))


def collision_forecast(
    resampled: DataFrame,
    max_minutes: int = 10,
    passing_m: float = 100.0,
    max_distance_km: float = 5.0,
    min_knots: float = 0.5,
    slice_minutes: int = 2,
    cell_deg: float = 0.02,
) -> DataFrame:
    """Pairs that will pass within ``passing_m`` metres in the next ``max_minutes`` if both keep course and speed.

    ``resampled`` has each vessel's position at whole minutes. Both vessels must have one at
    the minute before, from which their courses follow, be at most ``max_distance_km`` apart
    and move against each other at ``min_knots`` or more. ``slice_minutes`` and ``cell_deg``
    only change what the search costs.
    """
    chunk = time_chunk("minute", 3600)
    steps = with_previous(resampled, ["mmsi"], ["minute"], ["latitude", "longitude"], chunk)
    steps = steps.where(F.unix_seconds("minute") - F.unix_seconds("_prev.minute") == 60)
    moves = steps.select(
        "mmsi",
        "minute",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        (F.col("latitude") - F.col("_prev.latitude")).alias("dlat"),
        (F.col("longitude") - F.col("_prev.longitude")).alias("dlon"),
    )

    passing_km = passing_m / 1000
    north = F.lit(passing_km / NORTH_KM + _EPS_DEG)
    # The pair's cosine is taken at the other vessel's latitude, at most so many degrees from this one's.
    far = F.least(F.abs("lat") + 1.01 * max_distance_km / NORTH_KM, F.lit(89.9))
    east = passing_km / EAST_KM / F.cos(F.radians(far)) + _EPS_DEG
    none = F.lit(_EPS_DEG)

    def laid_out(side: str, north: Column, east: Column) -> DataFrame:
        ahead = F.explode(F.sequence(F.lit(0), F.lit(max_minutes - 1), F.lit(slice_minutes)))
        start = F.col("_slice")
        along = moves.select("*", ahead.alias("_slice"))
        along = along.select(
            "*",
            _cells(F.col("lat") + start * F.col("dlat"), slice_minutes * F.col("dlat"), north, cell_deg).alias("_las"),
            _cells(F.col("lon") + start * F.col("dlon"), slice_minutes * F.col("dlon"), east, cell_deg).alias("_los"),
        )
        cells = along.withColumn("_la", F.explode("_las")).withColumn("_lo", F.explode("_los")).drop("_las", "_los")
        return cells.select("minute", "_slice", "_la", "_lo", *[F.col(c).alias(f"{c}_{side}") for c in ("mmsi", "lat", "lon", "dlat", "dlon")])

    pairs = laid_out("a", none, none).join(laid_out("b", north, east), ["minute", "_slice", "_la", "_lo"]).where("mmsi_a < mmsi_b")
    scale = F.cos(F.radians("lat_a")) * EAST_KM
    x, y = (F.col("lon_b") - F.col("lon_a")) * scale, (F.col("lat_b") - F.col("lat_a")) * NORTH_KM
    u, v = (F.col("dlon_b") - F.col("dlon_a")) * scale, (F.col("dlat_b") - F.col("dlat_a")) * NORTH_KM
    pairs = pairs.select("*", x.alias("_x"), y.alias("_y"), u.alias("_u"), v.alias("_v"))
    speed2 = F.col("_u") * F.col("_u") + F.col("_v") * F.col("_v")
    pairs = pairs.where(F.sqrt(speed2) >= min_knots * KM_PER_NAUTICAL_MILE / 60)
    time = -(F.col("_x") * F.col("_u") + F.col("_y") * F.col("_v")) / speed2
    pairs = pairs.withColumn("minutes_to_closest", time)
    t = F.col("minutes_to_closest")
    passing = F.hypot(F.col("_x") + t * F.col("_u"), F.col("_y") + t * F.col("_v")) * 1000
    apart = haversine_km("lat_a", "lon_a", "lat_b", "lon_b") * 1000
    pairs = pairs.select("*", apart.alias("distance_meters"), passing.alias("predicted_distance_meters"))
    there = (
        (F.col("_slice") == F.floor((F.ceil(t) - 1) / slice_minutes) * slice_minutes)
        & (F.col("_la") == F.floor((F.col("lat_a") + t * F.col("dlat_a")) / cell_deg))
        & (F.col("_lo") == F.floor((F.col("lon_a") + t * F.col("dlon_a")) / cell_deg))
    )
    soon = (t > 0) & (t <= max_minutes) & (F.col("predicted_distance_meters") <= passing_m)
    found = pairs.where(soon & there & (F.col("distance_meters") <= 1000 * max_distance_km))
    return found.select("mmsi_a", "mmsi_b", "minute", "distance_meters", "minutes_to_closest", "predicted_distance_meters")
