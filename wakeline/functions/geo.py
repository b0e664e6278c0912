"""Great-circle geometry as Spark column expressions.

Distances use the haversine formula on a sphere of radius ``EARTH_RADIUS_KM``:

    h  = sin^2((phi2 - phi1) / 2) + cos(phi1) * cos(phi2) * sin^2((lambda2 - lambda1) / 2)
    km = 2 * R * asin(sqrt(h))

The formula is periodic in the longitude difference, so it needs no wrapping at
the antimeridian. ``h`` is clamped to [0, 1] so rounding can never push ``asin`` out of
its domain. It stands only once in the expression: Spark would compute each further
mention again for every row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.settings import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str | float,
    lon2: Column | str | float,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    lat1, lon1 = _col(lat1), _col(lon1)
    lat2 = F.lit(lat2) if isinstance(lat2, (int, float)) else _col(lat2)
    lon2 = F.lit(lon2) if isinstance(lon2, (int, float)) else _col(lon2)
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlambda = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)
    # ``least`` and ``greatest`` pass over NULL, so points without a coordinate are left out first.
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    clamped = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.when(known, F.lit(2 * radius_km) * F.asin(F.sqrt(clamped)))


def implied_speed_knots(distance_km: Column | str, seconds: Column | str) -> Column:
    """Speed in knots over a leg; NULL unless the time gap is positive."""
    km, s = _col(distance_km), _col(seconds)
    return F.when(s > 0, km / (s / 3600.0) / KM_PER_NAUTICAL_MILE)


def bounding_box(
    center_lat: float,
    center_lon: float,
    radius_km: float,
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    radius_earth_km: float = EARTH_RADIUS_KM,
) -> Column:
    """A cheap predicate that keeps every point within ``radius_km`` of the centre.

    It is a necessary condition only; the exact distance test follows it. Being
    plain comparisons on the coordinate columns, it is pushed down to Parquet
    scans and prunes row groups before any trigonometry runs.
    """
    lat, lon = _col(lat), _col(lon)
    ang = radius_km / radius_earth_km
    dlat = math.degrees(ang) + 1e-9
    cond = lat.between(center_lat - dlat, center_lat + dlat)
    # A cap that reaches a pole spans every longitude.
    if math.radians(abs(center_lat)) + ang < math.pi / 2:
        dlon = math.degrees(math.asin(min(1.0, math.sin(ang) / math.cos(math.radians(center_lat))))) + 1e-9
        lo, hi = center_lon - dlon, center_lon + dlon
        if lo >= -180.0 and hi <= 180.0:
            cond = cond & lon.between(lo, hi)
        elif lo < -180.0:
            cond = cond & ((lon <= hi) | (lon >= lo + 360.0))
        else:
            cond = cond & ((lon >= lo) | (lon <= hi - 360.0))
    return cond
