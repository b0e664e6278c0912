"""A planar space-time grid around the area centre: one-minute buckets, 100 m cells.

Offsets are planar around a centre, scaled by fixed kilometres per degree. The
grid tiles the area for inspection and export. The encounter join does not use
it: its longitude scale is only right at the centre latitude, so near the edge
of an area a pair under 100 m apart can fall two cells apart. The join uses the
exact search boxes of ``wakeline.operators.proximity`` instead.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.settings import AreaSettings

# Kilometres per degree of latitude, and of longitude at the equator.
KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON_EQUATOR = 111.320


def space_time_cells(
    df: DataFrame,
    center_lat: float = AreaSettings.center_lat,
    center_lon: float = AreaSettings.center_lon,
    bucket_s: int = 60,
    cell_km: float = 0.1,
) -> DataFrame:
    """Each report's time bucket, its offsets from the centre in km, and the cell these fall in."""
    km_per_lon = KM_PER_DEG_LON_EQUATOR * math.cos(math.radians(center_lat))
    offset = {
        "x": (F.col("longitude") - center_lon) * km_per_lon,
        "y": (F.col("latitude") - center_lat) * KM_PER_DEG_LAT,
    }
    return df.select(
        "*",
        F.expr(f"floor(unix_seconds(timestamp) / {bucket_s})").alias("time_bucket"),
        *(km.alias(f"{axis}_km") for axis, km in offset.items()),
        *(F.floor(km / cell_km).alias(f"{axis}_cell") for axis, km in offset.items()),
    )


# Every step to a cell next to one, or to itself, in time and on both axes.
_STEPS = list(itertools.product((-1, 0, 1), repeat=3))


def neighbor_cells(df: DataFrame) -> DataFrame:
    """Each report with the 27 cells that touch its own, as ``join_time_bucket``, ``join_x_cell`` and ``join_y_cell``."""
    own = ("time_bucket", "x_cell", "y_cell")
    cells = F.array(*(F.struct(*((F.col(c) + step).alias(f"join_{c}") for c, step in zip(own, steps))) for steps in _STEPS))
    return df.select("*", F.inline(cells))
