"""Close encounters: every pair of reports from two vessels within a distance and a time gap.

A band join in space and time has no equi-key, so Spark would plan it as a
nested loop. It is rewritten here as an equi-join on space-time cells, and the
rewrite is exact: no pair within both limits can be missed.

* Each report (side a) sits in one *home* cell: a time bucket, a latitude band
  and a longitude column of a regular degree grid.
* Each report (side b) is copied to every cell that a partner within the limits
  could occupy. The copies come from the report's own search box: ``+-tau``
  seconds, ``+-d/R`` radians of latitude (a partner can never be closer in
  latitude), and ``+-2*asin(sin(d/2R) / sqrt(cos(phi) * cos(|phi| + d/R)))`` of
  longitude, which bounds the longitude gap of any partner at that latitude and
  wraps at the antimeridian. Near a pole the box spans every longitude.
* The join on the cell keys then applies the exact residuals: ``mmsi_a < mmsi_b``,
  the time gap and the haversine distance.

Because the search box is computed per report, the grid's cell size only
affects cost, never the result. With cells ``f`` times the tolerances a search
box touches ``1 + 2/f`` cells per axis on average: ``f = 3`` shuffles 4.6 copies
of each report (27 for a grid of tolerance-sized cells with all neighbours)
while each copy meets the reports of a cell ``f^3`` times larger. Shuffle
volume is the scarce resource at scale; measured on the test tables, ``f = 3``
tests 20 % more candidate pairs than ``f = 2`` for 42 % fewer copies.

Skew: a busy harbour cell is quadratic in its reports. Adaptive query execution
splits skewed join partitions at run time; the time buckets are short, so a
cell's population stays bounded by the traffic of two minutes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.schema import ENCOUNTER_COLUMNS
from wakeline.settings import EARTH_RADIUS_KM, AreaSettings, EncounterSettings

# Slack in degrees added to every search box so rounding can never drop a pair.
_EPS_DEG = 1e-9
# Report columns that an encounter carries from each side.
PAIR_SOURCE_COLUMNS = ("mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog", "cog")


class CellGrid:
    """A regular space-time grid and the search boxes of one distance and time gap."""

    def __init__(
        self,
        max_distance_m: float,
        max_time_delta_s: int,
        reference_lat: float = AreaSettings.center_lat,
        cell_factor: float = EncounterSettings.cell_factor,
    ) -> None:
        self.tau = int(max_time_delta_s)
        self.ang = max(max_distance_m, 0.0) / 1000.0 / EARTH_RADIUS_KM
        self.dphi = math.degrees(self.ang) + _EPS_DEG
        self.sin_half = math.sin(self.ang / 2)
        factor = max(cell_factor, 1.0)
        self.bucket_s = max(1, math.ceil(factor * max(self.tau, 1)))
        self.height = max(factor * self.dphi, 1e-6)
        ref = math.radians(min(abs(reference_lat), 89.0))
        ref_dlon = math.degrees(2 * math.asin(min(1.0, self.sin_half / math.cos(ref))))
        self.width = min(max(factor * ref_dlon, 1e-6), 360.0)

    def _lon_index(self, lon: Column) -> Column:
        return F.floor((lon + 180.0) / self.width)

    def _lat_index(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.height)

    def home(self, seconds: Column, lat: Column, lon: Column) -> list[Column]:
        """The three cell keys of a report's own position."""
        return [
            F.floor(seconds / self.bucket_s).alias("_tb"),
            self._lat_index(lat).alias("_la"),
            self._lon_index(lon).alias("_lo"),
        ]

    def time_cells(self, seconds: Column) -> Column:
        return F.sequence(F.floor((seconds - self.tau) / self.bucket_s), F.floor((seconds + self.tau) / self.bucket_s))

    def lat_cells(self, lat: Column) -> Column:
        return F.sequence(self._lat_index(lat - self.dphi), self._lat_index(lat + self.dphi))

    def _reach(self, lat: Column) -> Column:
        """Sine of half the longitude gap to the farthest partner; NULL or 1 and more where that may lie anywhere."""
        far_lat = F.least(F.abs(lat) + self.dphi, F.lit(90.0))
        c = F.cos(F.radians(lat)) * F.cos(F.radians(far_lat))
        return F.when(c > 0, F.lit(self.sin_half) / F.sqrt(c))

    def _wrapped_lon_cells(self, lat: Column, lon: Column) -> Column:
        ratio = self._reach(lat)
        dlon = F.degrees(F.lit(2.0) * F.asin(ratio)) + _EPS_DEG
        lo, hi = lon - dlon, lon + dlon
        all_cells = F.sequence(self._lon_index(F.lit(-180.0)), self._lon_index(F.lit(180.0)))
        main = F.sequence(self._lon_index(F.greatest(lo, F.lit(-180.0))), self._lon_index(F.least(hi, F.lit(180.0))))
        empty = F.array().cast("array<bigint>")
        west = F.when(lo < -180.0, F.sequence(self._lon_index(lo + 360.0), self._lon_index(F.lit(180.0)))).otherwise(
            empty
        )
        east = F.when(hi > 180.0, F.sequence(self._lon_index(F.lit(-180.0)), self._lon_index(hi - 360.0))).otherwise(
            empty
        )
        bounded = F.array_distinct(F.concat(main, west, east))
        return F.when(ratio.isNull() | (ratio >= 1.0) | (dlon >= 180.0), all_cells).otherwise(bounded)

    def lon_cells(self, lat: Column, lon: Column) -> Column:
        """Longitude columns a partner may occupy, wrapping at +-180 degrees."""
        # As a function of an array, the long general expression stays out of the code that
        # Spark generates for a stage; Java leaves methods of that size uncompiled.
        wrapped = F.flatten(F.transform(F.array(lon), lambda x: self._wrapped_lon_cells(lat, x)))
        widest = math.cos(math.radians(min(80.0 + self.dphi, 90.0))) * math.sin(math.radians(5.0))
        if self.sin_half >= widest:
            return wrapped
        # Away from the poles and the antimeridian, where a gap is under 10 degrees, the box is one run of cells.
        dlon = F.degrees(F.lit(2.0) * F.asin(self._reach(lat))) + _EPS_DEG
        plain = lat.between(-80.0, 80.0) & lon.between(-169.0, 169.0)
        return F.when(plain, F.sequence(self._lon_index(lon - dlon), self._lon_index(lon + dlon))).otherwise(wrapped)


def _side(columns: Sequence[str], suffix: str) -> list[Column]:
    return [F.col(c).alias(f"{c}_{suffix}") for c in columns]


def proximity_join(
    df: DataFrame,
    settings: EncounterSettings = EncounterSettings(),
    reference_lat: float = AreaSettings.center_lat,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every pair of reports from two vessels within the distance and time limits.

    One row per pair with ``mmsi_a < mmsi_b``, described by the 19 encounter
    columns: the event time is the earlier report time and the event position the
    mean of the two points. ``reference_lat`` only tunes the grid (use the
    latitude of the data's area); results never depend on it. ``carry`` columns
    of each report are kept as ``<name>_a`` and ``<name>_b`` after the 19 columns.
    """
    grid = CellGrid(settings.max_distance_m, settings.max_time_delta_s, reference_lat, settings.cell_factor)
    source = [*PAIR_SOURCE_COLUMNS, *[c for c in carry if c not in PAIR_SOURCE_COLUMNS]]
    base = df.select(*source).withColumn("_s", F.unix_seconds("timestamp"))

    home = base.select(
        *_side(source, "a"),
        F.col("_s").alias("_s_a"),
        *grid.home(F.col("_s"), F.col("latitude"), F.col("longitude")),
    )
    # The search box's cells per axis are computed once per report, then crossed by three generators.
    probe = (
        base.select(
            *_side(source, "b"),
            F.col("_s").alias("_s_b"),
            grid.time_cells(F.col("_s")).alias("_tbs"),
            grid.lat_cells(F.col("latitude")).alias("_las"),
            grid.lon_cells(F.col("latitude"), F.col("longitude")).alias("_los"),
        )
        .withColumn("_tb_b", F.explode("_tbs"))
        .withColumn("_la_b", F.explode("_las"))
        .withColumn("_lo_b", F.explode("_los"))
        .drop("_tbs", "_las", "_los")
    )
    max_km = settings.max_distance_m / 1000.0
    cond = (
        (F.col("_tb") == F.col("_tb_b"))
        & (F.col("_la") == F.col("_la_b"))
        & (F.col("_lo") == F.col("_lo_b"))
        & (F.col("mmsi_a") < F.col("mmsi_b"))
        & (F.abs(F.col("_s_a") - F.col("_s_b")) <= settings.max_time_delta_s)
        & (haversine_km("latitude_a", "longitude_a", "latitude_b", "longitude_b") <= max_km)
    )
    pairs = home.join(probe, cond, "inner")
    extra = [f"{c}_{side}" for c in carry if c not in PAIR_SOURCE_COLUMNS for side in ("a", "b")]
    return describe_pairs(pairs, extra)


def describe_pairs(pairs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 19 encounter columns from joined ``_a`` / ``_b`` report columns, then ``extra``."""
    return pairs.select(
        "mmsi_a",
        "vessel_name_a",
        "mmsi_b",
        "vessel_name_b",
        F.least("timestamp_a", "timestamp_b").alias("event_timestamp"),
        "timestamp_a",
        "timestamp_b",
        F.abs(F.unix_seconds("timestamp_a") - F.unix_seconds("timestamp_b")).alias("time_delta_seconds"),
        ((F.col("latitude_a") + F.col("latitude_b")) / 2).alias("event_latitude"),
        ((F.col("longitude_a") + F.col("longitude_b")) / 2).alias("event_longitude"),
        "latitude_a",
        "longitude_a",
        "latitude_b",
        "longitude_b",
        (haversine_km("latitude_a", "longitude_a", "latitude_b", "longitude_b") * 1000.0).alias("distance_meters"),
        "sog_a",
        "sog_b",
        "cog_a",
        "cog_b",
        *extra,
    ).select(*ENCOUNTER_COLUMNS, *extra)
