"""Row filters on position reports: period, coordinate validity and area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import bounding_box, haversine_km
from wakeline.settings import AreaSettings


def _ts_literal(value: dt.datetime) -> F.Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def period_filter(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Keep reports with ``start <= timestamp < end``; NULL times drop out.

    Two plain comparisons (not ``between``) keep the period half-open, and both
    are pushed down to Parquet scans.
    """
    area = AreaSettings()
    start = area.start if start is None else start
    end = area.end if end is None else end
    return df.where((F.col("timestamp") >= _ts_literal(start)) & (F.col("timestamp") < _ts_literal(end)))


def valid_condition() -> F.Column:
    """True for reports with an id, a time and a usable coordinate pair."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.col("mmsi").isNotNull()
        & F.col("timestamp").isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def valid_positions(df: DataFrame) -> DataFrame:
    """Keep reports with an id, a time and a usable coordinate pair.

    Latitude must lie in [-90, 90] and longitude in [-180, 180]; NaN fails both
    ranges. The point (0, 0) and any id value pass.
    """
    return df.where(valid_condition())


def within_radius_condition(
    center_lat: float = AreaSettings.center_lat,
    center_lon: float = AreaSettings.center_lon,
    radius_km: float = AreaSettings.radius_km,
) -> F.Column:
    """True for points within ``radius_km`` of the centre (box first, then the exact distance)."""
    exact = haversine_km("latitude", "longitude", float(center_lat), float(center_lon)) <= radius_km
    return bounding_box(center_lat, center_lon, radius_km) & exact


def distance_to_point(
    df: DataFrame,
    center_lat: float = AreaSettings.center_lat,
    center_lon: float = AreaSettings.center_lon,
    column: str = "distance_to_center_km",
) -> DataFrame:
    """Add the great-circle distance in km from each report to a fixed point."""
    return df.withColumn(column, haversine_km("latitude", "longitude", float(center_lat), float(center_lon)))


def radius_filter(
    df: DataFrame,
    center_lat: float = AreaSettings.center_lat,
    center_lon: float = AreaSettings.center_lon,
    radius_km: float = AreaSettings.radius_km,
) -> DataFrame:
    """Keep reports within ``radius_km`` of the centre, adding ``distance_to_center_km``.

    A bounding box is applied first: it is pushed to the scan and spares the
    trigonometry for reports far outside the area.
    """
    boxed = df.where(bounding_box(center_lat, center_lon, radius_km))
    return distance_to_point(boxed, center_lat, center_lon).where(F.col("distance_to_center_km") <= radius_km)


def area_filter(df: DataFrame, area: AreaSettings) -> DataFrame:
    """Period, validity and radius filters of one area, in that order."""
    df = period_filter(df, area.start, area.end)
    df = valid_positions(df)
    return radius_filter(df, area.center_lat, area.center_lon, area.radius_km)
