"""Canonical column names and types of position reports, and feed header names."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten canonical columns of a position report, in order.
POSITION_COLUMNS = (
    "timestamp",
    "mmsi",
    "latitude",
    "longitude",
    "nav_status",
    "sog",
    "cog",
    "heading",
    "vessel_name",
    "ship_type",
)

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("mmsi", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("nav_status", T.StringType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("ship_type", T.StringType()),
    ]
)

# Feed columns that a decoded position table carries beyond the canonical ten.
FEED_EXTRA_COLUMNS = ("mobile_type", "received_at")

# Raw feed header text -> canonical column. Matching is exact (case and spaces).
HEADER_ALIASES = {
    "# Timestamp": "timestamp",
    "Timestamp": "timestamp",
    "MMSI": "mmsi",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Navigational status": "nav_status",
    "SOG": "sog",
    "COG": "cog",
    "Heading": "heading",
    "Name": "vessel_name",
    "Ship type": "ship_type",
}

# Canonical columns a feed file must carry to be read at all, in report order.
REQUIRED_COLUMNS = ("timestamp", "mmsi", "latitude", "longitude")

# Columns that keep their text as is; the others are parsed into numbers or times.
TEXT_COLUMNS = ("nav_status", "vessel_name", "ship_type")
DOUBLE_COLUMNS = ("latitude", "longitude", "sog", "cog", "heading")

# Leg features added by the track window.
LEG_COLUMNS = (
    "prev_timestamp",
    "prev_latitude",
    "prev_longitude",
    "seconds_from_prev",
    "distance_from_prev_km",
    "implied_speed_knots",
)

CLEAN_COLUMNS = POSITION_COLUMNS + ("distance_to_center_km",) + LEG_COLUMNS

# Columns describing one close pair of reports.
ENCOUNTER_COLUMNS = (
    "mmsi_a",
    "vessel_name_a",
    "mmsi_b",
    "vessel_name_b",
    "event_timestamp",
    "timestamp_a",
    "timestamp_b",
    "time_delta_seconds",
    "event_latitude",
    "event_longitude",
    "latitude_a",
    "longitude_a",
    "latitude_b",
    "longitude_b",
    "distance_meters",
    "sog_a",
    "sog_b",
    "cog_a",
    "cog_b",
)

# Total order of encounters: closest first, then by time gap and time, then ids.
ENCOUNTER_ORDER = (
    "distance_meters",
    "time_delta_seconds",
    "event_timestamp",
    "mmsi_a",
    "mmsi_b",
    "timestamp_a",
    "timestamp_b",
)

SUPPORT_COLUMNS = (
    "points_a",
    "points_before_a",
    "points_after_a",
    "points_b",
    "points_before_b",
    "points_after_b",
)
