"""Column expressions shared by the operators. All are native Spark expressions."""

from wakeline.functions.geo import (
    bounding_box,
    haversine_km,
    implied_speed_knots,
)
from wakeline.functions.parsing import parse_double, parse_long, parse_timestamp

__all__ = [
    "bounding_box",
    "haversine_km",
    "implied_speed_knots",
    "parse_double",
    "parse_long",
    "parse_timestamp",
]
