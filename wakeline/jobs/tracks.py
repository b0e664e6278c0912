"""Jobs over position reports: filters, cleaning stages and cleaned tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import filters, tracks
from wakeline.plans import encounters
from wakeline.schema import POSITION_COLUMNS
from wakeline.settings import AreaSettings, CleaningSettings
from wakeline.sources.tables import read_positions


def period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports sent within the default month, all columns."""
    return filters.period_filter(read_positions(spark, tables_dir))


def valid_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports with an id, a time and a usable coordinate pair."""
    return filters.valid_positions(read_positions(spark, tables_dir))


def distance_to_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports with their distance in km to the default area centre."""
    return filters.distance_to_point(filters.valid_positions(read_positions(spark, tables_dir)))


def radius_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports within the default radius of the area centre, with the distance."""
    return filters.radius_filter(filters.valid_positions(read_positions(spark, tables_dir)))


def dedupe_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per vessel, time and position, over the whole table."""
    positions = read_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    return tracks.dedupe_positions(positions)


def leg_kinematics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated area reports of the month with previous-report features."""
    return encounters.track_legs(read_positions(spark, tables_dir), AreaSettings(), CleaningSettings())


def gps_jump_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg rows without one-pass GPS jumps."""
    return tracks.gps_jump_filter(leg_kinematics(spark, tables_dir))


def moving_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg rows of moving vessels (no jump filter)."""
    return tracks.moving_filter(leg_kinematics(spark, tables_dir))


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned moving tracks in the default area and month."""
    return encounters.clean_tracks(read_positions(spark, tables_dir))


def iterative_jump_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area reports kept by the sequential jump rule (each compared with the last kept report)."""
    from wakeline.operators.sequential_filter import iterative_jump_filter as sequential

    legs = leg_kinematics(spark, tables_dir)
    return sequential(legs.select(*POSITION_COLUMNS, "distance_to_center_km"))
