"""Jobs of the encounter search: cells, pairs, candidates, support and the chosen event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cells, helpers, ranking, support
from wakeline.plans import encounters
from wakeline.plans.incidents import incident_report as report_incidents
from wakeline.plans.storage import reuse, state_folder
from wakeline.schema import ENCOUNTER_ORDER
from wakeline.settings import EncounterSettings, JobSettings, SupportSettings
from wakeline.sources.tables import read_positions, read_table


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.clean_tracks(read_positions(spark, tables_dir))


def _shared_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tracks computed once, for jobs that read them in several branches."""
    return reuse(_tracks(spark, tables_dir))


def space_time_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports with their one-minute bucket and 100 m planar cell."""
    out = cells.space_time_cells(_tracks(spark, tables_dir))
    return out.select("mmsi", "timestamp", "time_bucket", "x_km", "y_km", "x_cell", "y_cell")


def neighbor_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cleaned report, the 27 neighbouring space-time cells."""
    out = cells.neighbor_cells(cells.space_time_cells(_tracks(spark, tables_dir)))
    return out.select("mmsi", "timestamp", "join_time_bucket", "join_x_cell", "join_y_cell")


def proximity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every close report pair of two vessels (100 m, 60 s) from cleaned tracks."""
    return encounters.all_pairs(_shared_tracks(spark, tables_dir))


def find_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 closest report pairs of two moving vessels."""
    return encounters.find_encounters(_shared_tracks(spark, tables_dir))


def rank_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every close report pair, numbered from 1 in the total encounter order."""
    return ranking.rank_encounters(encounters.all_pairs(_shared_tracks(spark, tables_dir)))


def _numbered_candidates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    tracks = _shared_tracks(spark, tables_dir)
    return support.number_candidates(encounters.find_encounters(tracks)), tracks


def event_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 numbered candidates as two participant rows each."""
    numbered, _ = _numbered_candidates(spark, tables_dir)
    return support.event_participants(numbered)


def event_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate participant with its cleaned reports within ten minutes."""
    numbered, tracks = _numbered_candidates(spark, tables_dir)
    return support.event_interval_join(support.event_participants(numbered), tracks)


def track_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate participant: reports in the window, before and after."""
    return support.track_support(event_interval_join(spark, tables_dir))


def attach_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 numbered candidates with six support counts and the pass verdict."""
    tracks = _shared_tracks(spark, tables_dir)
    return encounters.candidates_with_support(encounters.find_encounters(tracks), tracks)


def validate_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest candidate whose vessels both have enough track around it."""
    tracks = _shared_tracks(spark, tables_dir)
    return encounters.validate_encounters(encounters.find_encounters(tracks), tracks)


def trajectory_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both vessels' cleaned reports within ten minutes of the validated event."""
    tracks = _shared_tracks(spark, tables_dir)
    event = encounters.validate_encounters(encounters.find_encounters(tracks), tracks)
    return encounters.trajectory_window(tracks, event, JobSettings().trajectory_half_window_s)


def track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel of the validated event: label, point count and time-ordered path."""
    return encounters.track_summary(trajectory_window(spark, tables_dir))


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and vessel counts at each stage of the encounter job."""
    return encounters.stage_funnel(read_positions(spark, tables_dir))


def all_validated_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every close pair whose vessels both have enough track support, ranked, no limit."""
    tracks = _shared_tracks(spark, tables_dir)
    pairs = reuse(encounters.all_pairs(tracks))
    supported = support.with_support_counts(pairs, tracks, SupportSettings())
    passing = supported.where(support.passes_support(SupportSettings()))
    ranked = ranking.number_rows(passing, ENCOUNTER_ORDER, "rank")
    return ranked.select(
        "rank",
        "mmsi_a",
        "mmsi_b",
        "timestamp_a",
        "timestamp_b",
        "event_timestamp",
        "distance_meters",
        "time_delta_seconds",
        "points_a",
        "points_before_a",
        "points_after_a",
        "points_b",
        "points_before_b",
        "points_after_b",
    )


def encounter_report_from_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted one-row report of the validated event (no output folders)."""
    tracks = _shared_tracks(spark, tables_dir)
    event = encounters.validate_encounters(encounters.find_encounters(tracks, EncounterSettings()), tracks)
    return encounters.format_report(event)


def incremental_encounter_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close report pairs found one day per run with state carried across days."""
    from wakeline.plans.incremental import encounter_scan

    return encounter_scan(read_positions(spark, tables_dir), state_folder(spark, "incremental-encounters", tables_dir))


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validated close call of the month as one incident, written with both vessels' tracks."""
    out = f"{state_folder(spark, 'incident-report', tables_dir)}/outputs"
    return report_incidents(read_positions(spark, tables_dir), read_table(spark, tables_dir, "encounter_reviews"), out)


def nearest_helpers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each incident, the five nearest other vessels that could have come to help."""
    return helpers.nearest_vessels(incident_report(spark, tables_dir), read_positions(spark, tables_dir))
