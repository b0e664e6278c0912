"""Analytic jobs over positions, cleaned tracks and encounters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators import approx, areas, collisions, feed_quality, graph, names, pair_stats, resample, reviews, support, track_stats
from wakeline.operators.filters import period_filter, valid_condition, valid_positions, within_radius_condition
from wakeline.operators.tracks import dedupe_positions
from wakeline.plans import encounters
from wakeline.plans.storage import reuse, state_folder
from wakeline.plans.storage_jobs import partition_by_day, upsert_in_batches
from wakeline.schema import ENCOUNTER_ORDER, POSITION_COLUMNS
from wakeline.settings import AreaSettings, SupportSettings
from wakeline.sources.tables import read_positions, read_table

UTC = dt.timezone.utc


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.clean_tracks(read_positions(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    # Both sides of the pair join read the tracks.
    tracks = reuse(_tracks(spark, tables_dir))
    return encounters.all_pairs(tracks), tracks


def _shared_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Tracks and pairs computed once each, for jobs that read both in several branches."""
    tracks = reuse(_tracks(spark, tables_dir))
    return reuse(encounters.all_pairs(tracks)), tracks


def vessel_pair_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close encounters summarised per pair of vessels."""
    pairs, _ = _pairs(spark, tables_dir)
    return pair_stats.vessel_pair_encounters(pairs)


def encounter_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel pair's close report pairs grouped into episodes split by ten-minute gaps."""
    pairs, _ = _pairs(spark, tables_dir)
    return pair_stats.encounter_episodes(pairs)


def encounter_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close report pairs per 0.01 degree cell of the event position."""
    pairs, _ = _pairs(spark, tables_dir)
    return pair_stats.encounter_heatmap(pairs)


def encounter_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel and report pairs by the pair of ship types that met."""
    pairs, tracks = _shared_pairs(spark, tables_dir)
    return pair_stats.encounter_type_matrix(pairs, tracks)


def ghost_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close pairs where one side is an id with only one or two reports."""
    positions = read_positions(spark, tables_dir)
    legs = encounters.track_legs(positions)
    tracks = encounters.clean_tracks(positions)
    return pair_stats.ghost_reports(encounters.all_pairs(tracks), legs)


def daily_closest_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: the closest trusted encounter among that day's 50 closest report pairs."""
    pairs, tracks = _shared_pairs(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_timestamp") / 86400).cast("int"))
    top = reuse(pair_stats.top_k_per_group(pairs.withColumn("day", day), ["day"], ENCOUNTER_ORDER, 50, "rank_in_day"))
    checked = support.with_support_counts(top, tracks, SupportSettings())
    passing = checked.where(support.passes_support(SupportSettings()))
    # At most 50 rows per day remain.
    first = passing.withColumn("_first", F.row_number().over(Window.partitionBy("day").orderBy("rank_in_day")))
    return first.where(F.col("_first") == 1).select(
        "day",
        "rank_in_day",
        "mmsi_a",
        "mmsi_b",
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


def area_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated encounter of each watch area, with the area's own centre, radius and period."""
    return encounters.encounters_by_area(read_positions(spark, tables_dir), read_table(spark, tables_dir, "watch_areas"))


def traffic_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reports and vessels of moving traffic per 0.01 degree cell."""
    return track_stats.traffic_density_grid(_tracks(spark, tables_dir))


def vessel_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance sailed per vessel and UTC day along the cleaned track."""
    return track_stats.vessel_daily_distance(_tracks(spark, tables_dir))


def top_vessels_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vessels that sailed farthest in the area during the month."""
    return track_stats.top_vessels_by_distance(track_stats.vessel_daily_distance(_tracks(spark, tables_dir)))


def vessel_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: its rows through the period, area and cleaning stages, and its active span."""
    positions = read_positions(spark, tables_dir)
    area = AreaSettings()
    in_period = (F.col("timestamp") >= F.lit(area.start).cast("timestamp")) & (
        F.col("timestamp") < F.lit(area.end).cast("timestamp")
    )
    in_area = in_period & valid_condition() & within_radius_condition()
    raw = positions.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(in_period, F.lit(False))).alias("period_rows"),
        F.count_if(F.coalesce(in_area, F.lit(False))).alias("area_rows"),
    )
    clean = encounters.clean_tracks(positions).groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.min("timestamp").alias("first_clean"),
        F.max("timestamp").alias("last_clean"),
    )
    return raw.join(clean, "mmsi", "left").select(
        "mmsi",
        "raw_rows",
        "period_rows",
        "area_rows",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        "first_clean",
        "last_clean",
    )


def vessel_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per moving vessel: mean, median and maximum reported speed."""
    return track_stats.vessel_speed_profile(_tracks(spark, tables_dir))


def ship_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving traffic by ship type: vessels, reports and speeds."""
    return track_stats.ship_type_mix(_tracks(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: area reports, area vessels and cleaned reports."""
    positions = read_positions(spark, tables_dir)
    return track_stats.hourly_traffic(encounters.area_reports(positions), encounters.clean_tracks(positions))


def track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences over 30 minutes in each vessel's area reports."""
    return track_stats.track_gaps(encounters.track_legs(read_positions(spark, tables_dir)))


def voyage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tracks split into voyage segments at gaps over 30 minutes."""
    return track_stats.voyage_segments(_tracks(spark, tables_dir))


def stop_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and how long vessels stayed still."""
    return track_stats.stop_episodes(encounters.track_legs(read_positions(spark, tables_dir)))


def jump_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: reports the one-pass GPS jump rule rejects."""
    return track_stats.jump_counts(encounters.track_legs(read_positions(spark, tables_dir)))


def duplicate_report_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: exact copies, same-key copies and same-second position conflicts."""
    return feed_quality.duplicate_report_stats(read_positions(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each known kind of bad or sentinel value in the feed."""
    return feed_quality.data_quality_summary(read_positions(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reports reach the feed, per UTC day of sending."""
    return feed_quality.late_arrivals(read_positions(spark, tables_dir))


def vessel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cleaned name of each vessel."""
    return names.vessel_names(read_positions(spark, tables_dir))


def name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's names with their validity intervals."""
    return names.name_history(read_positions(spark, tables_dir))


def _valid_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = read_positions(spark, tables_dir).select(*POSITION_COLUMNS)
    return valid_positions(dedupe_positions(positions))


def watch_area_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vessels were inside each watch area during its period, how often and when."""
    return areas.watch_area_membership(_valid_deduped(spark, tables_dir), read_table(spark, tables_dir, "watch_areas"))


def geofence_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry into and exit from each watch area."""
    return areas.geofence_transitions(_valid_deduped(spark, tables_dir), read_table(spark, tables_dir, "watch_areas"))


def review_label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per reviewed encounter."""
    return reviews.review_label_consensus(read_table(spark, tables_dir, "encounter_reviews"))


def approx_distinct_vessels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vessels in the area per day, within 5 %."""
    return approx.approx_distinct_vessels_daily(encounters.area_reports(read_positions(spark, tables_dir)))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed percentiles per ship type of moving vessels."""
    return approx.approx_speed_quantiles(_tracks(spark, tables_dir))


def approx_busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest 0.01 degree cells by moving-vessel reports."""
    return approx.busiest_cells(_tracks(spark, tables_dir))


def partition_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed rewritten as a table partitioned by UTC day; rows per partition."""
    path = f"{state_folder(spark, 'partitioned-positions', tables_dir)}/positions"
    return partition_by_day(read_positions(spark, tables_dir), path)


def positions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed position store after merging the feed in weekly batches of arrival time."""
    root = state_folder(spark, "position-store", tables_dir)
    weeks = [dt.datetime(2021, 11, 24, tzinfo=UTC) + dt.timedelta(days=7 * i) for i in range(7)]
    return upsert_in_batches(read_positions(spark, tables_dir), root, weeks)



def resampled_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute positions of each moving vessel, interpolated between cleaned reports."""
    return resample.resampled_tracks(_tracks(spark, tables_dir))


def interpolated_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel pairs within 100 m at a common minute of their interpolated tracks."""
    return resample.interpolated_encounters(resample.resampled_tracks(_tracks(spark, tables_dir)))


def convoy_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel pairs within 500 m for ten or more consecutive minutes."""
    return resample.convoy_detection(resample.resampled_tracks(_tracks(spark, tables_dir)))


def collision_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel pairs that will pass within 100 m in the next ten minutes if both keep course and speed."""
    return collisions.collision_forecast(resample.resampled_tracks(_tracks(spark, tables_dir)))


def smoothed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each moving vessel's likely true position and speed at every report, from its whole voyage segment."""
    from wakeline.operators.smoothing import smoothed_tracks as smooth

    return smooth(_tracks(spark, tables_dir))


def encounter_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels grouped into clusters connected through chains of close encounters."""
    pairs, _ = _pairs(spark, tables_dir)
    return graph.encounter_clusters(pairs)


def track_simplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports each voyage segment needs to stay within 50 m of its full track."""
    from wakeline.operators.simplify import track_simplification as simplify

    return simplify(_tracks(spark, tables_dir))


def port_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports and anchorages: clusters of places where vessels stop."""
    from wakeline.operators.places import port_discovery as discover

    stops = track_stats.stop_episodes(encounters.track_legs(read_positions(spark, tables_dir)))
    return discover(stops)


def track_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voyage segments scored for loitering, sharp turns and abrupt speed changes."""
    from wakeline.operators.places import track_anomaly_scores as score

    return score(_tracks(spark, tables_dir))


def encounter_artefact_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vessel pair that came close, scored by a model of analyst verdicts: ``p_artefact``."""
    from wakeline.operators.classify import artefact_scores, labelled_pairs, pair_features

    positions = read_positions(spark, tables_dir)
    tracks = reuse(encounters.clean_tracks(positions))
    pairs = reuse(encounters.all_pairs(tracks))
    consensus = reviews.review_label_consensus(read_table(spark, tables_dir, "encounter_reviews"))
    features = reuse(pair_features(pairs, tracks, positions))
    return artefact_scores(features, labelled_pairs(consensus, pairs))
