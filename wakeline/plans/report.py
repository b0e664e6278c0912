"""The whole encounter job with its output folders.

From position reports (or a loaded feed) to:

* ``closest_encounters/``: the ranked candidates as one headered CSV file (several
  in order, if the number of candidates has no limit);
* ``collision_trajectory_csv/``: the chosen event's trajectory window, sorted by
  vessel and time, empty when no event passes;
* the returned one-row report (no row when no event passes).

Both folders are replaced on every run, so a rerun after a stop leaves no
stale output. Cleaned tracks and the candidates are written once to the
session's checkpoint folder and re-read by every later step instead of being
recomputed for each output.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.ranking import number_rows
from wakeline.plans import encounters
from wakeline.plans.feed import load_positions
from wakeline.plans.storage import materialize, work_folder
from wakeline.schema import ENCOUNTER_COLUMNS, ENCOUNTER_ORDER, SUPPORT_COLUMNS
from wakeline.settings import JobSettings
from wakeline.sources.exports import write_csv
from wakeline.sources.feed import read_feed_tree


def run_encounter_job(positions: DataFrame, output_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Run the job on decoded positions, write both output folders, return the report row."""
    spark = positions.sparkSession
    work = work_folder(spark, "encounter-job")
    out = output_dir.rstrip("/")

    tracks = materialize(encounters.clean_tracks(positions, settings.area, settings.cleaning), f"{work}/clean_tracks")
    candidates = materialize(encounters.find_encounters(tracks, settings.encounter, settings.area), f"{work}/candidates")
    limited = settings.encounter.candidate_limit is not None
    supported = materialize(
        encounters.candidates_with_support(candidates, tracks, settings.support, limited), f"{work}/supported"
    )
    write_csv(
        supported.select("event_id", *ENCOUNTER_COLUMNS), f"{out}/closest_encounters", ["event_id"], one_file=limited
    )
    event = (
        supported.where(F.col("passes"))
        .orderBy("event_id")
        .limit(1)
        .select("event_id", *ENCOUNTER_COLUMNS, *SUPPORT_COLUMNS)
    )
    window = encounters.trajectory_window(tracks, event, settings.trajectory_half_window_s)
    write_csv(window.drop("event_id"), f"{out}/collision_trajectory_csv", ["mmsi", "timestamp"])
    return encounters.format_report(event)


def run_feed_job(spark: SparkSession, feed_dir: str, output_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """The whole job from a folder of CSV files, at any depth, to named output folders.

    ``output_dir`` gets the typed positions and the file report under ``loaded/`` beside
    the folders of ``run_encounter_job``; a rerun replaces them all.
    """
    loaded = load_positions(read_feed_tree(spark, feed_dir), f"{output_dir.rstrip('/')}/loaded", settings.area)
    return run_encounter_job(loaded.positions, output_dir, settings)


def run_full_feed_job(spark: SparkSession, feed_dir: str, output_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Every validated encounter, ranked, from a folder of CSV files, without a candidate limit.

    ``output_dir`` gets, replacing what an earlier run left there:

    * ``loaded/``: the typed positions, and every delivered file with its status;
    * ``closest_encounters/``: all close pairs in order, as headered CSV files;
    * ``collision_trajectory_csv/``: both tracks around the first validated encounter;
    * ``validated_encounters/``: the returned rows;
    * ``stage_counts/``: rows after each stage, as headered CSV.
    """
    out = output_dir.rstrip("/")
    work = work_folder(spark, "full-feed-job")
    loaded = load_positions(read_feed_tree(spark, feed_dir), f"{out}/loaded", settings.area)
    everything = dataclasses.replace(settings.encounter, candidate_limit=None)
    tracks = materialize(encounters.clean_tracks(loaded.positions, settings.area, settings.cleaning), f"{work}/clean_tracks")
    pairs = encounters.all_pairs(tracks, everything, settings.area)
    supported = materialize(encounters.candidates_with_support(pairs, tracks, settings.support, limited=False), f"{work}/supported")
    write_csv(supported.select("event_id", *ENCOUNTER_COLUMNS), f"{out}/closest_encounters", ["event_id"], one_file=False)

    name = lambda side: F.coalesce(F.nullif(f"vessel_name_{side}", F.lit("")), F.lit("UNKNOWN")).alias(f"name_{side}")
    ranked = number_rows(supported.where("passes"), ENCOUNTER_ORDER, "rank").select(
        "rank",
        "mmsi_a",
        name("a"),
        "mmsi_b",
        name("b"),
        "timestamp_a",
        "timestamp_b",
        "event_timestamp",
        "distance_meters",
        "time_delta_seconds",
        *SUPPORT_COLUMNS,
    )
    validated = materialize(ranked, f"{out}/validated_encounters")
    first = validated.where("rank = 1").withColumnRenamed("rank", "event_id")
    window = encounters.trajectory_window(tracks, first, settings.trajectory_half_window_s)
    write_csv(window.drop("event_id"), f"{out}/collision_trajectory_csv", ["mmsi", "timestamp"])

    stages = {"loaded": loaded.positions, "moving": tracks, "pairs": supported, "validated": validated}
    counts = [(i, stage, rows.count()) for i, (stage, rows) in enumerate(stages.items(), 1)]
    write_csv(spark.createDataFrame(counts, "stage_order int, stage string, rows bigint"), f"{out}/stage_counts", ["stage_order"])
    return validated
