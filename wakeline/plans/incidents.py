"""The analysts' case file: validated close calls as incidents, with names, verdicts and tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.names import vessel_names
from wakeline.operators.pair_stats import PAIR_KEYS, with_episode
from wakeline.operators.reviews import review_label_consensus
from wakeline.plans import encounters
from wakeline.plans.storage import materialize, reuse
from wakeline.settings import JobSettings
from wakeline.sources.exports import write_csv

INCIDENT_KEY = [*PAIR_KEYS, "episode_start"]
_REVIEW_REACH_S = 120


def course_angle(a: Column, b: Column) -> Column:
    """The angle between two courses, 0 to 180 degrees; NULL unless both lie in [0, 360)."""
    apart = F.abs(a - b)
    known = (a >= 0) & (a < 360) & (b >= 0) & (b < 360)
    return F.when(known, F.least(apart, 360.0 - apart))


def incidents(validated: DataFrame, positions: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per episode of validated encounters, described by its closest one.

    ``validated`` has the encounter columns and ``event_id``, smaller for closer encounters.
    The verdict is that of the review nearest to the encounter among those noted during the
    episode or within two minutes of it.
    """
    told = ["event_timestamp", "event_latitude", "event_longitude", "distance_meters", "cog_a", "cog_b"]
    closest = F.min(F.struct("event_id", *told)).alias("_closest")
    # Finding episodes reads the encounters in several branches: compute them once, without what no branch needs.
    validated = reuse(validated.select(*PAIR_KEYS, "timestamp_a", "timestamp_b", "event_id", *told), "validated-encounters")
    episodes = with_episode(validated).groupBy(*PAIR_KEYS, "_run").agg(
        F.min("event_timestamp").alias("episode_start"), F.max("event_timestamp").alias("episode_end"), closest
    )
    episodes = reuse(episodes.select(*INCIDENT_KEY, "episode_end", *[F.col("_closest")[c].alias(c) for c in told]), "incidents")

    time = F.unix_seconds("event_time")
    noted = time.between(F.unix_seconds("episode_start") - _REVIEW_REACH_S, F.unix_seconds("episode_end") + _REVIEW_REACH_S)
    reviewed = episodes.join(review_label_consensus(reviews), list(PAIR_KEYS)).where(noted)
    nearest = F.struct(F.abs(F.unix_micros("event_time") - F.unix_micros("event_timestamp")), "event_time")
    verdicts = reviewed.groupBy(*INCIDENT_KEY).agg(F.min_by(F.struct("consensus"), nearest).alias("_verdict"))

    names = reuse(vessel_names(positions), "vessel-names")
    name = lambda side: names.select(F.col("mmsi").alias(f"mmsi_{side}"), F.col("current_name").alias(f"name_{side}"))
    out = episodes.join(verdicts, INCIDENT_KEY, "left").join(name("a"), "mmsi_a", "left").join(name("b"), "mmsi_b", "left")
    return out.select(
        "mmsi_a",
        "name_a",
        "mmsi_b",
        "name_b",
        "episode_start",
        "episode_end",
        *told[:4],
        course_angle(F.col("cog_a"), F.col("cog_b")).alias("course_angle"),
        F.col("_verdict.consensus").alias("verdict"),
    )


def incident_tracks(cases: DataFrame, tracks: DataFrame, around_s: int = 600) -> DataFrame:
    """Both vessels' cleaned reports from ``around_s`` seconds before to as long after each incident, for any number of incidents."""
    seconds = F.unix_seconds("timestamp")
    low, high = F.unix_seconds("episode_start") - around_s, F.unix_seconds("episode_end") + around_s
    # Reports and incidents meet by vessel and quarter of an hour.
    quarters = F.sequence(F.floor(low / 900), F.floor(high / 900))
    sides = cases.select(*INCIDENT_KEY, F.explode(F.array(*PAIR_KEYS)).alias("mmsi"), low.alias("_low"), high.alias("_high"), quarters.alias("_quarters"))
    sides = sides.withColumn("_quarter", F.explode("_quarters"))
    reports = tracks.select("mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog", "cog").withColumn("_quarter", F.floor(seconds / 900))
    found = reports.join(sides, ["mmsi", "_quarter"]).where(seconds.between(F.col("_low"), F.col("_high")))
    return found.select(*INCIDENT_KEY, "mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog", "cog")


def incident_report(positions: DataFrame, reviews: DataFrame, output_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """All incidents of the period, written with their tracks under ``output_dir``, replacing an earlier report.

    ``incidents/`` and ``incident_tracks/`` are headered CSV files, in order.
    """
    out = output_dir.rstrip("/")
    tracks = reuse(encounters.clean_tracks(positions, settings.area, settings.cleaning))
    pairs = encounters.all_pairs(tracks, settings.encounter, settings.area)
    supported = encounters.candidates_with_support(pairs, tracks, settings.support, limited=False)
    cases = materialize(incidents(supported.where("passes"), positions, reviews), f"{out}/cases")
    write_csv(cases, f"{out}/incidents", INCIDENT_KEY, one_file=False)
    write_csv(incident_tracks(cases, tracks), f"{out}/incident_tracks", [*INCIDENT_KEY, "mmsi", "timestamp"], one_file=False)
    return cases
