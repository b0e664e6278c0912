"""The encounter job: from position reports to the closest trusted encounter.

Steps, in an order that is part of their meaning:

1. period, coordinate validity and area filters;
2. de-duplication, previous-report features, GPS-jump and moving filters
   (features are computed once, before the jump filter, and never recomputed);
3. the exact proximity join and the closest candidates;
4. track support around each candidate and the closest one that passes;
5. the trajectory window of the chosen event, its per-vessel summary and a
   one-row text report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.areas import with_areas
from wakeline.operators.filters import (
    area_filter,
    period_filter,
    valid_condition,
    valid_positions,
    within_radius_condition,
)
from wakeline.operators.pair_stats import top_k_per_group
from wakeline.operators.proximity import PAIR_SOURCE_COLUMNS, proximity_join
from wakeline.plans.storage import reuse
from wakeline.operators.ranking import number_rows, top_k
from wakeline.operators.sequences import time_chunk
from wakeline.operators.support import (
    number_candidates,
    passes_support,
    support_for_candidates,
    with_support_counts,
)
from wakeline.operators.tracks import (
    dedupe_positions,
    gps_jump_filter,
    jump_ok,
    leg_kinematics,
    leg_kinematics_by_area,
    moving_condition,
    moving_filter,
)
from wakeline.schema import CLEAN_COLUMNS, ENCOUNTER_COLUMNS, ENCOUNTER_ORDER, SUPPORT_COLUMNS
from wakeline.settings import AreaSettings, CleaningSettings, EncounterSettings, JobSettings, SupportSettings


def area_reports(positions: DataFrame, area: AreaSettings = AreaSettings()) -> DataFrame:
    """Reports in the period, with valid coordinates, inside the area (with their distance)."""
    return area_filter(positions, area)


def track_legs(
    positions: DataFrame, area: AreaSettings = AreaSettings(), cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """De-duplicated area reports with their previous-report features."""
    in_area = area_reports(positions, area).withColumn("_hour", time_chunk("timestamp", cleaning.track_chunk_s))
    deduped = dedupe_positions(in_area, extra_columns=("distance_to_center_km",), chunk="_hour")
    return leg_kinematics(deduped, chunk="_hour")


def clean_tracks(
    positions: DataFrame, area: AreaSettings = AreaSettings(), cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Cleaned moving tracks: at most one report per vessel and second."""
    legs = track_legs(positions, area, cleaning)
    return moving_filter(gps_jump_filter(legs, cleaning), cleaning).select(*CLEAN_COLUMNS)


def all_pairs(
    tracks: DataFrame, encounter: EncounterSettings = EncounterSettings(), area: AreaSettings = AreaSettings()
) -> DataFrame:
    """Every close report pair of two different vessels."""
    return proximity_join(tracks, encounter, reference_lat=area.center_lat)


def find_encounters(
    tracks: DataFrame, encounter: EncounterSettings = EncounterSettings(), area: AreaSettings = AreaSettings()
) -> DataFrame:
    """The closest report pairs (50 by default) in the total encounter order."""
    return top_k(all_pairs(tracks, encounter, area), ENCOUNTER_ORDER, encounter.candidate_limit)


def candidates_with_support(
    candidates: DataFrame, tracks: DataFrame, support: SupportSettings = SupportSettings(), limited: bool = True
) -> DataFrame:
    """Candidates numbered from 1 as ``event_id``, with the six support counts and ``passes``.

    ``limited`` says that the list has a candidate limit, so that it fits in one task and
    in a broadcast. Without it, numbering and counting are spread over the cluster.
    """
    if limited:
        # The candidate list is read by two branches: compute it once.
        numbered = reuse(number_candidates(candidates))
        supported = support_for_candidates(numbered, tracks, support)
    else:
        numbered = reuse(number_rows(candidates, ENCOUNTER_ORDER, "event_id"))
        supported = with_support_counts(numbered, tracks, support)
    supported = supported.select("event_id", *ENCOUNTER_COLUMNS, *SUPPORT_COLUMNS)
    return supported.withColumn("passes", F.coalesce(passes_support(support), F.lit(False)))


def validate_encounters(
    candidates: DataFrame, tracks: DataFrame, support: SupportSettings = SupportSettings(), limited: bool = True
) -> DataFrame:
    """The passing candidate with the smallest ``event_id``, or no row."""
    supported = candidates_with_support(candidates, tracks, support, limited)
    return (
        supported.where(F.col("passes"))
        .orderBy("event_id")
        .limit(1)
        .select("event_id", *ENCOUNTER_COLUMNS, *SUPPORT_COLUMNS)
    )


def encounters_by_area(positions: DataFrame, areas: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """The validated encounter of each watch area, as if the job ran with that area's centre, radius and period.

    One plan does all areas. Reports and pairs are handled once, with the list of areas they
    lie in, however much the areas overlap. Areas without an event give no row.
    """
    # Names and types come last in the choice among copies, and the result has none.
    unnamed = {c: F.lit(None).cast("string") for c in ("vessel_name", "ship_type")}
    inside = with_areas(valid_positions(positions).withColumns(unnamed), areas)
    reports = dedupe_positions(inside, extra_columns=("area_ids",)).drop("heading", "ship_type")
    legs = leg_kinematics_by_area(reports.withColumn("cog", F.lit(None).cast("double")), settings.cleaning.track_chunk_s)
    tracks = moving_filter(gps_jump_filter(legs, settings.cleaning), settings.cleaning)
    tracks = reuse(tracks.select(*PAIR_SOURCE_COLUMNS, "area_ids"))
    pairs = proximity_join(tracks, settings.encounter, carry=["area_ids"])
    pairs = pairs.select(*ENCOUNTER_ORDER, F.explode(F.array_intersect("area_ids_a", "area_ids_b")).alias("area_id"))
    closest = top_k_per_group(pairs, ["area_id"], ENCOUNTER_ORDER, settings.encounter.candidate_limit, "event_id")
    # In each area a vessel is known by the area's id and its own.
    vessel = lambda c: F.struct("area_id", F.col(c).alias("mmsi")).alias(c)
    others = [c for c in closest.columns if c not in ("mmsi_a", "mmsi_b")]
    closest = reuse(closest.select(*others, vessel("mmsi_a"), vessel("mmsi_b")))
    in_areas = tracks.select("mmsi", "timestamp", F.explode("area_ids").alias("area_id")).select(vessel("mmsi"), "timestamp")
    in_areas = in_areas.join(closest.select(F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi")).distinct(), "mmsi", "left_semi")
    passing = with_support_counts(closest, in_areas, settings.support).where(passes_support(settings.support))
    # No more rows per area than the candidate limit remain.
    first = F.row_number().over(Window.partitionBy("area_id").orderBy("event_id"))
    return passing.withColumn("_first", first).where("_first = 1").select(
        "area_id",
        "event_id",
        F.col("mmsi_a.mmsi").alias("mmsi_a"),
        F.col("mmsi_b.mmsi").alias("mmsi_b"),
        "event_timestamp",
        "distance_meters",
        "time_delta_seconds",
        "points_a",
        "points_b",
    )


def trajectory_window(tracks: DataFrame, events: DataFrame, half_window_s: int = 600) -> DataFrame:
    """Both vessels' cleaned reports within ``+-half_window_s`` of each event.

    ``events`` is the validated event (at most one row, or a bounded list): it is
    broadcast as two participant rows per event.
    """
    sides = F.array(F.col("mmsi_a"), F.col("mmsi_b"))
    ev = events.select(
        "event_id",
        F.explode(sides).alias("_ev_mmsi"),
        (F.col("event_timestamp") - F.make_interval(secs=F.lit(half_window_s))).alias("_lo"),
        (F.col("event_timestamp") + F.make_interval(secs=F.lit(half_window_s))).alias("_hi"),
    ).distinct()
    t = tracks.select("mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog", "cog")
    cond = (t["mmsi"] == F.col("_ev_mmsi")) & t["timestamp"].between(F.col("_lo"), F.col("_hi"))
    return (
        t.join(F.broadcast(ev), cond, "inner")
        .select("event_id", "mmsi", "vessel_name", "timestamp", "latitude", "longitude", "sog", "cog")
        .orderBy("event_id", "mmsi", "timestamp")
    )


def track_summary(window: DataFrame) -> DataFrame:
    """Per event and vessel: label, point count, time-ordered path; mean latitude per event.

    The label is ``'MMSI - NAME'`` with the name of the earliest report carrying a
    non-empty one, else the id alone. A window holds at most one report per
    vessel and second, so each path is bounded by the window length.
    """
    named = F.when(F.col("vessel_name").isNotNull() & (F.col("vessel_name") != ""), F.col("vessel_name"))
    per_vessel = window.groupBy("event_id", "mmsi").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.min_by(named, F.when(named.isNotNull(), F.col("timestamp"))).alias("_name"),
        F.sort_array(F.collect_list(F.struct("timestamp", "latitude", "longitude"))).alias("path"),
    )
    per_event = window.groupBy("event_id").agg(F.avg("latitude").alias("mean_latitude"))
    label = F.when(
        F.col("_name").isNotNull(), F.concat(F.col("mmsi").cast("string"), F.lit(" - "), F.col("_name"))
    ).otherwise(F.col("mmsi").cast("string"))
    return per_vessel.join(F.broadcast(per_event), "event_id").select(
        "event_id", "mmsi", label.alias("label"), "point_count", "path", "mean_latitude"
    )


def _utc_text(ts: F.Column, session_tz: str) -> F.Column:
    if session_tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM-dd HH:mm:ss")


def format_report(validated: DataFrame) -> DataFrame:
    """The one-row text report of a validated event (no row when there is none).

    Names fall back to ``'UNKNOWN'`` when NULL or empty; the time is UTC text;
    coordinates carry 6 decimals and the distance 2, rounded half up.
    """
    tz = validated.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")

    def name(c: str) -> F.Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("UNKNOWN")).otherwise(F.col(c))

    def fixed(c: str, digits: int) -> F.Column:
        return F.format_string(f"%.{digits}f", F.round(F.col(c), digits))

    return validated.select(
        "mmsi_a",
        name("vessel_name_a").alias("name_a"),
        "mmsi_b",
        name("vessel_name_b").alias("name_b"),
        _utc_text(F.col("event_timestamp"), tz).alias("event_time_utc"),
        fixed("event_latitude", 6).alias("event_latitude"),
        fixed("event_longitude", 6).alias("event_longitude"),
        fixed("distance_meters", 2).alias("distance_meters"),
        "time_delta_seconds",
        *SUPPORT_COLUMNS,
    )


STAGES = (
    "period",
    "valid",
    "area",
    "deduplicated",
    "without_jumps",
    "moving",
    "pairs",
    "candidates",
    "validated",
)


def stage_funnel(positions: DataFrame, settings: JobSettings = JobSettings()) -> DataFrame:
    """Row and vessel counts after each stage of the encounter job, one row per stage.

    The first three stages come from one flagged aggregate over a single scan
    (the period filter is pushed to it), the next three from one aggregate over
    the leg table. Vessel counts ignore NULL ids and are given for the period,
    area and moving stages only.
    """
    area, cleaning = settings.area, settings.cleaning
    in_period = period_filter(positions, area.start, area.end)
    valid = valid_condition()
    inside = valid & within_radius_condition(area.center_lat, area.center_lon, area.radius_km)
    scan_counts = in_period.agg(
        F.count(F.lit(1)).alias("r1"),
        F.count_distinct("mmsi").alias("v1"),
        F.count_if(valid).alias("r2"),
        F.count_if(inside).alias("r3"),
        F.count_distinct(F.when(inside, F.col("mmsi"))).alias("v3"),
    )
    # Legs, tracks and pairs are each read by several counts: compute each once.
    legs = reuse(track_legs(positions, area, cleaning))
    moving = F.coalesce(jump_ok(cleaning) & moving_condition(cleaning), F.lit(False))
    leg_counts = legs.agg(
        F.count(F.lit(1)).alias("r4"),
        F.count_if(jump_ok(cleaning)).alias("r5"),
        F.count_if(moving).alias("r6"),
        F.count_distinct(F.when(moving, F.col("mmsi"))).alias("v6"),
    )
    tracks = reuse(moving_filter(gps_jump_filter(legs, cleaning), cleaning).select(*CLEAN_COLUMNS))
    pairs = reuse(all_pairs(tracks, settings.encounter, area))
    candidates = top_k(pairs, ENCOUNTER_ORDER, settings.encounter.candidate_limit)
    limited = settings.encounter.candidate_limit is not None
    validated = validate_encounters(candidates, tracks, settings.support, limited)

    def stage(i: int, vessels: str | None) -> F.Column:
        v = F.col(vessels) if vessels else F.lit(None).cast("bigint")
        return F.struct(
            F.lit(i).alias("stage_order"),
            F.lit(STAGES[i - 1]).alias("stage"),
            F.col(f"r{i}").cast("bigint").alias("rows"),
            v.cast("bigint").alias("vessels"),
        )

    def stage_rows(counts: DataFrame, stages: dict[int, str | None]) -> DataFrame:
        return counts.select(F.inline(F.array(*[stage(i, v) for i, v in stages.items()])))

    parts = [
        stage_rows(scan_counts, {1: "v1", 2: None, 3: "v3"}),
        stage_rows(leg_counts, {4: None, 5: None, 6: "v6"}),
        stage_rows(pairs.agg(F.count(F.lit(1)).alias("r7")), {7: None}),
        stage_rows(candidates.agg(F.count(F.lit(1)).alias("r8")), {8: None}),
        stage_rows(validated.agg(F.count(F.lit(1)).alias("r9")), {9: None}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("stage_order").cast("int"), "stage", "rows", "vessels")
