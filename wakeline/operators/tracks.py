"""Track cleaning: de-duplication, previous-report features, jump and moving filters.

A track is one vessel's reports in ``timestamp, latitude, longitude`` order.

Scale notes. De-duplication is an aggregation, so copies collapse map-side
before anything is shuffled; a single report copied millions of times costs one
row per task. Where tracks follow, reports are instead dealt out once by vessel and
time chunk, and de-duplicated there. The previous-report window is partitioned by vessel *and* time
chunk, so one transmitter id that holds a large share of all rows is spread over
many tasks; the first report of each chunk takes its predecessor from the last
report of the nearest earlier chunk, found on a table with one row per vessel
and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km, implied_speed_knots
from wakeline.operators.sequences import time_chunk, with_greatest_before, with_previous
from wakeline.plans.storage import reuse
from wakeline.schema import POSITION_COLUMNS
from wakeline.settings import CleaningSettings

DEDUPE_KEYS = ("mmsi", "timestamp", "latitude", "longitude")
# Survivor order among copies of one report: ascending, NULLs last.
DEDUPE_ORDER = ("sog", "cog", "heading", "nav_status", "vessel_name", "ship_type")
TRACK_ORDER = ("timestamp", "latitude", "longitude")


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that sort each column ascending with NULLs last."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys`` group: the first by ``order`` (ascending, NULLs last).

    ``carry`` columns travel with the winner. The choice is a ``min`` over a
    struct, an aggregate with a partial (map-side) step, so hot groups are
    reduced before the shuffle.
    """
    order_fields = nulls_last_key(order)
    carry_fields = [F.col(c).alias(f"_c_{c}") for c in carry]
    best = F.min(F.struct(*order_fields, *carry_fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picked = [F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order)]
    picked += [F.col(f"_best._c_{c}").alias(c) for c in carry]
    return out.select(*[F.col(k) for k in keys], *picked)


def dedupe_positions(df: DataFrame, extra_columns: Sequence[str] = (), chunk: str | None = None) -> DataFrame:
    """Keep one report per ``(mmsi, timestamp, latitude, longitude)``.

    The survivor is the first by sog, cog, heading, nav_status, vessel_name and
    ship_type, each ascending with NULLs last (strings by code point). Rows still
    tied are equal in every canonical column. NULL keys group with NULL and NaN
    with NaN. ``extra_columns`` (such as ``distance_to_center_km``, a function of
    the position) are carried along from the survivor.

    ``chunk`` names a column that depends on the time alone. It is kept, and the result is
    dealt out by vessel and chunk and sorted in track order, as the steps of a track need it.
    """
    if chunk is None:
        out = first_by_order(df, DEDUPE_KEYS, DEDUPE_ORDER, carry=tuple(extra_columns))
        return out.select(*POSITION_COLUMNS, *extra_columns)
    out = first_by_order(df.repartition("mmsi", chunk), ["mmsi", chunk, *TRACK_ORDER], DEDUPE_ORDER, carry=tuple(extra_columns))
    return out.select(*POSITION_COLUMNS, *extra_columns, chunk)


def _epoch_seconds(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_seconds(c)


def leg_kinematics(df: DataFrame, chunk_seconds: int = CleaningSettings.track_chunk_s, chunk: str | None = None) -> DataFrame:
    """Add the previous report of each vessel and the leg from it.

    Adds ``prev_timestamp``, ``prev_latitude``, ``prev_longitude`` (NULL on a
    vessel's first report), ``seconds_from_prev``, ``distance_from_prev_km`` and
    ``implied_speed_knots`` (NULL unless the gap is positive). The track order is
    ``timestamp, latitude, longitude``. ``chunk`` names the column of ``df`` that holds
    the time chunks, if it has one; it is left out of the result.
    """
    chunks = F.col(chunk) if chunk else time_chunk("timestamp", chunk_seconds)
    legs = with_leg(with_previous(df, ["mmsi"], TRACK_ORDER, [], chunks))
    return legs.drop(chunk) if chunk else legs


def with_leg(df: DataFrame) -> DataFrame:
    """Replace ``_prev``, the previous report of each row, by the features of the leg from it."""
    columns = [c for c in df.columns if c != "_prev"]
    prev_ts, prev_lat, prev_lon = F.col("_prev.timestamp"), F.col("_prev.latitude"), F.col("_prev.longitude")
    seconds = _epoch_seconds("timestamp") - _epoch_seconds(prev_ts)
    km = haversine_km(prev_lat, prev_lon, "latitude", "longitude")
    return df.select(
        *columns,
        prev_ts.alias("prev_timestamp"),
        prev_lat.alias("prev_latitude"),
        prev_lon.alias("prev_longitude"),
        seconds.alias("seconds_from_prev"),
        km.alias("distance_from_prev_km"),
        implied_speed_knots(km, seconds).alias("implied_speed_knots"),
    )


def leg_kinematics_by_area(df: DataFrame, chunk_seconds: int = CleaningSettings.track_chunk_s) -> DataFrame:
    """The legs of ``leg_kinematics`` within each area, as if the reports in it were all there are.

    ``df`` has the areas of each report as ``area_ids``. A vessel's previous report mostly lies in
    the same areas, so one row holds the leg for all of these. Only where a vessel comes (back) into
    an area, its last report there is looked for among those after which it left. A report then has
    further rows, each with one of its areas.
    """
    chunk = time_chunk("timestamp", chunk_seconds)
    steps = with_previous(df, ["mmsi"], TRACK_ORDER, ["area_ids"], chunk)
    now, before = F.col("area_ids"), F.coalesce("_prev.area_ids", F.slice("area_ids", 1, 0))
    changes = [F.array_intersect(now, before).alias("_stayed"), F.array_except(now, before).alias("_entered"), F.array_except(before, now).alias("_exited")]
    last = F.struct(*[F.col("_prev")[c].alias(c) for c in TRACK_ORDER]).alias("_prev")
    others = [c for c in df.columns if c != "area_ids"]
    steps = reuse(steps.select(*others, last, *changes), "area-steps")
    stayed = steps.where(F.size("_stayed") > 0).select(*others, "_prev", F.col("_stayed").alias("area_ids"))
    entered = steps.select(*others, F.explode("_entered").alias("area_id"), F.lit(False).alias("_left"))
    left = steps.select("mmsi", "_prev.*", F.explode("_exited").alias("area_id"), F.lit(True).alias("_left"))
    borders = entered.unionByName(left, allowMissingColumns=True)
    leaving = F.when(F.col("_left"), F.struct(*TRACK_ORDER))
    back = with_greatest_before(borders, ["mmsi", "area_id"], [*TRACK_ORDER, "_left"], leaving, chunk, "_prev").where("NOT _left")
    back = back.withColumn("area_ids", F.array("area_id")).drop("area_id", "_left")
    return with_leg(stayed).unionByName(with_leg(back.select(stayed.columns)))


def jump_ok(settings: CleaningSettings = CleaningSettings()) -> Column:
    """True for reports the one-pass GPS jump rule keeps (see ``gps_jump_filter``)."""
    slow_enough = F.coalesce(F.col("implied_speed_knots") <= settings.max_implied_speed_knots, F.lit(True))
    return F.col("prev_timestamp").isNull() | ((F.col("seconds_from_prev") > 0) & slow_enough)


def gps_jump_filter(df: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Drop reports that imply an impossible jump from the vessel's previous report.

    One pass over the leg features: each report is judged against its raw
    predecessor, not the last kept one. A single spike therefore removes the spike
    and the next good report, and later reports in the same second as their
    predecessor are dropped.
    """
    return df.where(jump_ok(settings))


def moving_condition(settings: CleaningSettings = CleaningSettings()) -> Column:
    """Three-valued predicate of ``moving_filter``; NULL counts as not moving."""
    sog = F.col("sog")
    speed_ok = sog.isNull() | ((sog >= 0.0) & (sog <= settings.max_reported_sog))
    status = F.lower(F.coalesce(F.col("nav_status"), F.lit("")))
    stationary = F.lit(False)
    for word in settings.stationary_statuses:
        stationary = stationary | status.contains(word)
    moved = (sog >= settings.min_moving_sog) | (
        (F.col("distance_from_prev_km") >= settings.min_displacement_km)
        & (F.col("seconds_from_prev") <= settings.max_displacement_gap_s)
    )
    return speed_ok & ~stationary & moved


def moving_filter(df: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """Keep reports of moving vessels.

    All must hold: (a) sog is NULL or within [0, max]; NaN fails; (b) the
    lower-cased status contains no stationary phrase, NULL counting as empty;
    (c) sog reaches the moving speed, or the vessel moved far enough since a
    recent previous report. A NULL sog therefore needs the displacement.
    """
    return df.where(moving_condition(settings))
