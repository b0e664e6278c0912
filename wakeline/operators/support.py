"""Track support around encounters: is there enough cleaned track before and after?

An encounter between two reports is only trusted when both vessels have a
track around it. For each side, count the vessel's cleaned reports within
``+-half_window`` seconds of the event time (ends included), strictly before it
and strictly after it.

Two strategies:

* ``event_interval_join`` + ``track_support``: for a bounded candidate list
  (the top 50), the participants are broadcast (at most two rows per candidate)
  and joined to the tracks by vessel with a time-range residual.
* ``support_counts``: for an unbounded number of events, a running count over
  the union of track reports and event instants gives the reports around each
  event in one pass, without materialising any pairs. It runs per vessel and time
  chunk; track reports are copied into the neighbouring chunk when they lie
  within the half-window of its border, so every event sees all of its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.schema import ENCOUNTER_COLUMNS, ENCOUNTER_ORDER, SUPPORT_COLUMNS
from wakeline.settings import SupportSettings


def number_candidates(candidates: DataFrame) -> DataFrame:
    """``event_id`` 1..n in the total encounter order; for bounded candidate lists."""
    w = Window.orderBy(*ENCOUNTER_ORDER)
    return candidates.select(F.row_number().over(w).cast("int").alias("event_id"), *ENCOUNTER_COLUMNS)


def event_participants(numbered: DataFrame) -> DataFrame:
    """Two rows per numbered candidate: side 'a' with ``mmsi_a`` and side 'b' with ``mmsi_b``."""
    sides = F.array(
        F.struct(F.lit("a").alias("side"), F.col("mmsi_a").alias("mmsi")),
        F.struct(F.lit("b").alias("side"), F.col("mmsi_b").alias("mmsi")),
    )
    return numbered.select("event_id", "event_timestamp", F.inline(sides)).select(
        "event_id", "event_timestamp", "side", "mmsi"
    )


def event_interval_join(
    participants: DataFrame, tracks: DataFrame, half_window_s: int = SupportSettings.half_window_s
) -> DataFrame:
    """Each participant with its vessel's reports within ``+-half_window_s`` of the event.

    ``participants`` must be bounded (two rows per candidate of a limited list):
    it is broadcast, and the tracks are scanned once.
    """
    p = participants.select(
        "event_id",
        "side",
        F.col("mmsi").alias("_p_mmsi"),
        "event_timestamp",
        (F.col("event_timestamp") - F.make_interval(secs=F.lit(half_window_s))).alias("_lo"),
        (F.col("event_timestamp") + F.make_interval(secs=F.lit(half_window_s))).alias("_hi"),
    )
    t = tracks.select("mmsi", "timestamp", "latitude", "longitude")
    cond = (t["mmsi"] == F.col("_p_mmsi")) & t["timestamp"].between(F.col("_lo"), F.col("_hi"))
    return t.join(F.broadcast(p), cond, "inner").select(
        "event_id", "side", "mmsi", "event_timestamp", "timestamp", "latitude", "longitude"
    )


def track_support(window_rows: DataFrame) -> DataFrame:
    """Per ``(event_id, side)``: reports in the window, strictly before and after the event."""
    ts, ev = F.col("timestamp"), F.col("event_timestamp")
    return window_rows.groupBy("event_id", "side").agg(
        F.count(F.lit(1)).alias("points_in_window"),
        F.count_if(ts < ev).alias("points_before"),
        F.count_if(ts > ev).alias("points_after"),
    )


def attach_support(numbered: DataFrame, support: DataFrame) -> DataFrame:
    """Spread per-side counts over each candidate as six columns; missing counts are 0."""
    s = support.groupBy("event_id").agg(
        *[
            F.sum(F.when(F.col("side") == side, F.col(src))).alias(dst)
            for side in ("a", "b")
            for src, dst in (
                ("points_in_window", f"points_{side}"),
                ("points_before", f"points_before_{side}"),
                ("points_after", f"points_after_{side}"),
            )
        ]
    )
    joined = numbered.join(s, "event_id", "left")
    return joined.select(
        *numbered.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUPPORT_COLUMNS]
    )


def passes_support(settings: SupportSettings = SupportSettings()) -> F.Column:
    """Both vessels have enough reports in the window, before and after the event."""
    return (
        (F.col("points_a") >= settings.min_points)
        & (F.col("points_b") >= settings.min_points)
        & (F.col("points_before_a") >= settings.min_before)
        & (F.col("points_after_a") >= settings.min_after)
        & (F.col("points_before_b") >= settings.min_before)
        & (F.col("points_after_b") >= settings.min_after)
    )


def support_for_candidates(
    numbered: DataFrame, tracks: DataFrame, settings: SupportSettings = SupportSettings()
) -> DataFrame:
    """Numbered candidates (bounded) with the six support counts."""
    participants = event_participants(numbered)
    rows = event_interval_join(participants, tracks, settings.half_window_s)
    return attach_support(numbered, track_support(rows))


def support_counts(
    events: DataFrame,
    tracks: DataFrame,
    half_window_s: int = SupportSettings.half_window_s,
    chunk_s: int = 3600,
) -> DataFrame:
    """Report counts around any number of ``(mmsi, event_timestamp)`` instants.

    Returns one row per distinct ``(mmsi, event_timestamp)`` of ``events`` with
    ``points``, ``before`` and ``after``. Times are compared in microseconds, so
    "strictly before" is exact.
    """
    chunk_s = max(chunk_s, half_window_s)
    chunk_us = chunk_s * 1_000_000
    half_us = half_window_s * 1_000_000
    t = tracks.select("mmsi", F.unix_micros("timestamp").alias("_us"))
    # Each report lands in its own chunk and in a neighbour whose border is within reach.
    t = t.withColumn("_c0", F.floor(F.col("_us") / chunk_us)).withColumn(
        "_chunk",
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("_c0"),
                    F.floor((F.col("_us") - half_us) / chunk_us),
                    F.floor((F.col("_us") + half_us) / chunk_us),
                )
            )
        ),
    )
    t = t.select("mmsi", "_chunk", "_us")
    # A running count of reports is read at four places around each event. Of equal times,
    # places that leave reports at that time out come before them and the others after them.
    at = F.unix_micros("event_timestamp")
    places = [
        (at - half_us, -1, (-1, -1, 0)),
        (at, -1, (0, 1, 0)),
        (at, 1, (0, 0, -1)),
        (at + half_us, 1, (1, 0, 1)),
    ]
    probes = F.array(
        *[
            F.struct(
                us.alias("_us"),
                F.lit(side).alias("_side"),
                *[F.lit(sign).alias(c) for c, sign in zip(("_points", "_before", "_after"), signs)],
            )
            for us, side, signs in places
        ]
    )
    q = (
        events.select("mmsi", "event_timestamp")
        .distinct()
        .select("mmsi", "event_timestamp", F.floor(at / chunk_us).alias("_chunk"), F.inline(probes))
    )
    both = q.unionByName(t.withColumn("_side", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("mmsi", "_chunk").orderBy("_us", "_side").rowsBetween(Window.unboundedPreceding, 0)
    read = both.withColumn("_seen", F.count_if(F.col("_side") == 0).over(so_far)).where("_side != 0")
    return read.groupBy("mmsi", "_chunk", "event_timestamp").agg(
        F.sum(F.col("_seen") * F.col("_points")).alias("points"),
        F.sum(F.col("_seen") * F.col("_before")).alias("before"),
        F.sum(F.col("_seen") * F.col("_after")).alias("after"),
    ).drop("_chunk")


def with_support_counts(
    pairs: DataFrame, tracks: DataFrame, settings: SupportSettings = SupportSettings()
) -> DataFrame:
    """Any number of encounters with the six support counts, without a broadcast."""
    ev_a = pairs.select(F.col("mmsi_a").alias("mmsi"), "event_timestamp")
    ev_b = pairs.select(F.col("mmsi_b").alias("mmsi"), "event_timestamp")
    counts = support_counts(ev_a.unionByName(ev_b), tracks, settings.half_window_s)
    ca = counts.select(
        F.col("mmsi").alias("mmsi_a"),
        "event_timestamp",
        F.col("points").alias("points_a"),
        F.col("before").alias("points_before_a"),
        F.col("after").alias("points_after_a"),
    )
    cb = counts.select(
        F.col("mmsi").alias("mmsi_b"),
        "event_timestamp",
        F.col("points").alias("points_b"),
        F.col("before").alias("points_before_b"),
        F.col("after").alias("points_after_b"),
    )
    return pairs.join(ca, ["mmsi_a", "event_timestamp"], "left").join(cb, ["mmsi_b", "event_timestamp"], "left")
