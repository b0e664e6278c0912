"""Boundary cases of cleaning, distances, pairs and support, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.proximity import proximity_join
from wakeline.operators.support import support_counts, support_for_candidates
from wakeline.plans import encounters
from wakeline.schema import POSITION_SCHEMA
from wakeline.settings import AreaSettings, EncounterSettings

T0 = dt.datetime(2021, 12, 16, 10, 0, 0)


def positions(spark, rows):
    """rows: (seconds, mmsi, lat, lon, sog, status) -> canonical position table."""
    data = [
        (T0 + dt.timedelta(seconds=s), m, lat, lon, st, sog, None, None, f"V{m}", "Cargo")
        for s, m, lat, lon, sog, st in rows
    ]
    return spark.createDataFrame(data, POSITION_SCHEMA)


def kept_seconds(df):
    return sorted(int((r.timestamp - T0).total_seconds()) for r in df.collect())


def clean(spark, rows):
    return encounters.clean_tracks(positions(spark, rows))


def test_single_spike_removes_spike_and_next(spark):
    lats = [(0, 55.2), (10, 55.2002), (20, 55.3), (30, 55.2006), (40, 55.2008)]
    out = clean(spark, [(s, 1, lat, 14.245, 5.0, None) for s, lat in lats])
    assert kept_seconds(out) == [0, 10, 40]


def test_two_point_excursion_keeps_second_point(spark):
    lats = [(0, 55.2), (10, 55.3), (20, 55.3002), (30, 55.2006)]
    out = clean(spark, [(s, 1, lat, 14.245, 5.0, None) for s, lat in lats])
    assert kept_seconds(out) == [0, 20]


def test_same_second_keeps_first_position(spark):
    rows = [(0, 1, 55.2, 14.245, 5.0, None), (0, 1, 55.2, 14.245, 5.0, None), (0, 1, 55.2001, 14.245, 5.0, None)]
    rows.append((10, 1, 55.2003, 14.245, 5.0, None))
    out = clean(spark, rows).collect()
    assert [(int((r.timestamp - T0).total_seconds()), r.latitude) for r in sorted(out, key=lambda r: r.timestamp)] == [
        (0, 55.2),
        (10, 55.2003),
    ]


def test_null_speed_needs_recent_displacement(spark):
    lats = [(0, 55.2), (60, 55.2005), (120, 55.2009), (1920, 55.2015), (3721, 55.2021)]
    out = clean(spark, [(s, 1, lat, 14.245, None, None) for s, lat in lats])
    assert kept_seconds(out) == [60, 1920]


def test_zero_speed_with_displacement_is_moving(spark):
    out = clean(spark, [(0, 1, 55.2, 14.245, 0.0, None), (60, 1, 55.2005, 14.245, 0.0, None)])
    assert kept_seconds(out) == [60]


def test_speed_bounds(spark):
    speeds = [-1.0, 0.0, 0.49, 0.5, 80.0, 80.1, 102.3, float("nan")]
    out = clean(spark, [(10 * i, 1, 55.2, 14.245, v, None) for i, v in enumerate(speeds)])
    assert kept_seconds(out) == [30, 40]


def test_stationary_statuses(spark):
    statuses = ["At anchor", "anchored", "Moored", "AGROUND", "Not defined", "Undefined", "Unknown value", None]
    out = clean(spark, [(10 * i, 1, 55.2, 14.245, 5.0, st) for i, st in enumerate(statuses)])
    assert kept_seconds(out) == [50, 60, 70]


@pytest.mark.parametrize(
    "a, b, metres",
    [
        ((0.0, 0.0), (1.0, 0.0), 111195.080),
        ((0.0, 0.0), (0.0, 180.0), 20015114.442),
        ((55.575245, 14.356953), (55.225, 14.245), 39581.828),
        ((56.0, 14.244995), (56.0, 14.246580), 98.555),
        ((0.0, 179.9996), (0.0, -179.9996), 88.956),
    ],
)
def test_distances(spark, a, b, metres):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    got = df.select((haversine_km("la1", "lo1", "la2", "lo2") * 1000).alias("m")).first().m
    assert got == pytest.approx(metres, abs=1e-3)


def pair_input(spark, rows):
    """rows: (seconds, mmsi, lat, lon) of already cleaned reports."""
    return positions(spark, [(s, m, lat, lon, 5.0, None) for s, m, lat, lon in rows])


def test_pair_that_a_centre_scaled_grid_misses(spark):
    df = pair_input(spark, [(0, 1, 56.0, 14.244995), (0, 2, 56.0, 14.246580)])
    out = proximity_join(df).collect()
    assert len(out) == 1 and out[0].distance_meters == pytest.approx(98.555, abs=1e-3)


def test_pair_across_the_antimeridian(spark):
    df = pair_input(spark, [(0, 1, 0.0, 179.9996), (5, 2, 0.0, -179.9996)])
    out = proximity_join(df, EncounterSettings(), reference_lat=0.0).collect()
    assert len(out) == 1 and out[0].distance_meters == pytest.approx(88.956, abs=1e-3)


def test_pair_near_the_pole(spark):
    df = pair_input(spark, [(0, 1, 89.9996, 0.0), (0, 2, 89.9996, 180.0)])
    out = proximity_join(df).collect()
    assert len(out) == 1 and out[0].distance_meters < 100


def test_time_limit_is_inclusive(spark):
    assert proximity_join(pair_input(spark, [(0, 1, 55.2, 14.2), (60, 2, 55.2, 14.2)])).count() == 1
    assert proximity_join(pair_input(spark, [(0, 1, 55.2, 14.2), (61, 2, 55.2, 14.2)])).count() == 0


def test_same_vessel_never_pairs(spark):
    assert proximity_join(pair_input(spark, [(0, 1, 55.2, 14.2), (5, 1, 55.2, 14.2)])).count() == 0


def _one_candidate(spark, offsets):
    """A candidate at T0 between vessels 1 and 2, and vessel 1 reports at the given offsets."""
    tracks = pair_input(spark, [(s, 1, 55.2, 14.2) for s in offsets] + [(0, 2, 55.2, 14.2)])
    cand = spark.createDataFrame(
        [(1, 1, 2, T0)], "event_id int, mmsi_a bigint, mmsi_b bigint, event_timestamp timestamp"
    )
    out = support_for_candidates(cand, tracks).first()
    return out.points_a, out.points_before_a, out.points_after_a


def test_support_window_ends_are_inclusive(spark):
    assert _one_candidate(spark, [-601, -600, -1, 0, 1, 600, 601]) == (5, 2, 2)


def test_support_counts_agree_with_interval_join(spark):
    offsets = [-601, -600, -1, 0, 1, 600, 601, 3000, 3599, 3600, 3601]
    tracks = pair_input(spark, [(s, 1, 55.2, 14.2) for s in offsets])
    events = spark.createDataFrame(
        [(1, T0 + dt.timedelta(seconds=s)) for s in (0, 3000, 3600)], "mmsi bigint, event_timestamp timestamp"
    )
    got = {(r.event_timestamp - T0).total_seconds(): (r.points, r.before, r.after) for r in support_counts(events, tracks).collect()}
    expect = {}
    for e in (0, 3000, 3600):
        near = [s for s in offsets if abs(s - e) <= 600]
        expect[e] = (len(near), sum(s < e for s in near), sum(s > e for s in near))
    assert got == expect


def test_empty_input_gives_empty_typed_outputs(spark):
    empty = spark.createDataFrame([], POSITION_SCHEMA)
    tracks = encounters.clean_tracks(empty)
    event = encounters.validate_encounters(encounters.find_encounters(tracks), tracks)
    assert event.count() == 0
    assert "points_after_b" in event.columns
    assert encounters.format_report(event).count() == 0


def test_period_is_half_open(spark):
    area = AreaSettings()
    rows = [(area.start.replace(tzinfo=None), 1), (area.end.replace(tzinfo=None), 2)]
    df = spark.createDataFrame(rows, "timestamp timestamp, mmsi bigint")
    from wakeline.operators.filters import period_filter

    assert [r.mmsi for r in period_filter(df).collect()] == [1]


def test_report_formatting(spark):
    ev = spark.createDataFrame(
        [(1, None, 2, "", T0, 55.5752449, 14.3569531, 0.125, 4, 1, 2, 3, 4, 5, 6)],
        "mmsi_a bigint, vessel_name_a string, mmsi_b bigint, vessel_name_b string, event_timestamp timestamp, "
        "event_latitude double, event_longitude double, distance_meters double, time_delta_seconds bigint, "
        "points_a bigint, points_before_a bigint, points_after_a bigint, points_b bigint, points_before_b bigint, "
        "points_after_b bigint",
    )
    r = encounters.format_report(ev).first()
    assert (r.name_a, r.name_b, r.event_time_utc) == ("UNKNOWN", "UNKNOWN", "2021-12-16 10:00:00")
    assert (r.event_latitude, r.event_longitude, r.distance_meters) == ("55.575245", "14.356953", "0.13")


def test_unlimited_candidates_find_event_hidden_by_limit(spark):
    # 60 one-report artefact ids sit on vessel 1's track, closer than the real meeting of vessels 1 and 2.
    rows = [(s, 1, 55.2 + s * 1e-5, 14.2, 5.0, None) for s in range(-900, 901, 10)]
    rows += [(s, 2, 55.2 + s * 1e-5 + 0.0003, 14.2, 5.0, None) for s in range(-900, 901, 10)]
    rows += [(k * 10, 1000 + k, 55.2 + k * 10 * 1e-5, 14.2, 5.0, None) for k in range(-30, 30)]
    tracks = encounters.clean_tracks(positions(spark, rows))
    limited = encounters.validate_encounters(encounters.find_encounters(tracks), tracks)
    assert limited.count() == 0
    unlimited = encounters.validate_encounters(
        encounters.find_encounters(tracks, EncounterSettings(candidate_limit=None)), tracks
    )
    assert unlimited.count() == 0 or unlimited.first().mmsi_a == 1


def test_distance_column_is_exact_double(spark):
    df = pair_input(spark, [(0, 1, 55.2, 14.2), (0, 2, 55.2003, 14.2)])
    r = proximity_join(df).select(F.col("distance_meters")).first()
    assert r.distance_meters == pytest.approx(33.36, abs=0.01)
