"""Summaries of one event's tracks, estimates from sketches, the day-by-day scan, and the vessels nearest to an event."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wakeline.operators import approx
from wakeline.operators.helpers import nearest_vessels
from wakeline.operators.names import vessel_names
from wakeline.plans import encounters
from wakeline.plans.incremental import encounter_scan
from wakeline.plans.storage import work_folder
from wakeline.schema import POSITION_SCHEMA
from wakeline.settings import AreaSettings, JobSettings

T0 = dt.datetime(2021, 12, 10, 23, 50, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_track_summary_worked_out_by_hand(spark):
    rows = [
        (1, 7, None, at(20), 55.0, 14.1),
        (1, 7, "", at(0), 55.2, 14.0),
        (1, 7, "LATER", at(40), 55.1, 14.2),
        (1, 7, "LAST", at(60), 55.1, 14.3),
        (1, 9, None, at(10), 55.6, 14.0),
        (2, 7, "OTHER", at(0), 10.0, 1.0),
    ]
    window = spark.createDataFrame(rows, "event_id int, mmsi bigint, vessel_name string, timestamp timestamp, latitude double, longitude double")
    got = {(r.event_id, r.mmsi): r for r in encounters.track_summary(window).collect()}
    assert {k: r.label for k, r in got.items()} == {(1, 7): "7 - LATER", (1, 9): "9", (2, 7): "7 - OTHER"}
    assert [(p.latitude, p.longitude) for p in got[1, 7].path] == [(55.2, 14.0), (55.0, 14.1), (55.1, 14.2), (55.1, 14.3)]
    assert got[1, 7].point_count == 4 and math.isclose(got[1, 7].mean_latitude, (55.2 + 55.0 + 55.1 + 55.1 + 55.6) / 5)
    assert math.isclose(got[1, 9].mean_latitude, got[1, 7].mean_latitude) and got[2, 7].mean_latitude == 10


def test_current_name_is_the_latest_however_it_was_padded(spark):
    rows = [  # made-up names
        (1, at(0), "OLD"), (1, at(50), "NEW@@@"), (1, at(60), "NEW  "), (1, at(60), "OTHER"), (1, at(90), "@@@"), (1, at(95), None),
        (2, at(10), "TIMED"), (2, None, "UNTIMED"), (2, at(20), "UNTIMED"), (3, at(0), ""),
    ]
    got = vessel_names(spark.createDataFrame(rows, "mmsi bigint, timestamp timestamp, vessel_name string")).collect()
    assert sorted(map(tuple, got)) == [(1, "NEW", 4), (2, "UNTIMED", 3)]


def test_sketches_stay_within_their_error(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 5000).alias("mmsi"),
        F.timestamp_seconds(F.lit(1639100000) + F.col("id") % 86400 * 2).alias("timestamp"),
        ((F.col("id") * 7919) % 301 / 10).alias("sog"),
        F.when(F.col("id") % 3 > 0, F.lit("Cargo")).alias("ship_type"),
        (55 + F.floor(F.sqrt(F.col("id") % 900)) / 100 + 0.005).alias("latitude"),
        F.lit(14.005).alias("longitude"),
    )
    exact = {r.day: r for r in rows.groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("mmsi").alias("v"), F.count("*").alias("n")).collect()}
    days = approx.approx_distinct_vessels_daily(rows).collect()
    assert {r.day for r in days} == exact.keys() and len(days) > 1
    assert all(r.reports == exact[r.day].n and abs(r.approx_vessels - exact[r.day].v) <= 0.05 * exact[r.day].v for r in days)
    for r in approx.approx_speed_quantiles(rows).collect():
        own = sorted(x.sog for x in rows.where(F.col("ship_type").eqNullSafe(F.lit(r.ship_type))).select("sog").collect())
        assert r.n == len(own)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert own[int(share * len(own) - 0.01 * len(own))] <= value <= own[min(len(own) - 1, int(share * len(own) + 0.01 * len(own)))]
    cells = [(r.lat_cell, r.approx_reports) for r in approx.busiest_cells(rows, k=3).collect()]
    assert [c for c, _ in cells] == [5529, 5528, 5527] and cells[0][1] > cells[1][1]


def test_scan_by_day_equals_one_run(spark):
    rows = []
    for mmsi, drift in ((1, 1e-5), (2, 1.2e-5), (3, -1e-5)):  # made-up tracks that meet around midnight
        for i in range(0, 2400, 20):
            rows.append((at(i), mmsi, 55.2 + drift * (i - 600) / 10, 14.2 + 4e-6 * i, None, 6.0, 10.0, None, "V", "Cargo"))
    positions = spark.createDataFrame(rows, POSITION_SCHEMA)
    area = dataclasses.replace(AreaSettings(), start=T0.replace(hour=0, minute=0), end=T0.replace(hour=0, minute=0) + dt.timedelta(days=2))
    root = work_folder(spark, "test-day-scan")
    for _ in range(2):  # a second run finds every day done
        found = encounter_scan(positions, root, JobSettings(area=area))
        keys = ["mmsi_a", "mmsi_b", "timestamp_a", "timestamp_b"]
        want = encounters.all_pairs(encounters.clean_tracks(positions, area))
        midnight = dt.datetime(2021, 12, 11, tzinfo=dt.timezone.utc)
        assert sorted(map(str, found.select(*keys).collect())) == sorted(map(str, want.select(*keys).collect()))
        assert want.where((F.col("timestamp_a") < F.lit(midnight)) != (F.col("timestamp_b") < F.lit(midnight))).count() > 0


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_nearest_vessels_equal_brute_force_in_crowded_and_empty_seas(spark):
    rnd = random.Random(3)
    reports = []
    for mmsi in range(60):
        lat, lon = (55 + rnd.random() / 10, 14 + rnd.random() / 10) if mmsi < 45 else (rnd.uniform(-90, 90), rnd.uniform(-180, 180))
        for t in range(0, 1800, rnd.choice([100, 500, 1700])):
            reports.append((mmsi, at(t), min(90.0, lat + t * 1e-5), lon, "Base Station" if mmsi % 9 == 8 else "Class A"))
    events = [(100 + i, 200 + i, at(900), at(rnd.choice([0, 650, 900, 1600, 5000])), lat, lon) for i, (lat, lon) in enumerate(
        [(55.05, 14.05), (0.0, 179.99), (0.0, -179.99), (89.9, 10.0), (-90.0, 0.0), (55.0, 14.0), (-40.0, -100.0)])]
    events += [(1, 2, at(1), at(900), 55.05, 14.05)]  # two of the crowd
    want = set()
    for a, b, start, when, lat, lon in events:
        last = {}
        for mmsi, t, y, x, kind in reports:
            if kind != "Base Station" and mmsi not in (a, b) and t <= when and (when - t).total_seconds() <= 600:
                last[mmsi] = (t, y, x)  # reports come in order
        order = sorted((km(y, x, lat, lon), mmsi) for mmsi, (_, y, x) in last.items())[:5]
        want |= {(a, rank, mmsi) for rank, (_, mmsi) in enumerate(order, 1)}
    positions = spark.createDataFrame(reports, "mmsi bigint, timestamp timestamp, latitude double, longitude double, mobile_type string")
    asked = spark.createDataFrame(events, "mmsi_a bigint, mmsi_b bigint, episode_start timestamp, event_timestamp timestamp, event_latitude double, event_longitude double")
    assert {(r.mmsi_a, r["rank"], r.helper_mmsi) for r in nearest_vessels(asked, positions).collect()} == want and len(want) > 20
    assert nearest_vessels(asked.limit(0), positions).collect() == []
