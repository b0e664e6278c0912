"""Voyages between ports, forecasts of where they end, and courses that soon meet, on hand-built tracks."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from wakeline.jobs import voyages as jobs
from wakeline.operators.collisions import collision_forecast
from wakeline.operators.contacts import port_contact_chains
from wakeline.operators.voyages import port_voyages, sea_lanes

T0 = dt.datetime(2021, 12, 16, 10, 0, 0)
CALLS = "mmsi bigint, stop_start timestamp, stop_end timestamp, lat_cell bigint, lon_cell bigint"
TRACK = "mmsi bigint, timestamp timestamp, latitude double, longitude double"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_voyages_and_their_distance(spark):
    a, b = (5500, 1400), (5520, 1400)
    calls = [(1, at(0), at(20), *a), (1, at(90), at(100), *b), (1, at(130), at(140), *b), (1, at(2000), at(2020), *a), (2, at(0), at(20), *a)]
    # One report before departure, three on the way north, one in port, then one on the way back.
    track = [(1, at(10), 55.0, 14.0), (1, at(20), 55.0, 14.0), (1, at(50), 55.1, 14.0), (1, at(90), 55.2, 14.0), (1, at(95), 56.0, 14.0), (1, at(900), 55.1, 14.0)]
    found = port_voyages(spark.createDataFrame(calls, CALLS), spark.createDataFrame(track, TRACK)).orderBy("departure").collect()
    assert [(r.departure, r.arrival, r.from_lat_cell, r.to_lat_cell, r.duration_seconds) for r in found] == [
        (at(20), at(90), 5500, 5520, 4200),
        (at(140), at(2000), 5520, 5500, 1860 * 60),
    ]
    assert math.isclose(found[0].distance_km, math.radians(0.2) * 6371.0088, rel_tol=1e-9) and found[1].distance_km == 0


def test_voyages_of_the_tables(spark, data_root):
    traffic = jobs._traffic(spark, f"{data_root}/sf0.001")
    voyages = traffic.voyages.toPandas().sort_values(["mmsi", "departure"])
    tracks = traffic.tracks.select("mmsi", "timestamp", "latitude", "longitude").toPandas().sort_values(["mmsi", "timestamp"])
    assert len(voyages) > 100
    for (_, before), (_, after) in zip(voyages.iloc[:-1].iterrows(), voyages.iloc[1:].iterrows()):
        assert before.mmsi != after.mmsi or before.arrival < after.departure
    for row in voyages.itertuples():
        own = tracks[(tracks.mmsi == row.mmsi) & tracks.timestamp.between(row.departure, row.arrival)]
        points = list(zip(own.latitude, own.longitude))
        assert math.isclose(row.distance_km, sum(km(*p, *q) for p, q in zip(points, points[1:])), rel_tol=1e-9, abs_tol=1e-9)


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_forecasts_are_mostly_right(spark, data_root):
    tables = f"{data_root}/sf0.001"
    forecasts = jobs.arrival_forecast(spark, tables)
    voyages = jobs.port_voyages(spark, tables).where("duration_seconds > 1800")
    rows = voyages.join(forecasts, ["mmsi", "departure"], "left").toPandas()
    right = (rows.predicted_lat_cell == rows.to_lat_cell) & (rows.predicted_lon_cell == rows.to_lon_cell)
    assert rows.predicted_lat_cell.notna().all() and right.mean() >= 0.8
    assert ((rows.predicted_arrival - rows.arrival).abs().median()).total_seconds() <= 900
    assert (rows.predicted_arrival > rows.forecast_time).all()
    left = (rows.predicted_lat_cell == rows.from_lat_cell) & (rows.predicted_lon_cell == rows.from_lon_cell)
    assert not left.any()


def test_forecast_does_not_see_the_future(spark, data_root):
    from wakeline.operators.arrivals import arrival_forecast

    traffic = jobs._traffic(spark, f"{data_root}/sf0.001")
    ports = traffic.ports
    before = {(r.mmsi, r.departure): tuple(r) for r in arrival_forecast(traffic.voyages, ports, traffic.tracks).collect()}
    vessel, departure = sorted(before)[len(before) // 2]
    # The vessel turns round after the time of forecast: all its later reports are elsewhere.
    later = (F.col("mmsi") == vessel) & (F.col("timestamp") > F.lit(departure + dt.timedelta(minutes=30)))
    turned = traffic.tracks.withColumn("latitude", F.when(later, 54.0).otherwise(F.col("latitude")))
    after = {(r.mmsi, r.departure): tuple(r) for r in arrival_forecast(traffic.voyages, ports, turned).collect()}
    assert after[vessel, departure] == before[vessel, departure]


def test_collisions_equal_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for mmsi in range(120):
        lat, lon = 55 + rnd.uniform(-0.04, 0.04), 14 + rnd.uniform(-0.08, 0.08)
        speed = rnd.choice([0, 0.0005, 0.003, 0.02])
        dlat, dlon = rnd.uniform(-speed, speed), rnd.uniform(-speed, speed)
        rows += [(mmsi, at(m), lat + m * dlat, lon + m * dlon) for m in range(3) if rnd.random() < 0.9]
    place = {(m, t): (lat, lon) for m, t, lat, lon in rows}
    wanted = {}
    for (a, t), (lat, lon) in place.items():
        for b in range(a + 1, 120):
            before = t - dt.timedelta(minutes=1)
            if (b, t) not in place or (a, before) not in place or (b, before) not in place or km(lat, lon, *place[b, t]) > 5:
                continue
            cos = math.cos(math.radians(lat)) * 111.320
            apart = lambda when: ((place[b, when][1] - place[a, when][1]) * cos, (place[b, when][0] - place[a, when][0]) * 110.574)
            (x, y), (x0, y0) = apart(t), apart(before)
            u, v = x - x0, y - y0
            if math.hypot(u, v) * 60 / 1.852 < 0.5:
                continue
            soon = -(x * u + y * v) / (u * u + v * v)
            if 0 < soon <= 10 and math.hypot(x + soon * u, y + soon * v) <= 0.1:
                wanted[a, b, t] = soon
    tracks = spark.createDataFrame(rows, "mmsi bigint, minute timestamp, latitude double, longitude double")
    for options in ({}, {"slice_minutes": 3, "cell_deg": 0.001}):
        found = {(r.mmsi_a, r.mmsi_b, r.minute): r.minutes_to_closest for r in collision_forecast(tracks, **options).collect()}
        assert found.keys() == wanted.keys() and len(found) > 20
        assert all(math.isclose(found[k], wanted[k], rel_tol=1e-6) for k in found)


def test_lanes_equal_plain_medians(spark):
    rnd = random.Random(7)
    ports = [(5500, 1400), (5520, 1400)]
    calls, track = [], []
    for mmsi in range(14):
        # Eight vessels sail north with a bend, four come back, two go nowhere.
        legs = 2 if mmsi < 4 else int(mmsi < 12)
        for i in range(legs + 1):
            calls.append((mmsi, at(200 * i), at(200 * i + 20), *ports[(i + (mmsi >= 8)) % 2]))
        for i in range(legs):
            for m in range(20, 201, rnd.choice([9, 18, 45])):
                share = (m - 20) / 180
                track.append((mmsi, at(200 * i + m), 55 + 0.2 * (share if (i + (mmsi >= 8)) % 2 == 0 else 1 - share), 14 + rnd.uniform(0, 0.05)))
    tracks = spark.createDataFrame(track, TRACK)
    voyages = port_voyages(spark.createDataFrame(calls, CALLS), tracks)
    lanes = {}
    for v in voyages.collect():
        points = sorted((t, lat, lon) for m, t, lat, lon in track if m == v.mmsi and v.departure <= t <= v.arrival)
        ends = [0.0]
        for a, b in zip(points, points[1:]):
            ends.append(ends[-1] + km(a[1], a[2], b[1], b[2]))
        lane = lanes.setdefault((v.from_lat_cell, v.to_lat_cell), [])
        where = [k / 20 * ends[-1] for k in range(21)]
        lane.append([(np.interp(x, ends, [p[1] for p in points]), np.interp(x, ends, [p[2] for p in points])) for x in where])
    assert sorted(map(len, lanes.values())) == [8, 8]
    found = sea_lanes(voyages, tracks, min_voyages=8).collect()
    assert len(found) == 42 and sea_lanes(voyages, tracks, min_voyages=9).count() == 0
    for r in found:
        points = np.array([v[r.step] for v in lanes[r.from_lat_cell, r.to_lat_cell]])
        lat, lon = np.median(points, axis=0)
        assert np.allclose([r.latitude, r.longitude], [lat, lon], atol=1e-9) and r.voyages == 8
        assert math.isclose(r.spread_km, np.median([km(lat, lon, *p) for p in points]), rel_tol=1e-6, abs_tol=1e-6)


def test_contact_chains_equal_a_plain_search(spark):
    rnd = random.Random(8)
    for size in (1, 30):
        calls = []
        for mmsi in range(size):
            t = rnd.randrange(0, 3000)
            for _ in range(rnd.randrange(1, 6)):
                stay = rnd.randrange(10, 200)
                calls.append((mmsi, at(t), at(t + stay), rnd.randrange(4), 1))
                t += stay + rnd.randrange(60, 900)
        first = min((start, mmsi) for mmsi, start, *_ in calls)
        reached = {first[1]: first[0]}
        changed = True
        while changed:  # every two stays in one port, until nothing changes
            changed = False
            for a, start_a, end_a, port_a, _ in calls:
                for b, start_b, end_b, port_b, _ in calls:
                    if a != b and port_a == port_b and a in reached:
                        met = max(start_a, start_b, reached[a])
                        if met <= min(end_a, end_b) and met < reached.get(b, dt.datetime.max):
                            reached[b], changed = met, True
        found = port_contact_chains(spark.createDataFrame(calls, CALLS)).collect()
        assert {r.mmsi: r.reached_at for r in found} == reached and len(reached) > size / 3
    alone = port_contact_chains(spark.createDataFrame([(1, at(0), at(9), 1, 1), (2, at(10), at(20), 1, 1)], CALLS), first_carrier=2)
    assert [(r.mmsi, r.reached_at, r.lat_cell) for r in alone.collect()] == [(2, at(10), 1)]
