"""Places from stops, and segment scores, on hand-built tracks."""

from __future__ import annotations

import datetime as dt

from wakeline.operators.places import port_discovery, track_anomaly_scores
from wakeline.schema import POSITION_SCHEMA

T0 = dt.datetime(2021, 12, 16, 10, 0, 0)


def test_touching_cells_form_one_place(spark):
    stops = spark.createDataFrame(
        [
            (1, T0, T0 + dt.timedelta(hours=1), 3, 55.3695, 13.8295),
            (2, T0, T0 + dt.timedelta(hours=2), 3, 55.3705, 13.8305),
            (3, T0, T0 + dt.timedelta(hours=1), 3, 56.5000, 15.0000),
        ],
        "mmsi bigint, stop_start timestamp, stop_end timestamp, reports bigint, mean_latitude double, mean_longitude double",
    )
    places = port_discovery(stops).collect()
    assert len(places) == 1
    assert places[0].stops == 2 and places[0].vessels == 2 and abs(places[0].stop_hours - 3.0) < 1e-9


def test_loitering_segment_scores(spark):
    # A vessel circling in place for 20 minutes, then a straight run by another vessel.
    rows = []
    for i in range(120):
        lat = 55.2 + 0.002 * ((i // 10) % 2)
        rows.append((T0 + dt.timedelta(seconds=10 * i), 1, lat, 14.2 + 0.002 * ((i // 5) % 2), None, 5.0, 0.0, None, None, None))
    for i in range(60):
        rows.append((T0 + dt.timedelta(seconds=10 * i), 2, 55.3 + 0.0005 * i, 14.2, None, 10.0, 0.0, None, None, None))
    scores = {r.mmsi: r for r in track_anomaly_scores(spark.createDataFrame(rows, POSITION_SCHEMA)).collect()}
    assert scores[1].straightness < 0.2 and scores[1].anomaly_score > 0
    assert scores[2].straightness > 0.99 and scores[2].anomaly_score == 0
