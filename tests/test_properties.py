"""The cell join equals brute force, whatever the points, tolerances or partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.proximity import proximity_join
from wakeline.schema import POSITION_SCHEMA
from wakeline.settings import EncounterSettings

T0 = dt.datetime(2021, 12, 16, 10, 0, 0)


def _table(spark, pts):
    rows = [
        (T0 + dt.timedelta(seconds=s), m, lat, lon, None, 5.0, None, None, None, None) for s, m, lat, lon in pts
    ]
    return spark.createDataFrame(rows, POSITION_SCHEMA)


def _brute(df, max_m, max_s):
    a = df.selectExpr("mmsi AS ma", "timestamp AS ta", "latitude AS la", "longitude AS oa")
    b = df.selectExpr("mmsi AS mb", "timestamp AS tb", "latitude AS lb", "longitude AS ob")
    pairs = a.join(b, (a.ma < b.mb) & (F.abs(F.unix_seconds(a.ta) - F.unix_seconds(b.tb)) <= max_s))
    pairs = pairs.where(haversine_km("la", "oa", "lb", "ob") * 1000 <= max_m)
    return sorted((r.ma, r.mb, r.ta, r.tb) for r in pairs.collect())


cluster = st.tuples(
    st.floats(min_value=-89.99, max_value=89.99),
    st.floats(min_value=-180.0, max_value=180.0),
)


@settings(
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    centre=cluster,
    offsets=st.lists(
        st.tuples(
            st.integers(0, 300),
            st.integers(1, 5),
            st.floats(-0.003, 0.003),
            st.floats(-0.006, 0.006),
        ),
        min_size=2,
        max_size=25,
    ),
    max_m=st.sampled_from([30.0, 100.0, 250.0]),
    max_s=st.sampled_from([10, 60, 90]),
    partitions=st.sampled_from([1, 3, 7]),
)
def test_cell_join_equals_brute_force(spark, centre, offsets, max_m, max_s, partitions):
    lat0, lon0 = centre
    pts = []
    for s, m, dlat, dlon in offsets:
        lat = max(-90.0, min(90.0, lat0 + dlat))
        lon = lon0 + dlon
        lon = lon - 360.0 if lon > 180.0 else lon + 360.0 if lon < -180.0 else lon
        pts.append((s, m, lat, lon))
    df = _table(spark, pts).repartition(partitions)
    got = proximity_join(df, EncounterSettings(max_distance_m=max_m, max_time_delta_s=max_s), reference_lat=lat0)
    rows = sorted((r.mmsi_a, r.mmsi_b, r.timestamp_a, r.timestamp_b) for r in got.collect())
    assert rows == _brute(df, max_m, max_s)
    assert len(rows) == len(set(rows))
