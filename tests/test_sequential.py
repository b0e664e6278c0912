"""The sequential jump filter gives the same rows whatever the chunk size."""

from __future__ import annotations

import compare
from wakeline.jobs import oracle_sql as sql
from wakeline.operators.sequential_filter import iterative_jump_filter
from wakeline.plans import encounters
from wakeline.schema import POSITION_COLUMNS
from wakeline.settings import CleaningSettings
from wakeline.sources.tables import read_positions


def test_small_chunks_need_corrections_and_still_agree(spark, data_root):
    tables = f"{data_root}/sf0.001"
    legs = encounters.track_legs(read_positions(spark, tables)).select(*POSITION_COLUMNS, "distance_to_center_km")
    got = iterative_jump_filter(legs, CleaningSettings(track_chunk_s=30))
    expected = compare.duck_rows(compare.duck(tables), sql.ITERATIVE_JUMP_FILTER_SQL)
    ok, msg = compare.same_rows(compare.spark_rows(got), expected)
    assert ok, msg


def test_spike_removes_only_itself(spark):
    import datetime as dt

    from wakeline.schema import POSITION_SCHEMA

    t0 = dt.datetime(2021, 12, 16, 10, 0, 0)
    lats = [(0, 55.2), (10, 55.2002), (20, 55.3), (30, 55.2006), (40, 55.2008)]
    rows = [(t0 + dt.timedelta(seconds=s), 1, lat, 14.245, None, 5.0, None, None, None, None) for s, lat in lats]
    legs = encounters.track_legs(spark.createDataFrame(rows, POSITION_SCHEMA))
    kept = iterative_jump_filter(legs.select(*POSITION_COLUMNS, "distance_to_center_km"))
    assert sorted(int((r.timestamp - t0).total_seconds()) for r in kept.collect()) == [0, 10, 30, 40]


def test_many_wrongly_ended_chunks_take_no_more_jobs_than_few(spark):
    """Two transmitters 150 km apart share an id (made up); every minute ends on a report of the one that isn't followed."""
    import datetime as dt

    t0 = dt.datetime(2021, 12, 16, 10, 0, 0)

    def run(minutes: int) -> tuple[list, int]:
        rows = [(t0 + dt.timedelta(minutes=m, seconds=s), 1, lat, 14.0) for m in range(minutes) for s, lat in ((10, 55.0), (50, 56.35))]
        legs = spark.createDataFrame(rows, "timestamp timestamp, mmsi long, latitude double, longitude double").coalesce(1)
        group = f"sequential-{minutes}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            kept = iterative_jump_filter(legs, CleaningSettings(track_chunk_s=60)).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return sorted((r.timestamp - t0, r.latitude) for r in kept), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few, few_jobs = run(20)
    many, many_jobs = run(50)
    assert few == [(dt.timedelta(minutes=m, seconds=10), 55.0) for m in range(20)]
    assert many == [(dt.timedelta(minutes=m, seconds=10), 55.0) for m in range(50)]
    assert many_jobs <= few_jobs + 30


def test_path_goes_on_beyond_chunks_without_a_follower(spark):
    """A first report far off the others (made up) is followed only by one that a vessel can have reached from there."""
    import datetime as dt

    t0 = dt.datetime(2021, 12, 16, 10, 0, 0)
    places = [(0, 58.0), *((m, 55.0) for m in range(1, 200))]
    rows = [(t0 + dt.timedelta(minutes=m), 1, lat, 14.0) for m, lat in places]
    legs = spark.createDataFrame(rows, "timestamp timestamp, mmsi long, latitude double, longitude double")
    kept = iterative_jump_filter(legs, CleaningSettings(track_chunk_s=600)).collect()
    # 333.6 km at 80 knots take 135.1 minutes.
    assert sorted((r.timestamp - t0).total_seconds() / 60 for r in kept) == [0, *range(136, 200)]
