"""Jobs that are run again, sessions in other time zones, and watch areas in any number."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.functions.parsing import parse_timestamp
from wakeline.jobs import analytics, feed
from wakeline.plans.encounters import encounters_by_area
from wakeline.plans.incremental import ingest_all, ingest_report
from wakeline.plans.storage import path_exists, state_folder, work_folder
from wakeline.plans.storage_jobs import merge_batch, stored_rows
from wakeline.sources.tables import read_positions, read_table

T = dt.datetime(2021, 12, 5, tzinfo=dt.timezone.utc)


def report(schema, **values):
    row = {"timestamp": T, "mmsi": 1, "latitude": 55.0, "longitude": 14.0, "received_at": T} | values
    return tuple(row.get(name) for name in schema.fieldNames())


@pytest.fixture
def schema(spark, data_root):
    return read_positions(spark, f"{data_root}/sf0.001").schema


def test_feed_times_are_utc_in_any_session(spark):
    texts = spark.createDataFrame([("05/12/2021 00:00:00",), ("31/02/2021 00:00:00",), ("5/12/2021 00:00:00",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r[0] for r in texts.select(F.unix_seconds(parse_timestamp("t"))).collect()]
            assert got == [int(T.timestamp()), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replayed_batch_leaves_one_quarantined_row(spark, schema):
    root = work_folder(spark, "test-upsert")
    batch = spark.createDataFrame([report(schema, mmsi=None), report(schema)], schema)
    for _ in range(2):
        merge_batch(f"{root}/store", 0, batch, f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    assert stored_rows(spark, f"{root}/store", schema, 1).count() == 1


def test_merge_writes_only_the_days_of_its_batch(spark, schema):
    store = work_folder(spark, "test-days")
    later = T + dt.timedelta(days=1)
    first = [report(schema, sog=5.0), report(schema, timestamp=later, sog=6.0)]
    second = [report(schema, timestamp=later, sog=7.0, received_at=later + dt.timedelta(days=1))]
    for number, rows in ((0, first), (1, second), (1, second), (2, [])):
        merge_batch(f"{store}/store", number, spark.createDataFrame(rows, schema), f"{store}/quarantine")
    assert sorted(r.sog for r in stored_rows(spark, f"{store}/store", schema, 3).collect()) == [5.0, 7.0]
    assert spark.read.parquet(f"{store}/store/batch=1").count() == 1


def test_second_run_replaces_or_resumes(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (feed.load_positions, feed.incremental_feed_ingest, analytics.partition_positions):
        first = sorted(map(str, job(spark, tables).collect()))
        assert sorted(map(str, job(spark, tables).collect())) == first != []
    manifest = spark.read.parquet(f"{state_folder(spark, 'incremental-ingest', tables)}/manifest")
    assert manifest.count() == manifest.select("file_path").distinct().count()
    assert not path_exists(spark, f"{state_folder(spark, 'never-run', tables)}")


def test_watch_areas(spark, data_root):
    from wakeline.jobs import encounters

    tables = f"{data_root}/sf0.01"
    positions, areas = read_positions(spark, tables), read_table(spark, tables, "watch_areas")
    columns = ["event_id", "mmsi_a", "mmsi_b", "event_timestamp", "distance_meters", "points_a", "points_b"]
    want = encounters.validate_encounters(spark, tables).select(*columns).collect()
    first = areas.where("area_id = 1")
    many = first.crossJoin(spark.range(1, 1002)).withColumn("area_id", F.col("id")).drop("id")
    near = many.withColumn("radius_km", F.when(F.col("area_id") == 1, F.col("radius_km")).otherwise(F.lit(0.001)))
    got = encounters_by_area(positions, near).collect()
    assert [r.area_id for r in got] == [1] and want
    assert [tuple(r[c] for c in columns) for r in got] == [tuple(r) for r in want]
    assert encounters_by_area(positions, areas.limit(0)).collect() == []


def test_many_files_are_loaded_in_few_runs(spark, tmp_path):
    header, row = "# Timestamp,MMSI,Latitude,Longitude", "01/12/2021 00:00:00,219000001,55.0,14.0"
    lines = [(f"day/{n:02d}.csv", i, text) for n in range(40) for i, text in enumerate((header, row), 1)]
    frame = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    assert ingest_all(frame, str(tmp_path)).count() == 40
    report = ingest_report(frame, str(tmp_path)).collect()
    assert len(report) == len({r.file_path for r in report}) == 40
    assert len({r.run for r in report}) == 5
