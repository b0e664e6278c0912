"""Physical plans: pushed-down scans, no pairwise loops, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from wakeline.jobs import encounters as enc
from wakeline.jobs import tracks as trk
from wakeline.operators.helpers import places_in_time
from wakeline.operators.ranking import number_rows
from wakeline.operators.support import with_support_counts
from wakeline.plans import encounters
from wakeline.plans.storage import reuse
from wakeline.sources.tables import read_positions

PAIR_TYPES = {"mmsi_a": "bigint", "mmsi_b": "bigint", "distance_meters": "double"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_join_is_an_equi_join_without_python(spark, data_root):
    plan = _plan(enc.proximity_join(spark, f"{data_root}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(trk.clean_tracks(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [GreaterThanOrEqual(timestamp" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(latitude,54.39" in plan


def test_unlimited_numbering_and_support_use_no_single_task_or_sliding_frame(spark):
    pairs = spark.range(20000).select(
        *[F.col("id").cast(t).alias(c) for c, t in PAIR_TYPES.items()],
        F.timestamp_seconds("id").alias("event_timestamp"),
    )
    tracks = spark.range(20000).select(F.col("id").alias("mmsi"), F.timestamp_seconds("id").alias("timestamp"))
    plan = _plan(with_support_counts(pairs, tracks))
    assert "SinglePartition" not in plan and "RangeFrame" not in plan and "RowFrame" in plan
    # Only the table of partition sizes, one row each, may pass through one task.
    ranks = number_rows(pairs, ["distance_meters", "mmsi_a"])
    assert [r["rank"] for r in ranks.orderBy("mmsi_a").collect()] == list(range(1, 20001))
    wide = [line for line in _plan(ranks).splitlines() if "SinglePartition" in line or "Window" in line]
    assert wide and not any("mmsi_a" in line for line in wide)


def test_cleaning_reads_positions_once(spark, data_root):
    tracks = trk.clean_tracks(spark, f"{data_root}/sf0.001")
    tracks.collect()
    final = _plan(tracks).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final, final


def test_reports_are_dealt_out_by_vessel_and_hour_only(spark, data_root):
    positions = read_positions(spark, f"{data_root}/sf0.001")
    for steps in (encounters.clean_tracks(positions), places_in_time(positions)):
        dealt = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(steps))
        assert any("_hour" in keys for keys in dealt)
        # Copies are found where the track is put in order, without a shuffle of their own.
        assert not any("timestamp" in keys or "latitude" in keys for keys in dealt), dealt


def test_track_window_never_partitions_by_vessel_alone(spark, data_root):
    import re

    plan = _plan(trk.leg_kinematics(spark, f"{data_root}/sf0.001"))
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\]", plan)
    assert windows
    # The window over the reports themselves is keyed by vessel and time chunk.
    assert any("mmsi" in w and "_chunk" in w for w in windows), windows


def test_generated_code_is_small_enough_to_be_compiled(spark, data_root):
    """Java compiles no method of more than 8000 bytes, and such a stage then runs many times slower."""
    positions = read_positions(spark, f"{data_root}/sf0.001")
    tracks = encounters.clean_tracks(positions)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for frame in (tracks, encounters.all_pairs(reuse(tracks))):
            printed = io.StringIO()
            with contextlib.redirect_stdout(printed):
                frame.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", printed.getvalue())]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
