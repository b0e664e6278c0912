"""Incremental loading: feed files taken up once each, across any number of runs and restarts.

A manifest table records every file taken up (and its status). A run picks the
next pending files in path order, writes their typed rows into the run's own
folder, then records them in the manifest under the same run number. A run
interrupted before its manifest entry is simply redone: it picks the same files
and overwrites the same folder, so nothing is loaded twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.filters import period_filter
from wakeline.plans.storage import path_exists, reuse
from wakeline.schema import POSITION_COLUMNS
from wakeline.settings import AreaSettings
from wakeline.sources import feed

MANIFEST_SCHEMA = "file_path string, status string, missing_headers array<string>, run bigint"


def _manifest(lines: DataFrame, root: str) -> DataFrame:
    return _read_or_empty(lines.sparkSession, f"{root}/manifest", MANIFEST_SCHEMA)


def ingest_run(lines: DataFrame, root: str, max_files: int, area: AreaSettings = AreaSettings()) -> int:
    """Load up to ``max_files`` pending files; returns how many files this run took up."""
    spark = lines.sparkSession
    manifest = _manifest(lines, root)
    done = manifest.agg(F.max("run").alias("r")).first().r
    run = 0 if done is None else done + 1
    pending = lines.select("file_path").distinct().join(manifest.select("file_path"), "file_path", "left_anti")
    # Only the names of this run's files reach the driver: at most max_files of them.
    picked = [r.file_path for r in pending.orderBy("file_path").limit(max_files).collect()]
    if not picked:
        return 0
    batch_lines = lines.where(F.col("file_path").isin(picked))
    layouts = feed.file_layouts(batch_lines)
    # Written before the filter, which would otherwise parse each line's time again.
    typed = reuse(feed.parsed_rows(batch_lines, layouts), "feed-rows")
    rows = period_filter(typed, area.start, area.end)
    rows.select("file_path", "line_no", *POSITION_COLUMNS).write.mode("overwrite").parquet(f"{root}/loaded/run={run}")
    entries = layouts.select("file_path", "status", "missing_headers", F.lit(run).cast("bigint").alias("run"))
    entries.write.mode("overwrite").parquet(f"{root}/manifest/run={run}")
    return len(picked)


#: A run's file names pass through the driver.
_MOST_FILES = 1000


def ingest_all(lines: DataFrame, root: str, files_per_run: int = 2) -> DataFrame:
    """Run until no file is pending; returns the loaded table (file_path, line_no, canonical columns).

    The first run takes up ``files_per_run`` files and each later one twice as many as the
    one before. Every run looks through the feed for new files, so a fixed number of files a
    run would read a feed of many files over and over.
    """
    while ingest_run(lines, root, files_per_run):
        files_per_run = max(files_per_run, min(2 * files_per_run, _MOST_FILES))
    spark = lines.sparkSession
    return spark.read.parquet(f"{root}/loaded").select("file_path", "line_no", *POSITION_COLUMNS)


def ingest_report(lines: DataFrame, root: str) -> DataFrame:
    """Every file taken up, once, with its status and the run that took it up."""
    return _manifest(lines, root)


# ---- day-by-day encounter scan -------------------------------------------------------------

LAST_SCHEMA = "mmsi bigint, timestamp timestamp, latitude double, longitude double"


def _read_or_empty(spark, path: str, schema) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def clean_day(positions: DataFrame, root: str, day, settings=None) -> DataFrame:
    """Clean one UTC day's reports from the state the day before left; write and return them.

    Writes ``clean/day=<day>`` and the new state ``state/day=<day>/last``: each
    vessel's last de-duplicated area report so far, the previous report of its
    first report of the next day.
    """
    import datetime as dt

    from wakeline.operators.filters import radius_filter, valid_positions
    from wakeline.operators.tracks import dedupe_positions, gps_jump_filter, leg_kinematics, moving_filter
    from wakeline.schema import CLEAN_COLUMNS
    from wakeline.settings import JobSettings

    settings = settings or JobSettings()
    area, cleaning = settings.area, settings.cleaning
    spark = positions.sparkSession
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    prev_day = (start - dt.timedelta(days=1)).date()

    rows = period_filter(positions, max(area.start, start), min(area.end, end))
    rows = radius_filter(valid_positions(rows), area.center_lat, area.center_lon, area.radius_km)
    deduped = dedupe_positions(rows.select(*POSITION_COLUMNS, "distance_to_center_km"), ("distance_to_center_km",))

    last = _read_or_empty(spark, f"{root}/state/day={prev_day}/last", LAST_SCHEMA)
    carried = last.select(
        *[F.col(c) if c in last.columns else F.lit(None).cast(deduped.schema[c].dataType).alias(c) for c in deduped.columns]
    ).withColumn("_carried", F.lit(True))
    legs = leg_kinematics(deduped.withColumn("_carried", F.lit(False)).unionByName(carried), cleaning.track_chunk_s)
    today = legs.where(~F.col("_carried")).drop("_carried")
    clean = moving_filter(gps_jump_filter(today, cleaning), cleaning).select(*CLEAN_COLUMNS)
    clean.write.mode("overwrite").parquet(f"{root}/clean/day={day}")

    point = F.struct("timestamp", "latitude", "longitude")
    new_last = (
        last.select("mmsi", point.alias("_p"))
        .unionByName(deduped.select("mmsi", point.alias("_p")))
        .groupBy("mmsi")
        .agg(F.max("_p").alias("_p"))
        .select("mmsi", "_p.timestamp", "_p.latitude", "_p.longitude")
    )
    new_last.write.mode("overwrite").parquet(f"{root}/state/day={day}/last")
    return spark.read.parquet(f"{root}/clean/day={day}")


def encounter_scan_day(positions: DataFrame, root: str, day, settings=None) -> None:
    """Scan one UTC day, using and then replacing the state left by the day before.

    State: each vessel's last de-duplicated area report so far (see
    ``clean_day``) and the cleaned reports of the day's last ``max_time_delta_s``
    seconds (partners of pairs across midnight).
    """
    import datetime as dt

    from wakeline.operators.proximity import proximity_join
    from wakeline.settings import JobSettings

    settings = settings or JobSettings()
    area, encounter = settings.area, settings.encounter
    spark = positions.sparkSession
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    prev_day = (start - dt.timedelta(days=1)).date()

    clean = clean_day(positions, root, day, settings)
    tail = _read_or_empty(spark, f"{root}/state/day={prev_day}/tail", clean.schema)
    both = clean.withColumn("_new", F.lit(True)).unionByName(tail.withColumn("_new", F.lit(False)))
    pairs = proximity_join(both, encounter, area.center_lat, carry=["_new"])
    pairs = pairs.where(F.col("_new_a") | F.col("_new_b")).drop("_new_a", "_new_b")
    pairs.write.mode("overwrite").parquet(f"{root}/pairs/day={day}")

    cutoff = F.lit(end - dt.timedelta(seconds=encounter.max_time_delta_s)).cast("timestamp")
    clean.where(F.col("timestamp") >= cutoff).write.mode("overwrite").parquet(f"{root}/state/day={day}/tail")
    spark.createDataFrame([(str(day),)], "day string").write.mode("overwrite").parquet(f"{root}/done/day={day}")


def encounter_scan(positions: DataFrame, root: str, settings=None) -> DataFrame:
    """Scan every day of the period not yet completed under ``root``; return all pairs found."""
    import datetime as dt

    from wakeline.settings import JobSettings

    settings = settings or JobSettings()
    spark = positions.sparkSession
    done = {r.day for r in _read_or_empty(spark, f"{root}/done", "day string").select("day").collect()}
    day = settings.area.start.astimezone(dt.timezone.utc).date()
    last_day = (settings.area.end.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)).date()
    while day <= last_day:
        if str(day) not in done:
            encounter_scan_day(positions, root, day, settings)
        day += dt.timedelta(days=1)
    return spark.read.parquet(f"{root}/pairs").drop("day")
