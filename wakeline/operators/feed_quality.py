"""Monitoring the raw position feed: duplicates, sentinel values, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparts import utc_date
from wakeline.operators.names import clean_name
from wakeline.settings import AreaSettings


def duplicate_report_stats(positions: DataFrame) -> DataFrame:
    """Per vessel: rows, exact copies, copies of the same (time, position) and same-second conflicts."""
    cols = positions.columns
    exact = positions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    keyed = exact.groupBy("mmsi", "timestamp", "latitude", "longitude").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_variants")
    )
    per_vessel = keyed.groupBy("mmsi").agg(
        F.sum("_n").alias("rows"),
        F.sum("_variants").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_distinct_keys"),
    )
    conflicts = (
        keyed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("mmsi", "timestamp")
        .agg(F.count(F.lit(1)).alias("_positions"))
        .where(F.col("_positions") >= 2)
        .groupBy("mmsi")
        .agg(F.count(F.lit(1)).alias("conflict_seconds"))
    )
    return per_vessel.join(conflicts, "mmsi", "left").select(
        "mmsi",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
        (F.col("rows") - F.col("_distinct_keys")).cast("bigint").alias("key_copies"),
        F.coalesce("conflict_seconds", F.lit(0)).cast("bigint").alias("conflict_seconds"),
    )


def _num(c: str) -> Column:
    return F.col(c)


def quality_checks(area: AreaSettings = AreaSettings()) -> list[tuple[str, Column]]:
    """Named predicates of known bad or sentinel values, in report order."""
    lat, lon, sog = _num("latitude"), _num("longitude"), _num("sog")
    start = F.lit(area.start).cast("timestamp")
    end = F.lit(area.end).cast("timestamp")
    name = clean_name(F.col("vessel_name"))
    return [
        ("latitude_null", lat.isNull()),
        ("latitude_nan", F.isnan(lat)),
        ("latitude_out_of_range", lat.isNotNull() & ~F.isnan(lat) & ((lat < -90.0) | (lat > 90.0))),
        ("longitude_null", lon.isNull()),
        ("longitude_out_of_range", lon.isNotNull() & ~F.isnan(lon) & ((lon < -180.0) | (lon > 180.0))),
        ("zero_point", (lat == 0.0) & (lon == 0.0)),
        ("sog_null", sog.isNull()),
        ("sog_not_available", sog == 102.3),
        ("sog_out_of_range", sog.isNotNull() & ~F.isnan(sog) & (sog != 102.3) & ((sog < 0.0) | (sog > 80.0))),
        ("cog_not_available", _num("cog") == 360.0),
        ("heading_not_available", _num("heading") == 511.0),
        ("nav_status_null", F.col("nav_status").isNull()),
        ("name_missing", name.isNull()),
        ("before_period", F.col("timestamp") < start),
        ("after_period", F.col("timestamp") >= end),
        ("received_before_sent", F.col("received_at") < F.col("timestamp")),
    ]


def data_quality_summary(positions: DataFrame, area: AreaSettings = AreaSettings()) -> DataFrame:
    """One row per check with the number of rows meeting it, from a single aggregate."""
    checks = quality_checks(area)
    counts = positions.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    rows = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("bigint").alias("rows")) for i, (name, _) in enumerate(checks)]
    )
    return counts.select(F.inline(rows))


def late_arrivals(positions: DataFrame) -> DataFrame:
    """Per UTC day of sending: rows, rows over 5 minutes and over 1 hour late, worst delay."""
    delay = F.unix_seconds("received_at") - F.unix_seconds("timestamp")
    return positions.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 300).alias("late_5min"),
        F.count_if(delay > 3600).alias("late_1h"),
        F.max(delay).alias("max_delay_seconds"),
    )
