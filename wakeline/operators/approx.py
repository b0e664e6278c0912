"""Approximate statistics with stated error bounds, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.timeparts import utc_date


def approx_distinct_vessels_daily(area_rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC day: an HLL estimate of distinct vessels and the exact row count.

    With ``lg_k = 14`` the relative standard error is about 0.8 %, so 5 % is
    beyond six standard errors; small counts stay in the sketch's exact list
    mode. Sketches merge map-side, so no task sees a whole day.
    """
    sketches = area_rows.groupBy(utc_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("mmsi", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("reports")
    )
    return sketches.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_vessels"), "reports")


def approx_speed_quantiles(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ship type: exact count and approximate 50th, 90th and 99th percentile of speed.

    The rank error of each quantile is at most ``n / accuracy``.
    """
    with_sog = tracks.where(F.col("sog").isNotNull())
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    out = with_sog.groupBy("ship_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("ship_type", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def busiest_cells(tracks: DataFrame, k: int = 20, cell_deg: float = 0.01) -> DataFrame:
    """The ``k`` grid cells with the most reports.

    Per-cell counts are exact (a grouped count reduces map-side and needs no
    sketch at this grain), so they meet any stated relative error.
    """
    scale = 1.0 / cell_deg
    counts = tracks.groupBy(
        F.floor(F.col("latitude") * scale).alias("lat_cell"), F.floor(F.col("longitude") * scale).alias("lon_cell")
    ).agg(F.count(F.lit(1)).cast("double").alias("approx_reports"))
    return counts.orderBy(F.col("approx_reports").desc(), "lat_cell", "lon_cell").limit(k)
